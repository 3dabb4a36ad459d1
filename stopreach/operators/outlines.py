"""Trace grid cell boundaries into polygons with holes. Tracing is distributed even within a single polygon."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.operators.components import with_component
from stopreach.operators.joins import join_lookup
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.sources.scratch import row_count, stage

# Cell and corner IDs are encoded as ``x * _SPAN + y``, so they sort by x and then by y.
_SPAN = 1 << 24
_EAST, _NORTH, _WEST = 0, 1, 2


def outline_vertices(cells: DataFrame) -> DataFrame:
    """Return the boundary vertices of each 4-connected component of ``cells``, which must be distinct per area.

    Polygons are numbered from 1 and their rings from 0 (the exterior), in order of their minimum corner. ``vertex_no``
    counts from that corner, with the interior on the left. Rings may touch, but no ring visits a corner twice.
    """
    vertices = _rank_ring_vertices(
        _with_previous_vertex(_find_boundary_turns(_with_polygon(cells)))
    )
    ring_starts = vertices.where("vertex_no = 0").select("area_id", "polygon", "start")
    rings = stage(
        prepare_ordered_rows(ring_starts, ["area_id", "polygon"], ["start"])
        .with_position("ring_no")
        .frame()
    )
    polygons = (
        prepare_ordered_rows(rings.where("ring_no = 0"), ["area_id"], ["start"])
        .with_position("n_before")
        .frame()
    )
    ring_lookup = join_lookup(
        rings, polygons.select("area_id", "polygon", "n_before"), ["area_id", "polygon"]
    )
    return join_lookup(
        vertices, ring_lookup.drop("polygon"), ["area_id", "start"]
    ).selectExpr(
        "area_id",
        "int(n_before + 1) AS polygon_no",
        "int(ring_no) AS ring_no",
        "vertex_no",
        "corner_x",
        "corner_y",
    )


def _with_polygon(cells: DataFrame) -> DataFrame:
    cells = stage(cells.withColumn("node", F.expr(f"cell_x * {_SPAN}L + cell_y")))
    candidate_edges = cells.selectExpr(
        "area_id", "node AS a", f"stack(2, node + 1, node + {_SPAN}) AS b"
    )
    edges = candidate_edges.join(
        cells.selectExpr("area_id", "node AS b"), ["area_id", "b"], "semi"
    )
    return with_component(cells, edges).withColumnRenamed("component", "polygon")


def _find_boundary_turns(cells: DataFrame) -> DataFrame:
    """Return each boundary ``vertex`` with its ``arriving`` and ``leaving`` directions.

    Directions and the quadrants around a corner are numbered anticlockwise from east. The boundary turns left
    around a corner's only filled quadrant, and right around an empty quadrant between two filled ones.
    """
    corners = cells.selectExpr(
        "area_id",
        "polygon",
        "stack(4, cell_x, cell_y, 1, cell_x + 1, cell_y, 2, cell_x + 1, cell_y + 1, 4, cell_x, cell_y + 1, 8)"
        " AS (corner_x, corner_y, filled)",
    )
    corner_masks = corners.groupBy("area_id", "polygon", "corner_x", "corner_y").agg(
        F.bit_or("filled").alias("filled")
    )
    turns_left = "filled = shiftleft(1, quarter)"
    turns_right = "getbit(filled, quarter) < least(getbit(filled, (quarter + 1) % 4), getbit(filled, (quarter + 3) % 4))"
    return (
        corner_masks.selectExpr("*", "explode(sequence(0, 3)) AS quarter")
        .where(f"{turns_left} OR {turns_right}")
        .withColumn("leaving", F.expr(f"(quarter + IF({turns_left}, 0, 1)) % 4"))
        .withColumn("arriving", F.expr(f"(quarter + IF({turns_left}, 3, 2)) % 4"))
        .withColumn("vertex", F.expr(f"(corner_x * {_SPAN}L + corner_y) * 4 + leaving"))
    )


def _with_previous_vertex(turns: DataFrame) -> DataFrame:
    """Add each vertex's predecessor as ``behind``. Segment starts and ends alternate per grid line and direction."""
    endpoints = turns.selectExpr(
        "*", "stack(2, leaving, false, arriving, true) AS (direction, is_end)"
    )
    grid_line = F.expr(f"IF(direction IN ({_EAST}, {_WEST}), corner_y, corner_x)")
    sort_key = F.expr(
        f"IF(direction IN ({_EAST}, {_NORTH}), 1, -1) * (corner_x + corner_y)"
    )
    previous_vertex = F.lag("vertex").over(
        Window.partitionBy("area_id", "direction", grid_line).orderBy(sort_key)
    )
    linked = endpoints.withColumn("behind", previous_vertex).where("is_end")
    return linked.select(
        "area_id", "polygon", "corner_x", "corner_y", "vertex", "behind"
    )


def _rank_ring_vertices(vertices: DataFrame) -> DataFrame:
    """Add each vertex's ring ``start`` and ``vertex_no`` using pointer jumping (Wyllie, 1979).

    Each vertex tracks the minimum vertex within ``stride`` steps back, and each iteration doubles the stride. Finding
    the same minimum twice gives the ring length. A ring leaves the active set once the stride covers it.
    """
    null_length = F.lit(None).cast("int")
    active = stage(
        vertices.withColumns(
            {"start": F.col("vertex"), "vertex_no": F.lit(0), "length": null_length}
        )
    )
    finished, stride = [], 1
    while not finished or row_count(active):
        predecessors = active.selectExpr(
            "area_id", "vertex AS behind", "struct(behind, start, vertex_no) AS far"
        )
        distance_sql = f"far.vertex_no + {stride}"
        merged = active.join(predecessors, ["area_id", "behind"]).withColumns(
            {
                "behind": F.col("far.behind"),
                "start": F.least("start", "far.start"),
                "vertex_no": F.expr(
                    f"IF(far.start < start, {distance_sql}, vertex_no)"
                ),
                "length": F.expr(
                    f"coalesce(length, IF(far.start = start, {distance_sql} - vertex_no, NULL))"
                ),
            }
        )
        merged = stage(merged.drop("far"))
        finished.append(merged.where(f"length <= {stride}"))
        active = merged.where(f"length IS NULL OR length > {stride}")
        stride = 2 * stride
    return reduce(DataFrame.union, finished)
