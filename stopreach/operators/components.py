"""Find connected components of graphs, grid cells, and stops within walking distance of each other."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import geo, grid
from stopreach.kernels.graph import component_roots, neighbour_table
from stopreach.operators.joins import join_lookup
from stopreach.operators.nearest import nearest
from stopreach.operators.points import LOCATION_KEYS
from stopreach.operators.proximity import join_within
from stopreach.operators.skew import has_oversized_group
from stopreach.sources.scratch import drop_staged, row_count, stage

# An area's graph is labelled in a single task once it has at most this many edges.
MAX_TASK_EDGES = 500_000
# Side length, in cells, of the square tiles used to label a grid.
TILE_CELLS = 256

_SIDE_OFFSETS = [(1, 0), (0, 1)]
_DIAGONAL_OFFSETS = [(1, 1), (1, -1)]


def with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node`` within its area.

    ``edges`` has ``area_id`` and the bigint endpoints ``a`` and ``b``. A component's id is one of its node ids.
    """
    return _relabel(rows, _label_components(stage(edges), 0), "node", "component")


def _relabel(
    rows: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Write the label of the node in ``node_col`` to ``output_col``. Unlabelled nodes keep their own id."""
    labels_by_node = labels.selectExpr(
        "area_id", f"node AS {node_col}", "label AS found"
    )
    labelled = join_lookup(
        rows, labels_by_node, ["area_id", node_col], "left", max_rows=row_count(labels)
    )
    return labelled.withColumn(output_col, F.coalesce("found", node_col)).drop("found")


def _label_components(edges: DataFrame, depth: int) -> DataFrame:
    """Return a component label for each node in the staged ``edges``.

    While an area is too large for one task, each node is contracted into the node with the lowest hash among
    itself and its neighbours. On average each round removes a constant fraction of the nodes, regardless of topology
    (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    if not has_oversized_group(edges, ["area_id"], MAX_TASK_EDGES):
        return stage(
            edges.groupBy("area_id").applyInArrow(
                _label_graph, "area_id bigint, node bigint, label bigint"
            )
        )
    adjacency = edges.selectExpr(
        "area_id", "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    parents = stage(
        adjacency.groupBy("area_id", "node").agg(
            F.expr(f"min_by(other, xxhash64({depth}, other)) AS label")
        )
    )
    relabelled = _relabel(_relabel(edges, parents, "a", "a"), parents, "b", "b").where(
        "a <> b"
    )
    contracted = stage(
        relabelled.selectExpr(
            "area_id", "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
    )
    if depth:
        drop_staged(edges)
    parent_labels = _label_components(contracted, depth + 1)
    labels = stage(_relabel(parents, parent_labels, "label", "label"))
    drop_staged(parents, parent_labels)
    return labels


def _label_graph(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = component_roots(len(nodes), *np.split(endpoints, 2))
    return pa.table(
        {
            "area_id": pa.repeat(edges["area_id"][0], len(nodes)),
            "node": nodes,
            "label": nodes[roots],
        }
    )


def grid_regions(cells: DataFrame, sum_cols: Sequence[str], corners: bool) -> DataFrame:
    """Return one row per connected region of cells, using 4-connectivity, or 8-connectivity if ``corners`` is set.

    A region is identified by its cell with the lowest ``cell_x``, then ``cell_y``, and has ``n_cells`` and the
    totals of ``sum_cols``. Tiles are labelled independently; only components that meet at tile borders
    are merged through a graph.
    """
    offsets = _SIDE_OFFSETS + _DIAGONAL_OFFSETS if corners else _SIDE_OFFSETS
    agg_cols = ["n_cells", *sum_cols]
    size = TILE_CELLS

    def label_tile(tile: pa.Table) -> pa.Table:
        """Return each component's root cell, which carries its totals, along with the tile's border cells."""
        tile = tile.sort_by("node")
        x = tile["cell_x"].to_numpy()
        y = tile["cell_y"].to_numpy()
        neighbours = neighbour_table(x, y, offsets)
        roots = component_roots(
            len(x), np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
        )
        keep_mask = (
            (roots == np.arange(len(x)))
            | np.isin(x % size, (0, size - 1))
            | np.isin(y % size, (0, size - 1))
        )
        result = tile.select(grid.CELL_KEYS).append_column(
            "node", tile["node"].take(roots)
        )
        for name in agg_cols:
            total = np.zeros(len(x), np.int64)
            np.add.at(total, roots, tile[name].to_numpy().astype(np.int64))
            result = result.append_column(name, pa.array(total))
        return result.filter(keep_mask)

    schema = "area_id bigint, cell_x int, cell_y int, node bigint, " + ", ".join(
        f"{name} bigint" for name in agg_cols
    )
    tiled = cells.selectExpr(
        *grid.CELL_KEYS,
        *sum_cols,
        "1 AS n_cells",
        "shiftleft(bigint(cell_x), 32) + (cell_y + 2147483648L) AS node",
        f"floor(cell_x / {size}) AS tile_x",
        f"floor(cell_y / {size}) AS tile_y",
    )
    labelled = stage(
        tiled.groupBy("area_id", "tile_x", "tile_y").applyInArrow(label_tile, schema)
    )

    border_probes = (
        labelled.select(*grid.CELL_KEYS, "node", grid.explode_offsets(offsets))
        .where(
            f"pmod(cell_x, {size}) + dx = {size} OR pmod(cell_y, {size}) + dy IN (-1, {size})"
        )
        .selectExpr(
            "area_id",
            "bigint(cell_x) + dx AS cell_x",
            "bigint(cell_y) + dy AS cell_y",
            "node AS a",
        )
    )
    edges = border_probes.join(
        labelled.selectExpr(*grid.CELL_KEYS, "node AS b"), list(grid.CELL_KEYS)
    ).select("area_id", "a", "b")
    regions = with_component(labelled.where("n_cells > 0"), edges.distinct()).groupBy(
        "area_id", "component"
    )
    first_cell = [F.min_by(axis, "node").alias(axis) for axis in ("cell_x", "cell_y")]
    return regions.agg(
        *first_cell, *[F.sum(name).alias(name) for name in agg_cols]
    ).drop("component")


def cluster_stops(stops: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``component`` id shared by stops transitively linked by distances under ``radius_m`` (minimum 20).

    Space is divided into voxels small enough that all stops in a voxel are linked, and the voxels become the
    graph's nodes. Two voxels are linked if a stop in one is within the radius of its nearest stop in the other,
    which avoids enumerating all pairs in a dense cluster.
    """
    if radius_m < 20:
        raise ValueError("Cubes for a radius under 20 m cannot be numbered in 64 bits.")
    voxel_size = 0.999 * geo.metres_to_chord(radius_m) / math.sqrt(3)
    voxel_id = " + ".join(
        f"shiftleft(floor(at_{axis} / {voxel_size!r}D), {21 * i})"
        for i, axis in enumerate(geo.AXES)
    )
    stops = stage(
        stops.withColumns(geo.unit_vector("at")).selectExpr(
            *stops.columns, f"{voxel_id} AS node"
        )
    )

    voxels = stops.groupBy("area_id", "node").agg(
        F.expr("min(struct(longitude, latitude)) AS sample")
    )
    locations = stops.selectExpr(*LOCATION_KEYS, "node AS a").distinct()
    # If a voxel has any stop within the radius, all of its stops are within twice the radius.
    nearby_voxels = join_within(
        locations, voxels.select("area_id", "node", "sample.*"), 2 * radius_m
    )
    probes = stage(nearby_voxels.where("a < node").select(*LOCATION_KEYS, "a", "node"))
    edges = nearest(probes, stops, scope=["area_id", "node"]).where(
        F.col("distance_m") < radius_m
    )
    return with_component(
        stops, edges.selectExpr("area_id", "a", "node AS b").distinct()
    ).drop("node")
