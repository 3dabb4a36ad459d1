"""Map surfaces: bin scores into each area's map cells and derive legends, dense grids and zoom pyramids."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.arithmetic import weighted_mean
from stopreach.operators.points import BBOX_COLUMNS, LOCATION_KEYS, with_area
from stopreach.session import setting, task_count, task_count_for_rows
from stopreach.sources.scratch import drop_staged, row_count, stage

# Columns to render, each as a layer of the same name.
LAYERS = ("score", "avg_3_distances")
LAYER_KEYS = ("area_id", "layer")
N_TICKS = 10
# Supported aggregations for map cells with multiple scores. See ``bin_scores``.
CELL_AGGREGATIONS = ("last", "mean", "max")

# Dense maps are exploded from horizontal runs of this many cells.
_RUN_CELLS = 64
# Interpolation is partitioned into bands of this many map rows.
_BAND_ROWS = 64


def bin_scores(
    scores: DataFrame, areas: DataFrame, shared_cell: str = "last"
) -> DataFrame:
    """Return one row per occupied map cell, with the map's ``height`` and ``width``, ``population`` and ``LAYERS``.

    When scores share a cell, ``last`` takes the row with the greatest longitude, then latitude, then
    population, so the result is independent of row order. ``mean`` takes the population-weighted mean
    and ``max`` takes each layer's maximum; both sum the populations.
    """
    group_keys = [*grid.MAP_CELL_KEYS, "height", "width"]
    grouped = with_map_cell(
        with_area(scores, areas, *BBOX_COLUMNS, costly=True)
    ).groupBy(*group_keys)
    if shared_cell == "last":
        last = F.max(F.struct("longitude", "latitude", "population", *LAYERS)).alias(
            "last"
        )
        return grouped.agg(last).select(
            *group_keys, *[f"last.{name}" for name in ("population", *LAYERS)]
        )
    if shared_cell not in CELL_AGGREGATIONS:
        raise ValueError(
            f"shared_cell must be one of {CELL_AGGREGATIONS}, not {shared_cell!r}."
        )
    agg_func = weighted_mean if shared_cell == "mean" else F.max
    return grouped.agg(
        F.sum("population").alias("population"),
        *[agg_func(layer).alias(layer) for layer in LAYERS],
    )


def with_map_cell(df: DataFrame) -> DataFrame:
    """Replace ``BBOX_COLUMNS`` with the map cell and the map's ``height`` and ``width``. Drop out-of-bounds rows."""
    return (
        df.withColumns({**grid.map_cell(), **grid.map_shape()})
        .where(grid.is_within_map())
        .drop(*BBOX_COLUMNS)
    )


def unpivot_layers(cells: DataFrame) -> DataFrame:
    """Unpivot the occupied cells to one row per cell and ``layer``, with that layer's ``value``."""
    doubles = cells.withColumns(
        {layer: F.col(layer).cast("double") for layer in LAYERS}
    )
    return doubles.unpivot(
        [*grid.MAP_CELL_KEYS, "height", "width"], list(LAYERS), "layer", "value"
    )


def layer_ranges(cells: DataFrame) -> DataFrame:
    """Compute the map size, ``low`` and ``high`` per area and layer, treating empty cells as 0."""
    empty_cell_sql = "IF(count(*) < bigint(height) * width, 0D, NULL)"
    return (
        unpivot_layers(cells)
        .groupBy(*LAYER_KEYS, "width", "height")
        .agg(
            F.expr(f"least(min(value), {empty_cell_sql}) AS low"),
            F.expr(f"greatest(max(value), {empty_cell_sql}) AS high"),
        )
    )


def with_ticks(ranges: DataFrame) -> DataFrame:
    """Add ``ticks``: evenly spaced values from ``low`` to ``high``, with labels truncated to integers."""
    last_tick = N_TICKS - 1
    values_sql = f"transform(sequence(0, {last_tick}), n -> IF(n = {last_tick}, high, low + n * (high - low) / {last_tick}))"
    tick_sql = (
        "named_struct('tick', n, 'tick_value', value, 'tick_label', bigint(value))"
    )
    return ranges.selectExpr(
        "*", f"transform({values_sql}, (value, n) -> {tick_sql}) AS ticks"
    )


def build_legends(cells: DataFrame) -> DataFrame:
    """Return one row per colour bar ``tick`` for each area and layer."""
    return with_ticks(layer_ranges(cells)).select(*LAYER_KEYS, F.inline("ticks"))


def densify_surface(cells: DataFrame, layer: str) -> DataFrame:
    """Return every cell of each non-empty map with its ``layer`` value, filling missing values with 0.

    Only runs of cells are shuffled and joined. They are exploded into the far more numerous cells last.
    """
    run_keys = ["area_id", "map_row", "run"]
    occupied = (
        cells.withColumn("run", F.expr(f"int(map_col div {_RUN_CELLS})"))
        # An explicit partition count stops AQE from coalescing partitions based on their small pre-explode size.
        .repartition(task_count(cells.sparkSession), *run_keys)
        .groupBy(*run_keys)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(map_col, double({layer})))) AS occupied"
            )
        )
    )
    maps = cells.select("area_id", "height", "width").distinct()
    runs = _explode_map_rows(maps).withColumn(
        "run", grid.explode_indices(F.expr(f"int(ceil(width / {_RUN_CELLS}))"))
    )
    map_cols_sql = (
        f"sequence(run * {_RUN_CELLS}, least((run + 1) * {_RUN_CELLS}, width) - 1)"
    )
    return (
        runs.join(occupied.hint("merge"), run_keys, "left")
        .selectExpr(
            "area_id", "map_row", "occupied", f"explode({map_cols_sql}) AS map_col"
        )
        .selectExpr(
            *grid.MAP_CELL_KEYS,
            f"coalesce(try_element_at(occupied, map_col), 0D) AS {layer}",
        )
    )


def cell_centres(areas: DataFrame, size: float) -> DataFrame:
    """Return the centre coordinates of every cell in each area's map, for cells of ``size`` degrees."""
    map_rows = _explode_map_rows(
        areas.select("area_id", *BBOX_COLUMNS).withColumns(grid.map_shape(size))
    )
    return map_rows.withColumn(
        "map_col", grid.explode_indices(F.col("width"))
    ).selectExpr(
        *grid.MAP_CELL_KEYS,
        f"west + (map_col + 0.5D) * {size!r}D AS longitude",
        f"north - (map_row + 0.5D) * {size!r}D AS latitude",
    )


def interpolate_empty_cells(cells: DataFrame, radius: int = 2) -> DataFrame:
    """Interpolate empty cells' scores from occupied cells within ``radius``, weighted by inverse squared distance.

    Occupied cells are shuffled once, to the row bands within their radius, and only then exploded to their neighbours.
    """
    offsets = grid.offsets_within(radius)
    # Integer weights keep the sums exact, so a mean never falls outside the range of its inputs.
    scale = math.lcm(*(dx * dx + dy * dy for dx, dy in offsets if dx or dy))
    weight_sql = f"{scale} div nullif(dx * dx + dy * dy, 0)"
    bands_sql = f"sequence(greatest(map_row - {radius}, 0) div {_BAND_ROWS}, (map_row + {radius}) div {_BAND_ROWS})"
    return (
        cells.selectExpr(
            *grid.MAP_CELL_KEYS,
            "height",
            "width",
            "score",
            f"explode({bands_sql}) AS band",
        )
        .repartition(task_count(cells.sparkSession), "area_id", "band")
        .select("*", grid.explode_offsets(offsets))
        .withColumns(
            {"map_row": F.expr("map_row + dy"), "map_col": F.expr("map_col + dx")}
        )
        .where(grid.is_within_map() & F.expr(f"map_row div {_BAND_ROWS} = band"))
        .groupBy(*grid.MAP_CELL_KEYS, "band")
        .agg(
            F.expr("max(IF(dx = 0 AND dy = 0, score, NULL)) AS own"),
            F.expr(f"sum(score * ({weight_sql})) / sum({weight_sql}) AS around"),
        )
        .selectExpr(
            *grid.MAP_CELL_KEYS,
            "coalesce(double(own), around) AS score",
            "own IS NULL AS interpolated",
        )
    )


def build_pyramid(scored_points: DataFrame, areas: DataFrame, levels: int) -> DataFrame:
    """Aggregate population, mean score and max score per map cell, doubling the cell width at each ``zoom_out``.

    The grid extends beyond the area's bounding box, with negative indices to the north and west. The finest level is
    aggregated first, then partitioned by coarsest-level cell, so all levels are aggregated without a further shuffle.
    """
    spark = scored_points.sparkSession
    axes = ("map_row", "map_col")
    aggs = [
        F.sum("population").alias("population"),
        F.sum("weighted").alias("weighted"),
        F.max("score").alias("score"),
    ]
    points_with_origin = with_area(
        scored_points.select(*LOCATION_KEYS, "population", "score"),
        areas,
        "west",
        "north",
        costly=True,
    )
    points = stage(
        points_with_origin.withColumns(grid.map_cell(floor=True)).select(
            *grid.MAP_CELL_KEYS, "population", "score"
        )
    )
    # Unlike a repartition, these settings allow partial aggregation of skewed cells before the shuffle.
    with (
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(task_count_for_rows(spark, row_count(points))),
        ),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        finest_cells = stage(
            points.selectExpr("*", "population * score AS weighted")
            .groupBy(*grid.MAP_CELL_KEYS)
            .agg(*aggs)
        )
    drop_staged(points)
    coarsest_keys = {f"widest_{axis}": F.shiftright(axis, levels - 1) for axis in axes}
    return (
        finest_cells.withColumns(coarsest_keys)
        .repartition(
            task_count_for_rows(spark, row_count(finest_cells) * levels),
            "area_id",
            *coarsest_keys,
        )
        .withColumn("zoom_out", grid.explode_indices(levels))
        .withColumns({axis: F.expr(f"shiftright({axis}, zoom_out)") for axis in axes})
        .groupBy("area_id", "zoom_out", *axes, *coarsest_keys)
        .agg(*aggs)
        .drop(*coarsest_keys)
        .selectExpr(
            "* EXCEPT (weighted, score)",
            "weighted / population AS mean_score",
            "score AS max_score",
        )
    )


def _explode_map_rows(maps: DataFrame) -> DataFrame:
    """Return one row per ``map_row`` of each map, repartitioned so that no single task explodes a large map."""
    map_rows = maps.withColumn("map_row", grid.explode_indices(F.col("height")))
    return map_rows.repartition(task_count(maps.sparkSession), "area_id", "map_row")
