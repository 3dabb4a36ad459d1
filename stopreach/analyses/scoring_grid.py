"""Scoring grid diagnostics: per-cell statistics, missed point-stop pairs and score loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.analyses.access import format_ranked_stops
from stopreach.functions import bands, grid
from stopreach.functions.arithmetic import sum_where, weighted_mean
from stopreach.functions.grid import SAME_CELL_GRID, ScoringGrid
from stopreach.operators.nearest import nearest
from stopreach.operators.points import LOCATION_KEYS, stop_locations, with_area
from stopreach.operators.proximity import aggregate_within, closer_than, join_within
from stopreach.operators.scoring import (
    NEAREST_STOPS,
    replicate_to_neighbour_cells,
    with_scoring_cell,
)


def cell_summary(points: DataFrame, stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the point count, population, stop count and ``people_per_stop`` of each cell containing a point or a stop."""
    gridded_points = with_scoring_cell(points, areas).select(
        *grid.CELL_KEYS, "population"
    )
    gridded_stops = with_scoring_cell(stops, areas).select(*grid.CELL_KEYS, "record_id")
    return (
        gridded_points.unionByName(gridded_stops, allowMissingColumns=True)
        .groupBy(*grid.CELL_KEYS)
        .agg(
            F.count("population").alias("n_points"),
            F.expr("coalesce(sum(population), 0) AS population"),
            F.count("record_id").alias("n_stops"),
        )
        .withColumn("people_per_stop", F.try_divide("population", "n_stops"))
    )


def neighbour_cells(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the inhabited cell count and population of the 3x3 block around each inhabited or adjacent cell."""
    inhabited_cells = (
        with_scoring_cell(points, areas)
        .groupBy(*grid.CELL_KEYS)
        .agg(F.sum("population").alias("population"))
    )
    return (
        replicate_to_neighbour_cells(inhabited_cells, 1)
        .groupBy(*grid.CELL_KEYS)
        .agg(
            F.expr("bool_or(dx = 0 AND dy = 0) AS inhabited"),
            F.expr("int(count(*)) AS inhabited_cells"),
            F.sum("population").alias("block_population"),
        )
    )


def nearest_candidates(
    points: DataFrame,
    stops: DataFrame,
    areas: DataFrame,
    scoring_grid: ScoringGrid = SAME_CELL_GRID,
) -> DataFrame:
    """Return each point's nearest stops among its grid candidates. These stops determine its mean distance."""
    candidates = replicate_to_neighbour_cells(
        with_scoring_cell(stops, areas, scoring_grid), scoring_grid.ring
    )
    gridded_points = with_scoring_cell(
        points.select("point_id", *LOCATION_KEYS), areas, scoring_grid
    )
    return format_ranked_stops(
        nearest(gridded_points, candidates, NEAREST_STOPS, grid.CELL_KEYS)
    )


def audit_missed_pairs(
    points: DataFrame, stops: DataFrame, areas: DataFrame, cell_sizes: Sequence[float]
) -> DataFrame:
    """Count in-range point-stop pairs per area and cell size: in total, in the same cell, and at most one cell apart."""
    grids = [ScoringGrid(size) for size in cell_sizes]
    gridded_points = _with_cells(points.select(*LOCATION_KEYS), areas, grids, "point")
    gridded_stops = _with_cells(stop_locations(stops), areas, grids, "stop")
    audit_structs = [
        F.struct(
            F.lit(size).alias("cell_size"),
            F.expr("coalesce(sum(n_stops), 0) AS near_pairs"),
            sum_where(_within_ring(grid_index, 0), "n_stops").alias("same_cell_pairs"),
            sum_where(_within_ring(grid_index, 1), "n_stops").alias("ring_pairs"),
        )
        for grid_index, size in enumerate(cell_sizes)
    ]
    pairs = join_within(gridded_points, gridded_stops, bands.MAX_DISTANCE_M, "left")
    return (
        pairs.groupBy("area_id")
        .agg(F.array(*audit_structs).alias("audits"))
        .select("area_id", F.inline("audits"))
    )


def score_loss(
    points: DataFrame,
    stops: DataFrame,
    areas: DataFrame,
    scoring_grid: ScoringGrid = SAME_CELL_GRID,
) -> DataFrame:
    """Return each area's weighted mean score with and without the grid, and the population that scores lower with it."""
    gridded_points = _with_cells(points, areas, [scoring_grid], "point")
    gridded_stops = _with_cells(stop_locations(stops), areas, [scoring_grid], "stop")
    band_weights = [
        F.when(closer_than(band.upper_m), F.col("n_stops") * band.weight)
        for band in bands.BANDS
    ]
    weight = F.coalesce(*band_weights, F.lit(0))
    grid_weight = F.when(_within_ring(0, scoring_grid.ring), weight).otherwise(0)
    point_weights = aggregate_within(
        gridded_points,
        gridded_stops,
        bands.MAX_DISTANCE_M,
        seen=F.sum(grid_weight),
        weight=F.sum(weight),
    )
    scored_points = point_weights.withColumns(
        {"grid_score": bands.score("seen"), "gridless_score": bands.score("weight")}
    )
    return scored_points.groupBy("area_id").agg(
        F.sum("population").alias("population"),
        sum_where(F.expr("grid_score < gridless_score"), "population").alias(
            "underscored_population"
        ),
        weighted_mean("grid_score").alias("mean_grid_score"),
        weighted_mean("gridless_score").alias("mean_gridless_score"),
    )


def _with_cells(
    df: DataFrame, areas: DataFrame, grids: Sequence[ScoringGrid], prefix: str
) -> DataFrame:
    """Add ``<prefix>_cell_x_<grid_index>`` and ``<prefix>_cell_y_<grid_index>`` columns for each grid."""
    cell_columns = {
        f"{prefix}_{name}_{grid_index}": column
        for grid_index, scoring_grid in enumerate(grids)
        for name, column in scoring_grid.cell().items()
    }
    return (
        with_area(df, areas, "west", "south")
        .withColumns(cell_columns)
        .drop("west", "south")
    )


def _within_ring(grid_index: int, ring: int) -> Column:
    axis_distances = [
        f"abs(point_cell_{axis}_{grid_index} - stop_cell_{axis}_{grid_index})"
        for axis in "xy"
    ]
    return F.expr(" AND ".join(f"{distance} <= {ring}" for distance in axis_distances))
