"""Scoring grid diagnostics: cell summaries and missed-stop audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import scoring_grid
from stopreach.functions.grid import SCORING_CELL_DEG, ScoringGrid
from stopreach.plans.inputs import Inputs


def grid_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the points, population and stops in each scoring grid cell."""
    inputs = Inputs(spark, data_dir)
    return scoring_grid.cell_summary(inputs.points, inputs.stops, inputs.areas)


def grid_neighbour_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate cells for stops (populated cells and their neighbours) with their surrounding population."""
    inputs = Inputs(spark, data_dir)
    return scoring_grid.neighbour_cells(inputs.points, inputs.areas)


def grid_nearest_stops(spark: SparkSession, data_dir: str, ring: int = 0) -> DataFrame:
    """Find the three nearest stops in each point's grid cell, which determine the mean distance in its score."""
    inputs = Inputs(spark, data_dir)
    return scoring_grid.nearest_candidates(
        inputs.points, inputs.stops, inputs.areas, ScoringGrid(ring=ring)
    )


def grid_miss_audit(
    spark: SparkSession,
    data_dir: str,
    cell_sizes: Sequence[float] = (0.01, 0.025, 0.05, 0.1),
) -> DataFrame:
    """Count the nearby stops that the scoring grid misses at each cell size, to help tune its cell size and ring."""
    inputs = Inputs(spark, data_dir)
    return scoring_grid.audit_missed_pairs(
        inputs.points, inputs.stops, inputs.areas, cell_sizes
    )


def grid_score_loss(
    spark: SparkSession,
    data_dir: str,
    cell_size: float = SCORING_CELL_DEG,
    ring: int = 0,
) -> DataFrame:
    """Compute the population per area whose score is underestimated because the grid misses nearby stops."""
    inputs = Inputs(spark, data_dir)
    return scoring_grid.score_loss(
        inputs.points, inputs.stops, inputs.areas, ScoringGrid(cell_size, ring)
    )
