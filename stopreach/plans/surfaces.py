"""Map surfaces and their legends."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import access
from stopreach.functions.grid import NEIGHBOURHOOD_DEG
from stopreach.operators import surfaces
from stopreach.plans.inputs import Inputs


def score_map_legends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten evenly spaced, labelled colour-bar ticks for each score map and distance map."""
    return surfaces.build_legends(Inputs(spark, data_dir).score_cells)


def surface_gap_fill(spark: SparkSession, data_dir: str, radius: int = 2) -> DataFrame:
    """Interpolate small score map gaps from nearby cells so that missing data is not mistaken for a score of 0."""
    return surfaces.interpolate_empty_cells(Inputs(spark, data_dir).score_cells, radius)


def stop_distance_surface(
    spark: SparkSession, data_dir: str, cell_size: float = NEIGHBOURHOOD_DEG
) -> DataFrame:
    """Compute the distance to the nearest stop across each area's bounding box, including unpopulated cells."""
    inputs = Inputs(spark, data_dir)
    return access.stop_distance_surface(inputs.areas, inputs.stops, cell_size)
