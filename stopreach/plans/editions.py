"""Quality checks on each edition of the published map files."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import editions
from stopreach.operators import images, raster
from stopreach.plans.inputs import Inputs


def apportion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's population error from rounding the population per density unit to an integer."""
    inputs = Inputs(spark, data_dir)
    return editions.apportion_drift(inputs.map_tiles, inputs.areas)


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pixel transitions between density classes across consecutive editions of each area's map."""
    inputs = Inputs(spark, data_dir)
    return editions.edition_changes(inputs.map_tiles)


def map_survey_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the population distribution of each area's latest map with that of its surveyed points."""
    inputs = Inputs(spark, data_dir)
    latest_editions = images.latest_editions(
        images.readable_files(images.validate_files(inputs.map_files))
    )
    tiles = images.decode_selected_images(
        inputs.map_files, latest_editions, inputs.legend
    )
    map_points = raster.to_points(images.as_rasters(tiles), inputs.areas)
    return editions.map_survey_comparison(map_points, inputs.points, inputs.areas)
