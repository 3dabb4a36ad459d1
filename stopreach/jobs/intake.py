"""Validate raw inputs on ingestion: keep valid records and quarantine the rest with the failure reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.analyses import validation
from stopreach.functions.colour import CHANNELS
from stopreach.jobs.points import report_unreadable
from stopreach.operators import feed, images
from stopreach.operators.joins import join_lookup
from stopreach.plans.inputs import Inputs
from stopreach.sources import sinks
from stopreach.sources.scratch import new_folder, stage


def points_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Name what is wrong with each delivered point, and sort it into ``valid_points`` or ``quarantined_points``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "intake")
    validated = stage(validation.validate_points(inputs.delivered_points, inputs.areas))
    sinks.write_table(
        validated.where("status = 'ok'").drop("status"), f"{output}/valid_points"
    )
    sinks.write_table(validated.where("status <> 'ok'"), f"{output}/quarantined_points")
    return validated.select("point_id", "area_id", "status")


def stop_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each raw feed line and append new records to ``stops`` or ``quarantined_lines``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "intake")
    validated = stage(
        feed.validate_lines(inputs.feed).withColumn(
            "payload", F.expr("IF(status = 'ok', NULL, payload)")
        )
    )
    valid_lines = validated.where("status = 'ok'")
    invalid_lines = validated.where("status <> 'ok'")
    sinks.append_missing(
        valid_lines.select(*feed.STOP_COLUMNS), f"{output}/stops", "record_id"
    )
    sinks.append_missing(
        invalid_lines.select(*inputs.feed.columns, "status"),
        f"{output}/quarantined_lines",
        "record_id",
    )
    return validated.select("record_id", "area_id", "status")


def image_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Say which map files can be used, and put the unreadable ones, bytes and all, in ``quarantined_images``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "intake")
    unreadable = images.unreadable_files(inputs.map_tiles).select("image_id", "status")
    sinks.write_table(
        join_lookup(inputs.map_files, unreadable, ["image_id"]),
        f"{output}/quarantined_images",
    )
    return validation.validate_images(inputs.map_tiles)


def image_pixels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode all map files into one row per pixel, and list files that fail to decode in ``unreadable``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "intake")
    tiles = images.decode_images(inputs.map_files)
    report_unreadable(tiles, output)
    return images.pixels(tiles).select("image_id", "pixel_row", "pixel_col", *CHANNELS)
