"""Readers for inputs delivered as raw files rather than tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.session import task_count
from stopreach.sources import schemas
from stopreach.sources.named_files import list_empty_files
from stopreach.sources.other_formats import read_as_png
from stopreach.sources.tables import read_json_lines, spread_if_small

_FILE_NAME_PATTERN = r"^(-?[0-9]+)_(-?[0-9]+)[_.]"


def read_image_files(
    spark: SparkSession, path: str, area_id: int | None = None, convert: bool = False
) -> DataFrame:
    """Recursively read the files at ``path`` as ``map_images`` rows, using modification time as ``published_at``.

    IDs are parsed from file names of the form ``<area_id>_<image_id>.png`` or ``<area_id>_<image_id>_<anything>``.
    For other names, the image ID is a hash of the path and the area ID is null. If set, ``area_id`` applies to all
    files regardless of name. With ``convert``, files that Spark can decode are re-encoded as plain PNGs, and the
    rest are left unchanged.
    """
    file_name = F.substring_index("path", "/", -1)
    image_col = F.xxhash64("path")
    area_col = F.lit(area_id).cast("long")
    if area_id is None:
        area_col, parsed_id = (
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, idx).try_cast("long")
            for idx in (1, 2)
        )
        image_col = F.coalesce(parsed_id, image_col)
    images = _read_all_files(spark, path, convert).select(
        image_col.alias("image_id"),
        area_col.alias("area_id"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("published_at"),
        F.col("content").alias("image_bytes"),
    )
    # Repartition to avoid skew: Spark packs the largest files into the first tasks and creates many small-file tasks.
    return images.repartition(task_count(spark), "image_id")


def read_points(
    spark: SparkSession, path: str, area_id: int | None = None
) -> DataFrame:
    """Read ``populated_points`` rows from JSON Lines, optionally overriding their ``area_id``."""
    return override_area_id(
        read_json_lines(spark, path, schemas.TABLES["populated_points"]), area_id
    )


def read_feed(spark: SparkSession, path: str, area_id: int | None = None) -> DataFrame:
    """Read ``stop_feed`` rows from JSON Lines or, if ``area_id`` is set, from that area's payloads, one per line."""
    if area_id is None:
        feed = read_json_lines(spark, path, schemas.TABLES["stop_feed"])
    else:
        feed = spark.read.text(path).select(
            F.monotonically_increasing_id().alias("record_id"),
            F.lit(area_id).cast("long").alias("area_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("value").alias("payload"),
        )
    return spread_if_small(feed, path, "record_id")


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path`` into a ``text`` column, one row per line."""
    return spark.read.option("recursiveFileLookup", "true").text(path).toDF("text")


def override_area_id(df: DataFrame, area_id: int | None) -> DataFrame:
    """Set ``area_id`` on every row, or return ``df`` unchanged if ``area_id`` is None."""
    return (
        df if area_id is None else df.withColumn("area_id", F.lit(area_id).cast("long"))
    )


def _read_all_files(spark: SparkSession, path: str, convert: bool) -> DataFrame:
    """Read binary files, including the empty ones that Spark's ``binaryFile`` source skips, so they can be reported."""
    source = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    if convert:
        source = source.select("*", "_metadata.file_path")
        source = source.join(
            read_as_png(spark, path).hint("merge"), "file_path", "left"
        )
        source = source.withColumn("content", F.coalesce("png", "content"))
    df = source.select("path", "modificationTime", "content")
    return df.unionByName(
        list_empty_files(spark, path).toDF("path", "modificationTime"),
        allowMissingColumns=True,
    )
