"""Idempotent output writers. Each can be rerun without duplicating rows."""

from pyspark.sql import DataFrame

from stopreach.sources import files

# Cap the lines per file because gzip is not splittable: each file is read by a single task.
LINES_PER_GZIP_FILE = 250_000


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing output, and read the table back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_json_lines(rows: DataFrame, path: str, compress: bool = True) -> None:
    """Write ``rows`` as JSON Lines, overwriting any existing output. Uses gzip unless ``compress`` is False."""
    gzip_options = (
        {"compression": "gzip", "maxRecordsPerFile": LINES_PER_GZIP_FILE}
        if compress
        else {}
    )
    rows.write.mode("overwrite").options(**gzip_options).option(
        "zlib.compress.level", "THREE"
    ).json(path)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition, overwriting that partition if the batch is replayed."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def append_missing(rows: DataFrame, path: str, key: str) -> None:
    """Append only the rows whose unique ``key`` is not already in the table."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        rows = rows.join(
            spark.read.schema(rows.schema).parquet(path), key, "anti"
        ).select(*rows.columns)
    rows.write.mode("append").parquet(path)
