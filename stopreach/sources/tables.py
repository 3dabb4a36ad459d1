"""Table readers with explicit schemas. Inputs are stored as ``<table>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.functions.colour import MAX_LEGEND_COLOURS, Legend, LegendColour
from stopreach.sources import files, schemas

# Micro-batch size limit when processing a backlog. This also bounds the size of any hot key within a batch.
STREAM_BATCH_BYTES = 8 * 1024**3

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read an input table defined in ``schemas.TABLES``. ``spread_by`` is the key passed to ``spread_if_small``."""
    path = table_path(data_dir, name)
    rows = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return spread_if_small(rows, path, spread_by) if spread_by else rows


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files. See ``read_table``."""
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "maxBytesPerTrigger", STREAM_BATCH_BYTES
    )
    # Files may be moved in long after they were written, so effectively disable the file age limit.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a plain path to be a directory; use a glob so that a single file also works.
    rows = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        spread_if_small(rows, table_path(data_dir, name), spread_by)
        if spread_by
        else rows
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines. Values that do not match the schema become null instead of failing the job."""
    return spark.read.schema(schema).json(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written to ``path`` by ``sinks.append_batch``, if any. ``schema`` may include ``batch``."""
    empty = empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(empty.columns)
        if files.exists(spark, path)
        else empty
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_legend(spark: SparkSession, path: str) -> Legend:
    """Collect and validate the colours of a ``map_palette`` table, for building classification expressions."""
    palette = spark.read.schema(schemas.TABLES["map_palette"]).parquet(path)
    colours = [
        LegendColour(*row)
        for row in palette.select(*LegendColour._fields).take(MAX_LEGEND_COLOURS + 1)
    ]
    if not 0 < len(colours) <= MAX_LEGEND_COLOURS or any(
        None in colour or min(colour) < 0 for colour in colours
    ):
        raise ValueError(
            f"A legend needs 1 to {MAX_LEGEND_COLOURS} colours, without null or negative values."
        )
    return colours


def spread_if_small(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` if the source files at ``path`` are too small to split across all cores.

    Larger inputs are not shuffled.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if files.is_smaller_than(spark, path, cores * _SMALLEST_SPLIT_BYTES)
        else rows
    )
