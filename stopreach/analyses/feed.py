"""Views of the raw stop feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.entries import (
    CODE_KEY,
    LATITUDE_KEY,
    LONGITUDE_KEY,
    first_value,
    parse_iso_date,
)
from stopreach.operators.feed import explode_entries, with_entries
from stopreach.operators.ordered import prepare_ordered_rows

# Feed keys whose values are kept as strings.
TEXT_KEYS = (
    CODE_KEY,
    "stop_name",
    "street_id",
    "direction",
    LONGITUDE_KEY,
    LATITUDE_KEY,
)


def pivot_feed_entries(feed: DataFrame) -> DataFrame:
    """Pivot entries into one column per known key, dropping lines with no entries. Runs row-wise, without a shuffle."""
    lines = with_entries(feed).where(F.size("entries") > 0)
    text_columns = [first_value(key).alias(key) for key in TEXT_KEYS]
    return lines.select(
        "record_id",
        "area_id",
        *text_columns,
        parse_iso_date(first_value("valid_from")).alias("valid_from")
    )


def explode_coordinate_entries(feed: DataFrame) -> DataFrame:
    """Return one row per longitude or latitude entry, including duplicates. ``place`` is its 0-based index in the line."""
    return (
        explode_entries(feed)
        .where(F.col("key").isin(LONGITUDE_KEY, LATITUDE_KEY))
        .drop("first_of_key")
    )


def profile_keys(feed: DataFrame) -> DataFrame:
    """Profile each ``entry_key``: counts of entries, lines, areas, nulls and distinct values, and maximum value length."""
    return (
        explode_entries(feed)
        .groupBy(F.col("key").alias("entry_key"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if("first_of_key").alias("n_lines"),
            F.count_distinct("area_id").alias("n_areas"),
            F.count_if(F.isnull("value")).alias("n_null"),
            F.count_distinct("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def pair_coordinates_by_position(feed: DataFrame) -> DataFrame:
    """Pair each area's coordinates in read order across line boundaries, flagging pairs that span two lines as ``mixed``.

    One missing coordinate misaligns all later pairs in its area, which is why ``parse_stops`` pairs within a line.
    """
    numbered_entries = prepare_ordered_rows(
        explode_coordinate_entries(feed), ["area_id"], ["record_id", "place"]
    ).with_position("entry_no")

    def first_value_for_key(key: str) -> Column:
        return F.min_by("value", F.when(F.col("key") == key, F.col("entry_no")))

    return (
        numbered_entries.frame()
        .groupBy("area_id", F.expr("entry_no div 2 AS pair_no"))
        .agg(
            F.min("record_id").alias("first_record_id"),
            first_value_for_key(LONGITUDE_KEY).alias("longitude_text"),
            first_value_for_key(LATITUDE_KEY).alias("latitude_text"),
            F.expr("min(record_id) <> max(record_id) AS mixed"),
        )
    )
