"""Parse the stop feed: one JSON object per line, with a list of key/value entries under ``values``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.entries import (
    CODE_KEY,
    LATITUDE_KEY,
    LONGITUDE_KEY,
    coordinates,
    first_value,
)
from stopreach.functions.geo import has_valid_coordinates
from stopreach.operators.columns import evaluate_once
from stopreach.sources.schemas import ENTRIES

STOP_COLUMNS = ("record_id", "area_id", "stop_code", "longitude", "latitude")

_LINE_SCHEMA = f"values {ENTRIES}, misfit string"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def with_entries(feed: DataFrame) -> DataFrame:
    """Add ``readable``, true if the payload is one complete JSON object, and that object's ``entries``."""
    line = F.from_json(
        "payload", _LINE_SCHEMA, {**_STRICT_JSON, "columnNameOfCorruptRecord": "misfit"}
    )
    parsed = evaluate_once(
        feed, line=F.when(_is_single_json_object(F.col("payload")), line)
    )
    return evaluate_once(
        parsed,
        readable=F.col("line").isNotNull(),
        entries=F.when(F.col("line.misfit").isNull(), F.col("line.values")).otherwise(
            _parse_entries_fallback()
        ),
    ).drop("line")


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one valid JSON object.

    Spark's parsers stop after the first value, so the payload is wrapped in an array and followed by a sentinel.
    The sentinel is the payload's own hash, so the payload cannot forge it. It is parsed as the second element
    only if exactly one valid value precedes it.
    """
    sentinel = F.md5(payload)
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"mark":"'), sentinel, F.lit('"}]'))
    items = F.from_json(wrapped, "array<struct<mark: string>>", _STRICT_JSON)
    return payload.rlike(_OBJECT_START_PATTERN) & (F.get(items, 1)["mark"] == sentinel)


def _parse_entries_fallback() -> Column:
    """Parse the entries of the rare lines that do not match the schema. Non-object items become empty entries."""
    field_template = "get_json_object(payload, '$.values[' || place || '].{0}') AS {0}"
    entry_expr = (
        f"struct({field_template.format('key')}, {field_template.format('value')})"
    )
    return F.expr(
        f"transform(from_json(payload, 'values array<string>').values, (item, place) -> {entry_expr})"
    )


def with_position(df: DataFrame) -> DataFrame:
    """Extract ``longitude`` and ``latitude`` from ``entries``. Each is null unless it is a plain decimal."""
    return evaluate_once(df, **coordinates())


def parse_stops(feed: DataFrame) -> DataFrame:
    """Return ``STOP_COLUMNS`` for the lines with valid coordinates. Each line is parsed independently."""
    return _parse_lines(feed).where(has_valid_coordinates()).select(*STOP_COLUMNS)


def validate_lines(feed: DataFrame) -> DataFrame:
    """Return every line with its stop code, coordinates and a ``status`` of ``ok`` or its first validation error."""
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("entries").isNull() | (F.size("entries") == 0), "no_entries")
        .when(
            first_value(LONGITUDE_KEY).isNull() | first_value(LATITUDE_KEY).isNull(),
            "missing_coordinate",
        )
        .when(F.col("longitude").isNull() | F.col("latitude").isNull(), "bad_number")
        .when(~has_valid_coordinates(), "out_of_range")
        .otherwise("ok")
    )
    return _parse_lines(feed).withColumn("status", status).drop("readable", "entries")


def explode_entries(feed: DataFrame) -> DataFrame:
    """Return one row per entry with a non-null key, with its index (``place``) and a ``first_of_key`` flag."""
    return (
        with_entries(feed)
        .selectExpr(
            "record_id",
            "area_id",
            "entries.key AS keys",
            "posexplode_outer(entries) AS (place, entry)",
        )
        .where("entry.key IS NOT NULL")
        .selectExpr(
            "record_id",
            "area_id",
            "place",
            "entry.*",
            "array_position(keys, entry.key) = place + 1 AS first_of_key",
        )
    )


def _parse_lines(feed: DataFrame) -> DataFrame:
    return with_position(with_entries(feed)).withColumn(
        "stop_code", first_value(CODE_KEY)
    )
