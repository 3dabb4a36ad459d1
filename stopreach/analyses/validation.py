"""Validate raw input rows and suggest repairs for unambiguous errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.entries import (
    LATITUDE_KEY,
    LONGITUDE_KEY,
    first_value,
    parse_decimal,
)
from stopreach.functions.geo import LON_LAT, is_inside_bbox, has_valid_coordinates
from stopreach.operators import images
from stopreach.operators.columns import evaluate_once
from stopreach.operators.feed import with_entries
from stopreach.operators.joins import join_lookup
from stopreach.operators.points import BBOX_COLUMNS, is_valid_point, with_area
from stopreach.operators.scoring import POOLED_POINT_KEYS

# Coordinates of at least this magnitude are treated as microdegrees. The sentinel value -999 is below the threshold.
_MICRO_DEGREES_THRESHOLD = 1000


def validate_points(raw_points: DataFrame, areas: DataFrame) -> DataFrame:
    """Add a ``status`` column with ``ok`` or the first failed check. Among duplicates, the lowest id is kept."""
    status = (
        F.when(~has_valid_coordinates(), "bad_position")
        .when(F.expr("(population > 0) IS NOT TRUE"), "bad_population")
        .when(F.isnull("west"), "unknown_area")
        .when(~is_inside_bbox(), "outside_box")
        .when(F.expr("point_id > first_id"), "repeat")
        .otherwise("ok")
    )
    valid_points = raw_points.where(is_valid_point())
    groups = valid_points.groupBy(*POOLED_POINT_KEYS).agg(
        F.min("point_id").alias("first_id"), F.count("*").alias("copies")
    )
    with_first_id = join_lookup(
        valid_points, groups.where("copies > 1"), POOLED_POINT_KEYS, "left"
    )
    all_points = with_first_id.unionByName(
        raw_points.where(~is_valid_point()), allowMissingColumns=True
    )
    with_bbox = with_area(all_points, areas, *BBOX_COLUMNS, how="left", costly=True)
    return with_bbox.select(*raw_points.columns, status.alias("status"))


def validate_images(tiles: DataFrame) -> DataFrame:
    """Return each classified image's size and ``status``: ``ok``, ``blank`` or the reason it is unreadable."""
    readable_by_image = tiles.where("pixels IS NOT NULL").groupBy("image_id")
    content_status = readable_by_image.agg(
        F.expr("IF(max(array_max(pixels)) > 0, 'ok', 'blank') AS verdict")
    )
    return (
        images.image_files(tiles)
        .join(content_status, "image_id", "left")
        .selectExpr(
            *images.IMAGE_KEYS,
            "coalesce(verdict, status) AS status",
            "n_bytes",
            "width",
            "height"
        )
    )


def point_repairs(raw_points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return corrected coordinates for points that are in their bounding box only after the listed ``repairs``."""
    return _repair_coordinates(raw_points, areas).select(
        "point_id", "area_id", "repairs", *LON_LAT
    )


def stop_feed_repairs(feed: DataFrame, areas: DataFrame) -> DataFrame:
    """Repair feed lines as in ``point_repairs``, also fixing uppercase keys and decimal commas."""
    lowercase_entries = F.expr(
        "transform(entries, entry -> struct(lower(entry.key) AS key, entry.value AS value))"
    )
    lines = with_entries(feed).select(
        "record_id", "area_id", "entries", lowercase_entries.alias("any_case")
    )
    raw_coordinates = evaluate_once(
        lines,
        exact=_coordinate_strings("entries"),
        lenient=_coordinate_strings("any_case"),
    )
    parsed = evaluate_once(
        raw_coordinates,
        key_case=F.col("exact") != F.col("lenient"),
        decimal_comma=F.array_join("lenient", "").contains(","),
        numbers=F.transform(
            "lenient", lambda text: parse_decimal(F.translate(text, ",", "."))
        ),
    )
    with_coordinates = parsed.withColumns(
        {"longitude": F.col("numbers")[0], "latitude": F.col("numbers")[1]}
    )
    repaired = _repair_coordinates(with_coordinates, areas, "key_case", "decimal_comma")
    return repaired.select("record_id", "area_id", "repairs", *LON_LAT)


def _coordinate_strings(entries_col: str) -> Column:
    return F.array(
        first_value(LONGITUDE_KEY, entries_col), first_value(LATITUDE_KEY, entries_col)
    )


def _repair_coordinates(
    df: DataFrame, areas: DataFrame, *repair_flag_cols: str
) -> DataFrame:
    """Convert microdegrees to degrees, swap coordinates outside the bounding box, and return the fixed rows.

    ``repair_flag_cols`` names the boolean columns that flag repairs already applied.
    """
    is_micro_degrees = [F.abs(axis) >= _MICRO_DEGREES_THRESHOLD for axis in LON_LAT]
    first, second = (
        F.col(axis) / F.when(is_micro, 1e6).otherwise(1.0)
        for axis, is_micro in zip(LON_LAT, is_micro_degrees)
    )
    scaled = evaluate_once(
        df,
        micro_degrees=is_micro_degrees[0] | is_micro_degrees[1],
        first=first,
        second=second,
    )
    repairs = [
        F.when(F.col(name), name)
        for name in (*repair_flag_cols, "micro_degrees", "swapped")
    ]
    return (
        with_area(scaled, areas, *BBOX_COLUMNS)
        .withColumns({"longitude": F.col("first"), "latitude": F.col("second")})
        .withColumn("swapped", ~is_inside_bbox())
        .withColumn("longitude", F.expr("IF(swapped, second, first)"))
        .withColumn("latitude", F.expr("IF(swapped, first, second)"))
        .withColumn("repairs", F.concat_ws(",", *repairs))
        .where(is_inside_bbox() & (F.col("repairs") != ""))
    )
