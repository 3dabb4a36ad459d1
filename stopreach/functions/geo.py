"""Great-circle distance calculations.

Reported distances use the haversine formula. Joins compare squared chords between unit vectors
instead: a squared chord is four times the haversine of the angle, so it orders pairs the same way
(to within nanometres) and needs no trigonometry per pair.
"""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
LON_LAT = ("longitude", "latitude")
AXES = ("x", "y", "z")


def haversine_of_angle(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the haversine of the central angle (0 to 1), which grows roughly with the squared distance."""
    return F.expr(_haversine_sql(lon1, lat1, lon2, lat2))


def haversine_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the great-circle distance in metres, given the names of coordinate columns in degrees."""
    return F.expr(haversine_m_sql(lon1, lat1, lon2, lat2))


def haversine_m_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return ``haversine_m`` as a SQL expression string."""
    haversine = _haversine_sql(lon1, lat1, lon2, lat2)
    return f"{2 * EARTH_RADIUS_M}D * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0D)))"


def register_distance_function(spark: SparkSession, name: str = "haversine_m") -> None:
    """Register the SQL function ``name(lon1, lat1, lon2, lat2)``. Spark inlines it, so no Python runs per row."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE)"
        f" RETURNS DOUBLE RETURN {haversine_m_sql('lon1', 'lat1', 'lon2', 'lat2')}"
    )


def has_valid_coordinates() -> Column:
    """Return true if longitude is in [-180, 180] and latitude is in [-90, 90]; false for null and NaN.

    Uses simple comparisons to allow predicate pushdown to the Parquet scan.
    """
    return F.expr(
        "longitude IS NOT NULL AND longitude >= -180 AND longitude <= 180"
        " AND latitude IS NOT NULL AND latitude >= -90 AND latitude <= 90"
    )


def is_inside_bbox() -> Column:
    """Return true if the row's coordinates are within its area's bounding box, edges included."""
    return F.expr(
        "west <= longitude AND longitude <= east AND south <= latitude AND latitude <= north"
    )


def vector_columns(name: str) -> list[str]:
    """Return the x, y and z column names of the vector ``name``."""
    return [f"{name}_{axis}" for axis in AXES]


def unit_vector(name: str) -> dict[str, Column]:
    """Convert the row's coordinates to a 3D unit vector, keyed by ``vector_columns(name)``."""
    lon = "radians(longitude)"
    lat = "radians(latitude)"
    components = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
    return {
        column: F.expr(component)
        for column, component in zip(vector_columns(name), components)
    }


def squared_chord(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between the vectors named by ``left`` and ``right``."""
    deltas = [
        f"({a} - {b})" for a, b in zip(vector_columns(left), vector_columns(right))
    ]
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def metres_to_degrees(metres: float) -> float:
    """Convert a distance in metres to degrees of latitude."""
    return math.degrees(metres / EARTH_RADIUS_M)


def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
