"""Vectorised spherical geometry for coordinates in degrees."""

import numpy as np

from stopreach.functions.geo import EARTH_RADIUS_M

_HALF_DEGREE = np.pi / 360


def to_vectors(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    """Convert coordinates to unit vectors, with x, y and z along the first axis."""
    lon = np.radians(longitude)
    lat = np.radians(latitude)
    cos_lat = np.cos(lat)
    return np.array([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def to_degrees(vector: np.ndarray) -> tuple[float, float]:
    """Convert a single vector to longitude and latitude in degrees."""
    x, y, z = vector
    return float(np.degrees(np.arctan2(y, x))), float(
        np.degrees(np.arctan2(z, np.hypot(x, y)))
    )


def haversines(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute the haversine of the central angle between points.

    It increases with distance. Its square root is half the chord length, which satisfies the triangle inequality.
    """
    result = np.sin((lon2 - lon1) * _HALF_DEGREE) ** 2
    result *= np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    result += np.sin((lat2 - lat1) * _HALF_DEGREE) ** 2
    return result


def metres_to_haversine(metres: np.ndarray) -> np.ndarray:
    """Convert great-circle distances to haversines, returning infinity beyond the antipodal distance."""
    angle = metres / EARTH_RADIUS_M
    return np.where(angle > np.pi, np.inf, np.sin(np.minimum(angle, np.pi) / 2) ** 2)


def haversine_to_metres(haversine: np.ndarray) -> np.ndarray:
    """Convert haversines to great-circle distances in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * np.arctan2(np.sqrt(haversine), np.sqrt(np.maximum(1 - haversine, 0)))
    )
