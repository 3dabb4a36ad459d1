"""Find each area's geometric median: the position that minimizes the population-weighted mean distance.

Each iteration computes the exact cost of an area's current centre and aggregates the points into sectors and
rings around it. Replacing points with their mean never increases the cost, so the summary's minimum cost is a
lower bound on the true minimum. An area has converged when its cost is within tolerance of that bound;
otherwise the summary's optimum becomes the next centre.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import geo
from stopreach.kernels import sphere
from stopreach.kernels.centres import spherical_median
from stopreach.models.refinement import iterate_until_converged
from stopreach.operators.joins import join_lookup
from stopreach.sources.scratch import row_count

# A centre has converged once its cost is within this relative or absolute (metres) tolerance of the minimum.
TOLERANCE = 0.0007
TOLERANCE_M = 0.7

# The summary's polar grid: sector count, ratio between consecutive ring radii, and minimum radius.
_SECTORS = 128
_RING_RATIO = 1.25
_FIRST_RING_M = 0.25
_CENTRE_COLUMNS = ("centre_longitude", "centre_latitude")
_ITERATION_SCHEMA = (
    "area_id bigint, population bigint, longitude double, latitude double, mean_distance_m double,"
    " centre_longitude double, centre_latitude double, settled boolean"
)


def find_median_centres(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each area's ``population`` and the position that minimizes the weighted ``mean_distance_m`` to its points.

    The search starts at the centre of the area's bounding box. ``points`` is scanned multiple times.
    """
    initial_centres = areas.selectExpr(
        "area_id", "(west + east) / 2", "(south + north) / 2"
    ).toDF("area_id", *_CENTRE_COLUMNS)

    def update_centres(centres: DataFrame) -> DataFrame:
        return (
            _summarise(points, centres)
            .groupBy("area_id")
            .applyInArrow(_evaluate_centre, _ITERATION_SCHEMA)
        )

    return iterate_until_converged(initial_centres, update_centres).drop(
        *_CENTRE_COLUMNS
    )


def _summarise(points: DataFrame, centres: DataFrame) -> DataFrame:
    bearing = "atan2(latitude - centre_latitude, (longitude - centre_longitude) * cos(radians(centre_latitude)))"
    sector = F.expr(f"floor({bearing} / {math.tau / _SECTORS}D) AS sector")
    ring = F.expr(
        f"floor(log({_RING_RATIO}D, greatest(metres, {_FIRST_RING_M}D))) AS ring"
    )
    return (
        join_lookup(
            points,
            centres.select("area_id", *_CENTRE_COLUMNS),
            ["area_id"],
            max_rows=row_count(centres),
        )
        .withColumns(
            {
                "metres": geo.haversine_m(*geo.LON_LAT, *_CENTRE_COLUMNS),
                **geo.unit_vector("at"),
            }
        )
        .groupBy("area_id", *_CENTRE_COLUMNS, ring, sector)
        .agg(
            F.expr("sum(population) AS population"),
            F.expr("sum(population * metres) AS person_metres"),
            *[
                F.expr(f"sum(population * at_{axis}) AS sum_{axis}")
                for axis in geo.AXES
            ],
        )
    )


def _evaluate_centre(summary: pa.Table) -> pa.Table:
    """Return the cost of one area's current centre, whether it has converged, and the next candidate centre."""
    weights = summary["population"].to_numpy()
    sums = np.array([summary[name].to_numpy() for name in geo.vector_columns("sum")])
    current_centre = [summary[name][0].as_py() for name in _CENTRE_COLUMNS]
    cost = summary["person_metres"].to_numpy().sum() / weights.sum()
    next_centre, mean_angle = spherical_median(
        sums / np.linalg.norm(sums, axis=0), weights, sphere.to_vectors(*current_centre)
    )
    lower_bound = mean_angle * geo.EARTH_RADIUS_M
    result = {
        "area_id": summary["area_id"][0].as_py(),
        "population": weights.sum(),
        **dict(zip(geo.LON_LAT, current_centre)),
        "mean_distance_m": cost,
        **dict(zip(_CENTRE_COLUMNS, sphere.to_degrees(next_centre))),
        "settled": bool(
            cost - lower_bound <= max(TOLERANCE * lower_bound, TOLERANCE_M)
        ),
    }
    return pa.Table.from_pylist([result])
