"""Cluster each area's population into service districts, with a hub at the centroid of each."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import geo
from stopreach.functions.arithmetic import weighted_mean
from stopreach.functions.geo import LON_LAT
from stopreach.kernels import sphere
from stopreach.models.kmeans import KMeans
from stopreach.models.refinement import iterate_until_converged
from stopreach.operators.joins import join_lookup

# A hub has converged once it is within this distance of the centroid of its points.
HUB_TOLERANCE_M = 20.0
# Each area is aggregated on a grid with this many cells per side, regardless of its point count.
SUMMARY_CELLS = 256

_N_HUBS = 4
_FINEST_CELL_DEG = 1e-9


def fit_hubs(points: DataFrame) -> DataFrame:
    """Fit up to four hubs per area, with ``hub_no`` (from 1, west to east) and the ``population`` nearest to each.

    Hubs are initialized from the four quadrants around the area's centroid, and the result is never worse than
    that initialization. ``points`` is scanned multiple times.
    """
    kmeans = KMeans(
        LON_LAT,
        "population",
        _N_HUBS,
        partial(geo.haversine_of_angle, *LON_LAT),
        _to_unit_vectors,
    )
    points_with_grid = join_lookup(points, _area_grid_params(points), ["area_id"])
    quadrant = F.expr(
        "2 * int(longitude >= mean_longitude) + int(latitude >= mean_latitude)"
    )
    cell_keys = [
        F.expr(f"floor(({axis} - mean_{axis}) / {axis}_cell)") for axis in LON_LAT
    ]

    def update_centres(trials: DataFrame) -> DataFrame:
        shift = geo.haversine_m_sql(
            "c.centre[0]", "c.centre[1]", "c.mean[0]", "c.mean[1]"
        )
        return kmeans.best_trial(points, trials).selectExpr(
            "*",
            "0 AS trial",
            "sort_array(clusters.mean) AS centres",
            f"forall(clusters, c -> {shift} <= {HUB_TOLERANCE_M}) AS settled",
        )

    hubs = kmeans.each_cluster(
        iterate_until_converged(
            kmeans.propose(points_with_grid, quadrant, cell_keys), update_centres
        ),
        "hub_no",
    )
    return hubs.withColumn("hub_no", F.col("hub_no") + 1)


def _area_grid_params(points: DataFrame) -> DataFrame:
    """Compute the weighted centroid and summary grid cell size for each area."""
    aggregates = []
    for axis in LON_LAT:
        cell_size = (F.max(axis) - F.min(axis)) / SUMMARY_CELLS
        aggregates.append(
            F.greatest(cell_size, F.lit(_FINEST_CELL_DEG)).alias(f"{axis}_cell")
        )
        aggregates.append(weighted_mean(axis).alias(f"mean_{axis}"))
    return points.groupBy("area_id").agg(*aggregates)


def _to_unit_vectors(positions: np.ndarray) -> np.ndarray:
    return sphere.to_vectors(*positions.T).T
