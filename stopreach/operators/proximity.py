"""Distance joins on geographic coordinates.

The globe is divided into latitude bands one search radius high, and each band into cells of about
the same width. Each origin is assigned to one cell; each target is replicated to every cell that its
search circle overlaps, usually nine. This turns the search into an equi-join that matches each pair
exactly once, including across the antimeridian and the poles.

Origins and targets must both have ``area_id``, ``longitude`` and ``latitude``, and share no other column names.
Rows only match within the same area.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions import geo
from stopreach.functions.bands import BANDS
from stopreach.operators.joins import fits_broadcast
from stopreach.operators.skew import SALT, salt_hot_keys, estimate_total_load
from stopreach.session import task_count_for_rows
from stopreach.sources.scratch import row_count, stage

# A search circle overlaps three latitude bands and at most five cells per band, or a few more near a pole.
_COPIES_PER_TARGET = 15
# Pad the search radius by this factor so that floating-point error never drops a pair.
_MARGIN = 1.000001
# Approximate fraction of the overlapped cells' area that a search circle covers.
_JOIN_SELECTIVITY = math.pi / 9
_SEARCH_CELL = "_search_cell"
_CELL_KEYS = ("area_id", _SEARCH_CELL)
_JOIN_KEYS = (*_CELL_KEYS, SALT)

# Column holding a pair's distance as a squared chord length. See ``closer_than``.
SQUARED_CHORD = "gap"
# Keys that identify a point in the output of ``pairs_per_point``, which is already partitioned by them.
POINT_GROUP_KEYS = ("point_id", *_JOIN_KEYS)


def join_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join each origin with the targets that are less than ``radius_m`` away.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Inner and left joins add ``SQUARED_CHORD`` and the target's
    columns, with its coordinates as ``to_longitude`` and ``to_latitude``. Set ``costly`` if the origins are expensive
    to recompute; they are then staged if they must be read twice.
    """
    keyed_origins, target_replicas = _prepare_grid_join(
        origins, targets, radius_m, costly=costly
    )
    pairs = keyed_origins.join(target_replicas, _is_within(radius_m), how)
    return pairs.select(
        *origins.columns, *([] if how in ("semi", "anti") else _target_columns(targets))
    )


def flag_within(
    origins: DataFrame, targets: DataFrame, radius_m: float, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if any target is less than ``radius_m`` away. Short-circuits on the first match."""
    keyed_origins, target_replicas = _prepare_grid_join(origins, targets, radius_m)
    return keyed_origins.select(
        *origins.columns,
        target_replicas.where(_is_within(radius_m).outer()).exists().alias(flag_col),
    )


def pairs_per_point(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    how: str = "inner",
    *,
    held: str = "pairs",
) -> DataFrame:
    """Run an inner or left ``join_within`` whose output can be grouped by ``POINT_GROUP_KEYS`` without a shuffle.

    ``held`` is what the aggregation keeps in memory: all ``pairs``, or one row for each of the ``points``. The task
    count scales with that row count, so per-task memory does not grow with the input. Reads ``points`` more than once.
    """
    keyed_origins, target_replicas = _prepare_grid_join(points, targets, radius_m, held)
    pairs = keyed_origins.join(target_replicas, _is_within(radius_m), how)
    return pairs.select(*points.columns, _SEARCH_CELL, SALT, *_target_columns(targets))


def aggregate_within(
    points: DataFrame, targets: DataFrame, radius_m: float, **aggregates: Column
) -> DataFrame:
    """Add the named aggregates to each point, computed over its pairs with targets less than ``radius_m`` away.

    An unmatched point is aggregated over a single row with null target columns.
    """
    passthrough_aggs = [
        F.first(name).alias(name)
        for name in points.columns
        if name not in POINT_GROUP_KEYS
    ]
    named_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    pairs = pairs_per_point(points, targets, radius_m, "left", held="points")
    return (
        pairs.groupBy(*POINT_GROUP_KEYS)
        .agg(*passthrough_aggs, *named_aggs)
        .select(*points.columns, *aggregates)
    )


def closer_than(metres: float) -> Column:
    """Return true where ``SQUARED_CHORD`` corresponds to a distance of less than ``metres``."""
    return F.col(SQUARED_CHORD) < geo.metres_to_chord(metres) ** 2


def distance_band() -> Column:
    """Return the name of the distance band for ``SQUARED_CHORD``, or null beyond the last band."""
    return F.coalesce(*[F.when(closer_than(band.upper_m), band.name) for band in BANDS])


def pair_distance_m() -> Column:
    """Return the haversine distance in metres between a pair's origin and target."""
    return geo.haversine_m("longitude", "latitude", "to_longitude", "to_latitude")


def target_location() -> list[Column]:
    """Return the target's area and coordinates without the ``to_`` prefix, for use as grouping keys."""
    return [
        F.col("area_id"),
        *[F.col(f"to_{axis}").alias(axis) for axis in geo.LON_LAT],
    ]


def _prepare_grid_join(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    held: str | None = None,
    costly: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with their join keys and unit vectors, prefixed with ``to_`` on the target side."""
    size = geo.metres_to_degrees(radius_m) * _MARGIN
    targets = stage(targets)
    target_replicas = _replicate_to_overlapping_cells(
        targets.withColumns(geo.unit_vector("to")), size
    )
    n_tasks = (
        _estimate_task_count(held, origins, target_replicas, size) if held else None
    )
    if fits_broadcast(target_replicas, row_count(targets) * _COPIES_PER_TARGET):
        if n_tasks:
            origins = origins.repartition(n_tasks, "point_id")
        keyed_origins = origins.withColumns(
            {_SEARCH_CELL: _origin_cell_id(size), SALT: F.lit(0)}
        )
        target_replicas = target_replicas.withColumn(SALT, F.lit(0))
        strategy = "broadcast"
    else:
        keyed_origins = (stage(origins) if costly else origins).withColumn(
            _SEARCH_CELL, _origin_cell_id(size)
        )
        keyed_origins, target_replicas = salt_hot_keys(
            keyed_origins, target_replicas, _CELL_KEYS, n_tasks=n_tasks
        )
        if n_tasks:
            keyed_origins = _repartition_by_cell(keyed_origins, n_tasks)
            target_replicas = _repartition_by_cell(target_replicas, n_tasks)
        strategy = "merge"
    renamed_targets = target_replicas.withColumnsRenamed(
        {name: f"to_{name}" for name in (*_JOIN_KEYS, *geo.LON_LAT)}
    )
    return keyed_origins.withColumns(geo.unit_vector("from")).alias(
        "origin"
    ), renamed_targets.hint(strategy)


def _estimate_task_count(
    held: str, points: DataFrame, target_replicas: DataFrame, size: float
) -> int:
    if held == "points":
        return task_count_for_rows(points.sparkSession, row_count(points))
    keyed_points = points.withColumn(_SEARCH_CELL, _origin_cell_id(size))
    return task_count_for_rows(
        points.sparkSession,
        estimate_total_load(
            keyed_points, target_replicas, _CELL_KEYS, _JOIN_SELECTIVITY
        ),
    )


def _repartition_by_cell(df: DataFrame, n_tasks: int) -> DataFrame:
    # Prevent constant folding: Spark drops a constant join key, such as a salt of 0, and would reshuffle both sides.
    non_foldable_keys = {
        key: F.coalesce(F.when(F.isnull(_SEARCH_CELL), F.col(key)), key)
        for key in ("area_id", SALT)
    }
    return df.withColumns(non_foldable_keys).repartition(n_tasks, *_JOIN_KEYS)


def _is_within(radius_m: float) -> Column:
    # In a subquery, an unqualified key would resolve to the target's column from before the rename.
    same_cell = F.expr(" AND ".join(f"origin.{key} = to_{key}" for key in _JOIN_KEYS))
    return same_cell & (
        geo.squared_chord("from", "to") < geo.metres_to_chord(radius_m) ** 2
    )


def _target_columns(targets: DataFrame) -> list[Column | str]:
    attribute_cols = targets.drop("area_id", *geo.LON_LAT).columns
    return [
        *attribute_cols,
        "to_longitude",
        "to_latitude",
        geo.squared_chord("from", "to").alias(SQUARED_CHORD),
    ]


def _origin_cell_id(size: float) -> Column:
    band = _latitude_band_sql("latitude", size)
    cells_per_band = _cells_per_band_sql(band, size)
    return F.expr(
        _cell_id_sql(
            band, _longitude_index_sql("longitude", cells_per_band), cells_per_band
        )
    )


def _replicate_to_overlapping_cells(targets: DataFrame, size: float) -> DataFrame:
    min_band = _latitude_band_sql(f"greatest(latitude - {size!r}D, -90)", size)
    max_band = _latitude_band_sql(f"least(latitude + {size!r}D, 90)", size)
    # Half the search circle's longitude span. A circle that contains a pole spans all longitudes.
    half_span = (
        f"IF(abs(latitude) + {size!r}D >= 90, 180D,"
        f" degrees(asin(least(1D, {math.sin(math.radians(size))!r}D / cos(radians(latitude))))))"
    )
    first_index, last_index = (
        _longitude_index_sql(f"longitude {sign} half_span", "belt_cells")
        for sign in "-+"
    )
    return (
        targets.selectExpr("*", f"{half_span} AS half_span")
        .selectExpr("*", f"explode(sequence({min_band}, {max_band})) AS belt")
        .selectExpr("*", f"{_cells_per_band_sql('belt', size)} AS belt_cells")
        .selectExpr(
            "*",
            f"explode(sequence({first_index}, least({last_index}, {first_index} + belt_cells - 1))) AS place",
        )
        .selectExpr(
            *targets.columns,
            f"{_cell_id_sql('belt', 'place', 'belt_cells')} AS {_SEARCH_CELL}",
        )
    )


def _latitude_band_sql(latitude: str, size: float) -> str:
    return f"floor(({latitude}) / {size!r}D)"


def _cells_per_band_sql(band: str, size: float) -> str:
    """Return SQL for a band's cell count. A parabola approximates the cosine to keep it platform-independent."""
    return f"greatest(1L, floor({360 / size!r}D * (1 - pow(({band} + 0.5D) * {size / 90!r}D, 2))))"


def _longitude_index_sql(longitude: str, cells_per_band: str) -> str:
    return f"floor(({longitude} + 180) / 360 * {cells_per_band})"


def _cell_id_sql(band: str, longitude_index: str, cells_per_band: str) -> str:
    return f"shiftleft({band}, 32) + pmod({longitude_index}, {cells_per_band})"
