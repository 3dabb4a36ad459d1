"""Score points by nearby stops: counts per distance band, score and mean distance.

Counts and scores only need the stops within a fixed radius, so they use a radius join. The mean distance
needs the nearest stops at any distance, so scores that include it use a nearest-neighbour search.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions import bands, grid
from stopreach.functions.arithmetic import sum_where
from stopreach.functions.bands import BAND_COLUMNS, BANDS, MAX_DISTANCE_M
from stopreach.functions.grid import SAME_CELL_GRID, ScoringGrid
from stopreach.kernels.search import SearchSpec
from stopreach.operators.nearest import with_nearest
from stopreach.operators.points import LOCATION_KEYS, stop_locations, with_area
from stopreach.operators.proximity import aggregate_within, closer_than
from stopreach.sources.scratch import stage

# Number of nearest stops included in the mean distance.
NEAREST_STOPS = 3

POOLED_POINT_KEYS = ("area_id", "population", "longitude", "latitude")
SCORE_COLUMNS = (*BAND_COLUMNS, "score", "avg_3_distances")

_BAND_LIMITS = tuple(band.upper_m for band in BANDS)
_SEARCH = SearchSpec(NEAREST_STOPS, _BAND_LIMITS)


def pooled_scores(
    points: DataFrame,
    stops: DataFrame,
    areas: DataFrame,
    scoring_grid: ScoringGrid = SAME_CELL_GRID,
    keep_unserved: bool = False,
) -> DataFrame:
    """Compute ``SCORE_COLUMNS`` per ``POOLED_POINT_KEYS`` group from the stops matched by the scoring grid.

    Duplicate points pool their point-stop pairs: counts are multiplied and each distance is repeated. Duplicates
    are merged before the search, in the shuffle that co-locates them with their stops. Points with no matching
    stop are dropped unless ``keep_unserved`` is set.
    """
    gridded_points = with_scoring_cell(
        stage(_preaggregate_points(points)), areas, scoring_grid
    )
    matches = with_nearest(
        gridded_points,
        _locations_per_cell(stops, areas, scoring_grid),
        _SEARCH,
        grid.CELL_KEYS,
        summed="copies",
    )
    if not keep_unserved:
        matches = matches.where("size(nearest) > 0")
    return _with_scores(matches, F.col("copies")).select(
        *POOLED_POINT_KEYS, *SCORE_COLUMNS
    )


def cell_scores(
    points: DataFrame,
    stops: DataFrame,
    areas: DataFrame,
    scoring_grid: ScoringGrid = SAME_CELL_GRID,
) -> DataFrame:
    """Compute ``SCORE_COLUMNS`` per ``point_id`` from its ``n_candidates`` grid-matched stops, keeping unmatched points."""
    search = SearchSpec(NEAREST_STOPS, (*_BAND_LIMITS, math.inf))
    gridded_points = with_scoring_cell(points, areas, scoring_grid)
    matches = with_nearest(
        gridded_points,
        _locations_per_cell(stops, areas, scoring_grid),
        search,
        grid.CELL_KEYS,
    )
    n_candidates = F.col(search.count_columns[-1]).alias("n_candidates")
    return _with_scores(matches).select(
        "point_id", "area_id", n_candidates, *SCORE_COLUMNS
    )


def gridless_scores(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute ``SCORE_COLUMNS`` per ``point_id`` from all stops in its area. The mean is null if there are none."""
    return _with_scores(
        with_nearest(points, _locations_with_id(stops), _SEARCH)
    ).select("point_id", "area_id", *SCORE_COLUMNS)


def score_points(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the band counts, ``weight`` and ``score`` from all stops in each point's area."""
    return score_against_locations(points, stop_locations(stops))


def score_against_locations(points: DataFrame, locations: DataFrame) -> DataFrame:
    """Like ``score_points``, but take precomputed ``stop_locations`` so they can be reused across calls."""
    band_conditions = {
        band.column: closer_than(band.upper_m) & ~closer_than(band.lower_m)
        for band in BANDS
    }
    counts = {
        name: sum_where(condition, "n_stops")
        for name, condition in band_conditions.items()
    }
    weight = bands.stop_weight()
    band_counts = aggregate_within(points, locations, MAX_DISTANCE_M, **counts)
    return band_counts.withColumns({"weight": weight, "score": bands.score(weight)})


def with_scoring_cell(
    df: DataFrame, areas: DataFrame, scoring_grid: ScoringGrid = SAME_CELL_GRID
) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``. Rows with an unknown area are dropped."""
    return (
        with_area(df, areas, "west", "south")
        .withColumns(scoring_grid.cell())
        .drop("west", "south")
    )


def replicate_to_neighbour_cells(df: DataFrame, ring: int) -> DataFrame:
    """Replicate each row to every cell within ``ring`` cells. ``dx`` and ``dy`` are the offsets from its original cell."""
    replicated = df.select("*", grid.explode_offsets(grid.offsets_within(ring)))
    return replicated.withColumns(
        {"cell_x": F.expr("cell_x + dx"), "cell_y": F.expr("cell_y + dy")}
    )


def _preaggregate_points(points: DataFrame) -> DataFrame:
    """Count ``copies`` per ``POOLED_POINT_KEYS`` within each Arrow batch, so heavily duplicated points cause no skew."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(list(POOLED_POINT_KEYS), use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns(
                [*POOLED_POINT_KEYS, "copies"]
            ).to_batches()

    point_keys = points.select(*POOLED_POINT_KEYS)
    return point_keys.mapInArrow(
        count_duplicates, point_keys.schema.toNullable().add("copies", "long")
    )


def _locations_with_id(stops: DataFrame) -> DataFrame:
    """Return ``stop_locations`` with the ID the search requires. The ID is arbitrary and does not affect scores."""
    return stop_locations(stops).withColumn("record_id", F.xxhash64(*LOCATION_KEYS))


def _locations_per_cell(
    stops: DataFrame, areas: DataFrame, scoring_grid: ScoringGrid
) -> DataFrame:
    return replicate_to_neighbour_cells(
        with_scoring_cell(_locations_with_id(stops), areas, scoring_grid),
        scoring_grid.ring,
    )


def _with_scores(matches: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to search results, where each row represents ``copies`` identical points."""
    cumulative = {
        0: F.lit(0),
        **dict(zip(_BAND_LIMITS, map(F.col, _SEARCH.count_columns))),
    }
    band_counts = matches.withColumns(
        {
            band.column: (cumulative[band.upper_m] - cumulative[band.lower_m]) * copies
            for band in BANDS
        }
    )
    return band_counts.withColumns(
        {
            "score": bands.score(bands.stop_weight()),
            "avg_3_distances": _mean_distance(copies),
        }
    )


def _mean_distance(copies: Column | int) -> Column:
    """Average the ``NEAREST_STOPS`` smallest distances, counting each location once per stop and point copy."""
    total, n_distances = F.lit(0.0), F.lit(0)
    for rank in range(NEAREST_STOPS):
        location = F.get("nearest", rank)
        n_from_location = F.least(
            F.coalesce(location["n_stops"], F.lit(0)) * copies,
            NEAREST_STOPS - n_distances,
        )
        total += F.coalesce(location["distance_m"], F.lit(0.0)) * n_from_location
        n_distances += n_from_location
    return F.try_divide(total, n_distances)
