"""Partition a nearest-stop search into blocks that tasks can process independently.

A block is a set of origins plus a bounded candidate list containing every stop that can affect their results.

* Each area starts as a single block.
* A block with too many stops is split by the grid cells of its origins, using progressively finer grids.
* If finer cells cannot shrink a candidate list, it is split into chunks and each origin is replicated to all of them.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions import geo, grid
from stopreach.kernels.search import TOLERANCE, SearchSpec
from stopreach.operators.joins import join_lookup
from stopreach.sources.scratch import row_count, stage

# Maximum number of candidate stops a task holds in memory at once (a few megabytes).
MAX_SHORTLIST = 65_536
# Maximum cells per block when skipping to a finer grid. Every stop in a block is compared with all of its cells.
MAX_CELLS = 512
CHUNK = "_chunk"

# Cell sizes in degrees for splitting oversized blocks, from about 1,000 km down to a few metres.
_CELL_SIZES = tuple(10.24 / 8**level for level in range(7))

_log = logging.getLogger(__name__)


class Blocks(NamedTuple):
    """Origins and their candidate stops. Rows with equal ``keys`` belong to the same block."""

    origins: DataFrame
    stops: DataFrame
    keys: list[str]


def partition_into_blocks(
    origins: DataFrame, stops: DataFrame, scope: Sequence[str], search: SearchSpec
) -> Iterator[Blocks]:
    """Yield sets of blocks that together contain each origin once, or once per chunk if the keys include ``CHUNK``."""
    # Cells much smaller than the largest radius would all have the same candidates.
    sizes = [
        size
        for size in _CELL_SIZES
        if size >= geo.metres_to_degrees(max(search.radii_m, default=0))
    ]
    stops, keys = stage(stops), list(scope)
    while (oversized := _find_oversized_blocks(stops, keys)) is not None:
        origins, flagged_stops = (
            join_lookup(df, oversized, keys, "left") for df in (origins, stops)
        )
        yield Blocks(
            *(
                df.where("n_chunks IS NULL").drop("n_chunks")
                for df in (origins, flagged_stops)
            ),
            keys,
        )
        origins = stage(origins.where("n_chunks IS NOT NULL"))
        if not sizes:
            yield _split_into_chunks(
                origins, flagged_stops.where("n_chunks IS NOT NULL"), keys
            )
            return
        cell_size, cell_col = (
            _next_cell_size(origins, keys, sizes),
            f"_cell_{len(keys)}",
        )
        _log.info(
            "Splitting %d crowded blocks into cells of %g degrees.",
            row_count(oversized),
            cell_size,
        )
        origins = origins.drop("n_chunks").withColumn(
            cell_col, grid.global_cell(cell_size)
        )
        stops = stage(_candidate_stops_per_cell(origins, stops, keys, cell_col, search))
        keys, sizes = [*keys, cell_col], [size for size in sizes if size < cell_size]
    yield Blocks(origins, stops, keys)


def _find_oversized_blocks(stops: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the blocks exceeding ``MAX_SHORTLIST`` stops with the ``n_chunks`` each needs, or None if none do."""
    if row_count(stops) <= MAX_SHORTLIST:
        return None
    n_chunks = F.ceil(F.count("*") / MAX_SHORTLIST).cast("int").alias("n_chunks")
    oversized = stage(stops.groupBy(*keys).agg(n_chunks).where("n_chunks > 1"))
    return oversized if row_count(oversized) else None


def _next_cell_size(
    origins: DataFrame, keys: Sequence[str], sizes: Sequence[float]
) -> float:
    """Return the smallest of the descending ``sizes`` with at most ``MAX_CELLS`` cells per block, else the first."""
    estimates = [F.approx_count_distinct(grid.global_cell(size)) for size in sizes]
    cell_counts = origins.groupBy(*keys).agg(F.array(*estimates).alias("n_cells"))
    max_counts = cell_counts.agg(
        *[F.max(F.col("n_cells")[level]) for level in range(len(sizes))]
    ).first()
    return min(
        (
            size
            for size, n_cells in zip(sizes, max_counts)
            if (n_cells or 0) <= MAX_CELLS
        ),
        default=sizes[0],
    )


def _split_into_chunks(
    origins: DataFrame, stops: DataFrame, keys: Sequence[str]
) -> Blocks:
    """Hash-partition each block's stops into ``n_chunks`` chunks and replicate its origins to every chunk."""
    replicated_origins = origins.withColumn(
        CHUNK, grid.explode_indices(F.col("n_chunks"))
    )
    chunked_stops = stops.withColumn(
        CHUNK, F.pmod(F.hash("record_id"), F.col("n_chunks"))
    )
    return Blocks(
        replicated_origins.drop("n_chunks"),
        chunked_stops.drop("n_chunks"),
        [*keys, CHUNK],
    )


def _candidate_stops_per_cell(
    origins: DataFrame,
    stops: DataFrame,
    keys: Sequence[str],
    cell_col: str,
    search: SearchSpec,
) -> DataFrame:
    """Select a block's candidate stops for each cell of origins. The number of cells per block is bounded.

    If ``k`` stops lie within some distance of a cell's centre, then the ``k`` nearest stops of any origin in the
    cell lie within that distance plus the cell's diameter. Distances are chord lengths on the unit sphere.
    """
    stop_vectors = stops.withColumns(geo.unit_vector("stop"))
    centre_distance = F.sqrt(geo.squared_chord("centre", "stop"))
    is_eligible = F.lit(True)
    bound = _kth_distance_upper_bound(centre_distance, search.k)
    if search.label:
        is_eligible = ~F.col(search.label).eqNullSafe(F.col("only_label"))
        # Labelled origins are stops themselves, so a cell with several labels contains a match for each origin.
        bound = F.when(F.isnull("only_label"), F.col("radius")).otherwise(bound)

    spheres = _bounding_spheres(origins, [*keys, cell_col], search.label)
    bounds = (
        join_lookup(stop_vectors, spheres, keys)
        .where(is_eligible)
        .groupBy(*spheres.columns)
        .agg(bound.alias("reach"))
    )
    count_radius = F.col("radius") + geo.metres_to_chord(max(search.radii_m, default=0))
    in_range = (
        centre_distance
        <= F.greatest(count_radius, F.expr("reach + 2 * radius")) + TOLERANCE
    )
    return (
        join_lookup(stop_vectors, bounds, keys)
        .where(is_eligible & in_range)
        .select(*stops.columns, cell_col)
    )


def _kth_distance_upper_bound(distance: Column, k: int) -> Column:
    """Build an aggregate giving an upper bound on the k-th nearest stop's distance, or infinity if none is known.

    Stops are hashed into ``k`` buckets. The per-bucket minimums come from ``k`` distinct stops, so their maximum
    is a valid bound. Unlike the exact k-th distance, this does not require a sort.
    """
    bucket = F.pmod(F.hash("record_id"), F.lit(k))
    bucket_mins = [
        F.coalesce(F.min(F.when(bucket == i, distance)), F.lit(math.inf))
        for i in range(k)
    ]
    return F.array_max(F.array(*bucket_mins))


def _bounding_spheres(
    origins: DataFrame, keys: Sequence[str], label: str | None
) -> DataFrame:
    """Return each group's bounding sphere (``centre`` vector, ``radius``) and, given a label, its ``only_label``."""
    squared_diagonal = " + ".join(
        f"pow(max(origin_{axis}) - min(origin_{axis}), 2)" for axis in geo.AXES
    )
    aggregates = [
        f"(min(origin_{axis}) + max(origin_{axis})) / 2 AS centre_{axis}"
        for axis in geo.AXES
    ]
    aggregates.append(f"sqrt({squared_diagonal}) / 2 AS radius")
    if label:
        aggregates.append(
            f"IF(min({label}) = max({label}), min({label}), NULL) AS only_label"
        )
    return (
        origins.withColumns(geo.unit_vector("origin"))
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )
