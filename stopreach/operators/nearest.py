"""Exact nearest-neighbour joins with no distance limit.

Spark has no such join, and a join followed by a window would have to enumerate and sort all pairs in an area.
Instead, the search is partitioned into ``blocks``. A single shuffle places each block's candidate stops before its
origins, which are then streamed against them. Blocks with many origins are salted to spread them across tasks. The
task count scales with the row count, so each partition can be sorted in memory.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stopreach.functions import geo, grid
from stopreach.kernels.search import N_STOPS, STOP_ID, SearchSpec, search_blocks
from stopreach.operators.blocks import CHUNK, Blocks, partition_into_blocks
from stopreach.operators.ordered import top_n_per_group
from stopreach.operators.points import LOCATION_KEYS
from stopreach.operators.skew import SALT, salt_hot_keys
from stopreach.session import task_count_for_rows
from stopreach.sources.scratch import row_count

# Origins are sorted by grid cells of this size, so nearby origins are processed together.
_SORT_CELL_DEG = 0.02
# Cost of an origin-stop pair relative to a row. It is small because most stops are pruned for many origins at once.
_PAIR_COST = 0.001
_NEAREST_TYPE = ArrayType(
    StructType()
    .add("distance_m", "double")
    .add("record_id", "long")
    .add("n_stops", "long")
)


def nearest(
    origins: DataFrame,
    stops: DataFrame,
    k: int = 1,
    scope: Sequence[str] = ("area_id",),
) -> DataFrame:
    """Join each origin to its ``k`` nearest stops with matching ``scope`` columns, one row per stop.

    Adds ``nearest_id`` (the stop's ``record_id``), ``distance_m`` and a 1-based ``nearest_rank``. Ties are
    broken by lowest id. Origins with no matching stop are dropped.
    """
    # Only the first k stops at any one location can be among the k nearest.
    location_keys = [*scope, *geo.LON_LAT]
    candidates = top_n_per_group(
        stops.select(*location_keys, "record_id"),
        location_keys,
        ["record_id"],
        k,
        "copy",
    )
    results = with_nearest(
        origins, candidates.withColumn("n_stops", F.lit(1)), SearchSpec(k), scope
    )
    return results.select(
        *origins.columns, F.posexplode("nearest").alias("rank", "stop")
    ).selectExpr(
        *origins.columns,
        "stop.record_id AS nearest_id",
        "stop.distance_m AS distance_m",
        "rank + 1 AS nearest_rank",
    )


def with_nearest_other_label(stops: DataFrame, label: str) -> DataFrame:
    """Add the ``nearest_id`` and ``distance_m`` of the nearest stop in the same area with a different ``label``.

    Labels must be non-null. Both columns are null if the area has no other label.
    """
    labelled = stops.groupBy(*LOCATION_KEYS, label).agg(
        F.min("record_id").alias("record_id"), F.count("*").alias("n_stops")
    )
    # Two labels per location are enough, since at least one of them differs from any origin's label.
    candidates = top_n_per_group(labelled, LOCATION_KEYS, ["record_id"], 2, "copy")
    return with_nearest(stops, candidates, SearchSpec(label=label)).selectExpr(
        *stops.columns,
        "get(nearest, 0).record_id AS nearest_id",
        "get(nearest, 0).distance_m AS distance_m",
    )


def with_nearest(
    origins: DataFrame,
    stops: DataFrame,
    search: SearchSpec,
    scope: Sequence[str] = ("area_id",),
    summed: str | None = None,
) -> DataFrame:
    """Add ``search.count_columns`` and the ``nearest`` array, computed from stops with matching ``scope`` columns.

    Both inputs need coordinates and the ``scope`` columns, which must be non-null integers. Each row of ``stops``
    has a ``record_id`` and represents ``n_stops`` identical stops. Array elements hold those two fields and
    ``distance_m``, with ties broken by lowest id. Origins are scanned several times, so stage them if expensive.

    Origin rows must be distinct unless ``summed`` names a count column. In that case, rows that match on all other
    columns are merged and their counts summed, without an extra shuffle.
    """
    candidates = stops.select(
        *scope,
        *geo.LON_LAT,
        "record_id",
        "n_stops",
        *([search.label] if search.label else []),
    )
    result_cols = [*search.count_columns, "nearest"]
    results = (
        _search_blocks(blocks, search, summed)
        for blocks in partition_into_blocks(origins, candidates, scope, search)
    )
    return reduce(
        DataFrame.union, (df.select(*origins.columns, *result_cols) for df in results)
    )


def _search_blocks(blocks: Blocks, search: SearchSpec, summed: str | None) -> DataFrame:
    schema = StructType(list(blocks.origins.schema))
    for name in search.count_columns:
        schema.add(name, "long")
    schema.add("nearest", _NEAREST_TYPE)

    keys = [*blocks.keys, SALT]
    origin_cols = blocks.origins.columns
    results = (
        _copartition_blocks(blocks, summed)
        .sortWithinPartitions(
            *keys,
            F.isnull(STOP_ID),
            F.coalesce(STOP_ID, grid.global_cell(_SORT_CELL_DEG)),
        )
        .mapInArrow(
            partial(search_blocks, block_keys=keys, kept=origin_cols, search=search),
            schema.toNullable(),
        )
    )
    return _merge_chunks(results, search) if CHUNK in keys else results


def _copartition_blocks(blocks: Blocks, summed: str | None) -> DataFrame:
    """Union the origins and stops, and repartition them by the block keys and ``SALT``."""
    n_tasks = task_count_for_rows(
        blocks.origins.sparkSession, row_count(blocks.origins) + row_count(blocks.stops)
    )
    tagged_stops = blocks.stops.withColumns(
        {STOP_ID: F.col("record_id"), N_STOPS: F.col("n_stops").cast("long")}
    )
    colocate_cols = blocks.origins.drop(summed).columns if summed else ()
    origins, stops = salt_hot_keys(
        blocks.origins,
        tagged_stops.drop("record_id", "n_stops"),
        blocks.keys,
        _PAIR_COST,
        n_tasks,
        colocate_cols,
    )
    combined = origins.unionByName(stops, allowMissingColumns=True).repartition(
        n_tasks, *blocks.keys, SALT
    )
    return (
        combined.groupBy(*combined.drop(summed).columns).agg(
            F.sum(summed).alias(summed)
        )
        if summed
        else combined
    )


def _merge_chunks(chunk_results: DataFrame, search: SearchSpec) -> DataFrame:
    origin_cols = chunk_results.drop(CHUNK, *search.count_columns, "nearest").columns
    return chunk_results.groupBy(*origin_cols).agg(
        *[F.sum(name).alias(name) for name in search.count_columns],
        F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, search.k).alias(
            "nearest"
        ),
    )
