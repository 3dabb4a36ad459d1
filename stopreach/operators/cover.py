"""Greedy set cover per area: select a small subset of a network's members that preserves its coverage.

The standard greedy algorithm is sequential. However, a member that outranks every member it overlaps with would be
selected regardless of other choices, so each iteration selects all such members at once, with the same result.
"""

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.functions.arithmetic import sum_where
from stopreach.operators.joins import join_lookup
from stopreach.sources.scratch import drop_staged, row_count, stage

# An area is solved in a single task once it has at most this many offers, i.e. (group, member) pairs.
MAX_TASK_OFFERS = 2_000_000


def greedy_set_cover(groups: DataFrame) -> DataFrame:
    """Return each selected ``member`` with the positive ``sole_population`` that no other selected member covers.

    Each group has an ``area_id``, a positive ``population``, and ``reach``, the ids of the members that cover it.
    The member with the largest uncovered population is selected, breaking ties by lowest id, until all groups are
    covered. Members made redundant by later selections are then pruned.
    """
    groups_with_id = stage(groups.withColumn("group", F.monotonically_increasing_id()))
    offers = groups_with_id.select(
        "area_id", "group", "population", F.explode("reach").alias("member")
    )
    selected = stage(join_lookup(offers, _select_greedily(offers), ["member"], "semi"))
    while True:
        flagged = selected.withColumn(
            "alone", F.count("*").over(Window.partitionBy("group")) == 1
        )
        members = stage(
            flagged.groupBy("member").agg(
                sum_where(F.col("alone"), "population").alias("sole_population")
            )
        )
        redundant = members.where("sole_population = 0").selectExpr(
            "member", "xxhash64(member) AS merit"
        )
        if not row_count(redundant):
            return members
        previous = selected
        selected = stage(
            join_lookup(
                selected, _find_local_maxima(selected, redundant), ["member"], "anti"
            )
        )
        drop_staged(previous, members)


def _select_greedily(offers: DataFrame) -> DataFrame:
    selected_dfs, stale_dfs = [], []
    while True:
        large_areas = stage(
            offers.groupBy("area_id").count().where(F.col("count") > MAX_TASK_OFFERS)
        )
        small_area_offers = join_lookup(offers, large_areas, ["area_id"], "anti")
        selected_dfs.append(
            stage(
                small_area_offers.groupBy("area_id").applyInArrow(
                    _lazy_greedy_cover, "member bigint"
                )
            )
        )
        if not row_count(large_areas):
            return reduce(DataFrame.union, selected_dfs)
        offers = join_lookup(offers, large_areas, ["area_id"], "semi")
        selected_dfs.append(
            _find_local_maxima(
                offers, offers.groupBy("member").agg(F.sum("population").alias("merit"))
            )
        )
        covered_groups = join_lookup(
            offers, selected_dfs[-1], ["member"], "semi"
        ).select("group")
        offers = stage(offers.join(covered_groups, "group", "anti"))
        drop_staged(*stale_dfs)
        stale_dfs = [offers]


def _find_local_maxima(offers: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the members in ``scores`` that rank first in all their groups, by highest ``merit`` then lowest id."""
    rank_key = F.struct("merit", F.bitwise_not("member").alias("lowest_first"))
    scored = join_lookup(offers, scores, ["member"])
    flagged = scored.withColumn(
        "first", rank_key == F.max(rank_key).over(Window.partitionBy("group"))
    )
    return stage(
        flagged.groupBy("member")
        .agg(F.bool_and("first").alias("wins"))
        .where("wins")
        .select("member")
    )


def _lazy_greedy_cover(offers: pa.Table) -> pa.Table:
    """Solve set cover for one area with the lazy greedy algorithm (Minoux, 1978).

    Marginal gains never increase, so a member's gain is recomputed only when it reaches the top of the heap.
    """
    offers = offers.sort_by("member")
    members, member_offsets = np.unique(offers["member"].to_numpy(), return_index=True)
    _, first_indices, group_indices = np.unique(
        offers["group"].to_numpy(), return_index=True, return_inverse=True
    )
    uncovered = offers["population"].to_numpy()[first_indices]
    groups_by_member = dict(
        zip(members.tolist(), np.split(group_indices, member_offsets[1:]))
    )
    heap = sorted(
        (-uncovered[groups].sum(), member)
        for member, groups in groups_by_member.items()
    )
    selected = []
    while heap:
        neg_cached_gain, member = heapq.heappop(heap)
        if (gain := uncovered[groups_by_member[member]].sum()) == -neg_cached_gain:
            selected.append(member)
            uncovered[groups_by_member[member]] = 0
        elif gain:
            heapq.heappush(heap, (-gain, member))
    return pa.table({"member": pa.array(selected, pa.int64())})
