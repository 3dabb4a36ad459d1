"""Tests for the shared operators, using random data with skewed keys and edge-case coordinates."""

import random
from collections import namedtuple
from fractions import Fraction
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stopreach.functions import geo
from stopreach.functions.arithmetic import divide_half_even, gcd
from stopreach.functions.bands import BAND_COLUMNS
from stopreach.operators.joins import fits_broadcast, join_lookup, join_stream_lookup
from stopreach.operators.nearest import nearest, with_nearest_other_label
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.operators.proximity import aggregate_within, flag_within, join_within
from stopreach.operators.scoring import gridless_scores, score_points
from stopreach.operators.skew import SALT, salt_hot_keys
from stopreach.sources import files, scratch
from tests.support.brute_force import group_by_key, metres
from tests.support.compare import assert_rows_equal

Spot = namedtuple("Spot", "number area_id longitude latitude")


def _generate_positions(seed: int, count: int) -> list[Spot]:
    """Generate positions clustered at varying scales around the poles, the antimeridian and two ordinary locations."""
    rng, positions = random.Random(seed), []
    for position_id in range(count):
        longitude, latitude = rng.choice(
            [(0, 90), (0, -90), (180, 70), (0, 0), (21, 52), (21, 52), (21, 52)]
        )
        scale = 10 ** rng.uniform(-4, 0)
        longitude += rng.gauss(0, 100 if abs(latitude) == 90 else scale)
        latitude = max(-90.0, min(90.0, latitude + rng.gauss(0, scale)))
        longitude = 0.0 if abs(latitude) == 90 else (longitude + 180) % 360 - 180
        positions.append(Spot(position_id, position_id % 5 // 4, longitude, latitude))
    return positions


def _make_positions_df(spark, positions, id_col: str):
    return spark.createDataFrame(
        positions, f"{id_col} long, area_id long, longitude double, latitude double"
    )


@pytest.mark.parametrize("radius_m", [30, 2000, 3_000_000])
def test_radius_join_returns_each_pair_exactly_once(spark, at_any_size, radius_m):
    origins = _generate_positions(1, 200)
    targets = _generate_positions(2, 200)
    pairs_df = join_within(
        _make_positions_df(spark, origins, "point_id"),
        _make_positions_df(spark, targets, "record_id"),
        radius_m,
    )
    same_area_pairs = [
        (a, b) for a in origins for b in targets if a.area_id == b.area_id
    ]
    expected = [
        (a.number, b.number) for a, b in same_area_pairs if metres(a, b) < radius_m
    ]
    assert_rows_equal(pairs_df.select("point_id", "record_id"), expected)


def test_flags_and_counts_only_include_targets_in_same_area(spark, at_any_size):
    origins = _generate_positions(1, 200)
    targets = _generate_positions(2, 30)
    counts = {
        a.number: sum(a.area_id == b.area_id and metres(a, b) < 2000 for b in targets)
        for a in origins
    }
    points_df = _make_positions_df(spark, origins, "point_id")
    stops_df = _make_positions_df(spark, targets, "record_id")
    counts_df = aggregate_within(
        points_df, stops_df, 2000, n_stops=F.count("record_id")
    )
    assert_rows_equal(counts_df.select("point_id", "n_stops"), counts.items())
    flagged_df = flag_within(points_df, stops_df, 2000, "served")
    assert_rows_equal(
        flagged_df.select("point_id", "served"),
        [(point_id, count > 0) for point_id, count in counts.items()],
    )


def test_radius_join_and_nearest_stop_search_give_same_counts(spark, at_any_size):
    points_df = _make_positions_df(
        spark, _generate_positions(6, 1500), "point_id"
    ).withColumn("population", F.lit(3))
    stops_df = _make_positions_df(spark, _generate_positions(7, 600), "record_id")
    columns = ["point_id", *BAND_COLUMNS, "score"]
    assert_rows_equal(
        gridless_scores(points_df, stops_df).select(columns),
        score_points(points_df, stops_df).select(columns).collect(),
    )


def test_nearest_handles_distant_and_clustered_stops(spark, at_any_size):
    origins = [
        *_generate_positions(3, 300),
        Spot(300, 0, -159.0, -52.0),
        Spot(301, 7, 0.0, 0.0),
    ]
    stops_by_area = group_by_key(_generate_positions(4, 500))
    expected = [
        (origin.number, stop.number, rank)
        for origin in origins
        for rank, stop in enumerate(
            sorted(
                stops_by_area.get(origin.area_id, []), key=lambda s: metres(origin, s)
            )[:3],
            1,
        )
    ]
    nearest_df = nearest(
        _make_positions_df(spark, origins, "point_id"),
        _make_positions_df(spark, stops_by_area[0] + stops_by_area[1], "record_id"),
        3,
    )
    assert_rows_equal(
        nearest_df.select("point_id", "nearest_id", "nearest_rank"), expected
    )


def test_nearest_other_label_with_skewed_labels_and_small_batches(spark, at_any_size):
    stops = _generate_positions(5, 300)

    def get_label(stop: Spot) -> int:
        return stop.number if stop.number % 10 == 0 else -1

    expected = []
    for stop in stops:
        candidates = [
            other
            for other in stops
            if other.area_id == stop.area_id and get_label(other) != get_label(stop)
        ]
        expected.append(
            (
                stop.number,
                (
                    min(candidates, key=lambda other: metres(stop, other)).number
                    if candidates
                    else None
                ),
            )
        )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    code_expr = F.expr("string(IF(record_id % 10 = 0, record_id, -1))")
    labelled_df = _make_positions_df(session, stops, "record_id").withColumn(
        "code", code_expr
    )
    assert_rows_equal(
        with_nearest_other_label(labelled_df, "code").select("record_id", "nearest_id"),
        expected,
    )


@pytest.mark.parametrize("scores_of", [score_points, gridless_scores])
def test_band_upper_bounds_are_exclusive(spark, scores_of):
    degrees_per_metre = 1 / metres(Spot(0, 0, 0.0, 0.0), Spot(0, 0, 0.0, 1.0))
    distances = [
        limit + offset for limit in (100, 1000, 2000) for offset in (-1e-6, 1e-6)
    ]
    stops = [
        Spot(n, n, 21.0, 52 + distance * degrees_per_metre)
        for n, distance in enumerate(distances)
    ]
    points_df = _make_positions_df(
        spark, [Spot(n, n, 21.0, 52.0) for n in range(6)], "point_id"
    ).withColumn("population", F.lit(1))
    scored_df = scores_of(points_df, _make_positions_df(spark, stops, "record_id"))
    assert_rows_equal(
        scored_df.select("point_id", "score"), enumerate([10, 5, 5, 1, 1, 0])
    )


def test_registered_sql_function_returns_haversine_distance(spark):
    geo.register_distance_function(spark)
    result_df = spark.sql(
        "SELECT haversine_m(21, 52.2, '21.001', 52.2), haversine_m(0, 0, 180, 0), haversine_m(NULL, 0, 0, 0)"
    )
    assert tuple(result_df.first()) == (
        pytest.approx(68.152, abs=0.001),
        pytest.approx(20_015_086.796),
        None,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(600).selectExpr("IF(id % 3 = 0, 7, id % 40) AS key", "id")
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_stream_lookup_join_matches_plain_join(spark, at_any_size):
    df = spark.range(600).selectExpr("IF(id % 3 = 0, 7, id % 40) AS key", "id")
    lookup_df = spark.range(30).toDF("key")
    assert_rows_equal(
        join_stream_lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key").collect()
    )


def test_salting_splits_only_hot_key_and_bounds_group_size(spark, as_if_large):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, 7, id % 100) AS key", "id")
    lookup_df = spark.range(100).toDF("key")
    salted_df, replicated_df = salt_hot_keys(df, lookup_df, ["key"])
    assert (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        < 6000 / 10
    )
    assert_rows_equal(
        replicated_df.where(F.col(SALT) > 0).select("key").distinct(), [(7,)]
    )


def test_running_total_lag_and_lead_across_slices(spark, at_any_size):
    df = spark.range(300).selectExpr(
        "IF(id % 3 < 2, 1, id % 7) AS key", "id * 7919 % 1009 AS at", "id % 5 AS value"
    )
    ordered_rows = (
        prepare_ordered_rows(df, ["key"], ["at"])
        .with_total_before("total", F.col("value"))
        .with_previous("before", "at")
    )
    expected = []
    for group in group_by_key(sorted(df.collect()), lambda row: row.key).values():
        sort_keys = [row.at for row in group]
        totals = accumulate((row.value for row in group), initial=0)
        expected += zip(sort_keys, totals, [None, *sort_keys], [*sort_keys[1:], None])
    result_df = ordered_rows.with_next("after", "at").frame()
    assert_rows_equal(
        result_df.selectExpr("at", "total", "before.at AS before", "after.at AS after"),
        expected,
    )


def test_large_group_is_split_into_slices(spark, as_if_large):
    assert (
        prepare_ordered_rows(spark.range(1000), [], ["id"])
        .rows.drop("id")
        .distinct()
        .count()
        > 1
    )


def test_exact_integer_arithmetic(spark):
    pairs = [
        (a, b)
        for a in (-7, -5, 0, 1, 5, 7, 2**62 + 1, 7540113804746346429)
        for b in (1, 2, 3, 10, 2**61)
    ]
    operands_df = spark.createDataFrame(pairs, "a long, b long")
    expected = [(a, b, round(Fraction(a, b))) for a, b in pairs]
    assert_rows_equal(
        operands_df.select("*", divide_half_even(operands_df.a, operands_df.b)),
        expected,
    )
    # The two largest Fibonacci numbers that fit in a long are the worst case for Euclid's algorithm.
    worst_case_gcd = gcd(F.lit(4660046610375530309), F.lit(7540113804746346429))
    assert tuple(
        spark.range(1)
        .select(worst_case_gcd, divide_half_even(F.lit(1), F.lit(0)))
        .first()
    ) == (1, None)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"


def test_only_short_lived_stages_are_removed(spark):
    persistent_df = scratch.stage(spark.range(3))
    with scratch.short_lived_stages(spark):
        temporary_df = scratch.stage(spark.range(3))
        assert scratch.stage(persistent_df) is persistent_df
    assert files.exists(spark, persistent_df.inputFiles()[0]) and not files.exists(
        spark, temporary_df.inputFiles()[0]
    )


def test_stage_result_removes_only_intermediate_files(spark):
    existing_df = scratch.stage(spark.range(3))
    intermediate_dfs = []
    result_df = scratch.stage_result(
        spark,
        lambda: intermediate_dfs.append(scratch.stage(spark.range(2)))
        or existing_df.limit(1),
    )
    assert scratch.stage_result(spark, lambda: existing_df) is existing_df
    assert [
        files.exists(spark, df.inputFiles()[0])
        for df in (existing_df, result_df, *intermediate_dfs)
    ] == [1, 1, 0]


def test_local_session_gets_scratch_dir_without_being_modified(spark):
    read_only_context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None
    )
    assert files.exists(
        spark,
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=read_only_context)),
    )


@pytest.mark.parametrize("value", ["repeat('x', {})", "array(repeat('x', {}))"])
def test_lookup_with_few_rows_but_long_strings_is_not_broadcast(spark, value):
    short_text_df, long_text_df = (
        spark.range(5).selectExpr("id", f"{value.format(length)} AS name")
        for length in (100, 10**7)
    )
    assert fits_broadcast(short_text_df, 5) and not fits_broadcast(long_text_df, 5)
