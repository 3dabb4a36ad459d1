"""Tests that the search aggregates identical points in its own shuffle and keeps partition sizes bounded."""

import pytest
from pyspark.sql import functions as F

from stopreach import session
from stopreach.operators.scoring import gridless_scores, pooled_scores
from tests.support.compare import assert_rows_equal


@pytest.fixture
def areas(spark):
    return spark.createDataFrame(
        [(1, 21.0, 52.0)], "area_id long, west double, south double"
    )


def _make_points_df(spark, count: int, population_expr: str):
    position_exprs = "1L AS area_id", "21.01D AS longitude", "52.01D AS latitude"
    return spark.range(0, count, 1, 4).selectExpr(
        "id AS point_id", f"bigint({population_expr}) AS population", *position_exprs
    )


def _stops(spark, count: int = 1):
    """Build stops with the first at the points' location and the rest within a few metres."""
    return spark.range(count).selectExpr(
        "1L AS area_id", "21.01D + id / 1e6 AS longitude", "52.01D AS latitude"
    )


def test_points_are_shuffled_once(spark, areas, capsys, monkeypatch):
    points_df = _make_points_df(spark, 100, "id + 1")
    original_write = type(points_df).write.fget

    def explain_before_write(df):
        if "population" in df.columns:
            df.explain()
        return original_write(df)

    monkeypatch.setattr(type(points_df), "write", property(explain_before_write))
    pooled_scores(points_df, _stops(spark), areas).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_duplicate_points_are_aggregated_across_partitions(spark, areas, at_any_size):
    scores_df = pooled_scores(
        _make_points_df(spark, 70, "id % 7 + 1"), _stops(spark, 50), areas
    )
    assert_rows_equal(
        scores_df,
        [
            (1, population, 21.01, 52.01, 500, 0, 0, -(-5000 // population), 0.0)
            for population in range(1, 8)
        ],
    )


@pytest.mark.parametrize("pooled", [True, False])
def test_partition_count_scales_with_point_count(
    spark, areas, as_if_large, monkeypatch, pooled
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 250)
    points_df = _make_points_df(spark, 8000, "id + 1")
    stops_df = _stops(spark)
    scores_df = (
        pooled_scores(points_df, stops_df, areas)
        if pooled
        else gridless_scores(points_df, stops_df)
    )
    partition_sizes = [
        row["count"]
        for row in scores_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1000
