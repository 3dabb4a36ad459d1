"""Tests that the number of point-stop pairs per task stays bounded as the input grows."""

from pyspark.sql import functions as F

from stopreach import session
from stopreach.analyses.network import stop_closure_impact
from stopreach.operators.proximity import pairs_per_point
from tests.support.compare import assert_rows_equal


def _make_dense_points_df(spark, count: int, id_col: str):
    return spark.range(count).selectExpr(
        f"id AS {id_col}", "1L AS area_id", "21 + id / 1e7 AS longitude", "52D latitude"
    )


def test_partition_count_scales_with_pair_count(spark, at_any_size, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000)
    pairs_df = pairs_per_point(
        _make_dense_points_df(spark, 8000, "point_id"),
        _make_dense_points_df(spark, 20, "record_id"),
        1000,
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 160_000 and max(partition_sizes) < 20_000


def test_closure_impact_counts_each_point_once_per_stop_code(spark, at_any_size):
    point_rows = [
        (1, 1, 5, 21.0, 52.0),
        (2, 1, 70, 22.0, 52.0),
        (3, 1, 900, 25.0, 52.0),
    ]
    stop_rows = [
        ("a", 21.0),
        ("a", 21.001),
        ("a", 22.0),
        ("a", 22.001),
        ("b", 22.002),
        ("b", 22.003),
        ("c", 23.0),
    ]
    points_df = spark.createDataFrame(
        point_rows, ["point_id", "area_id", "population", "longitude", "latitude"]
    )
    stops_df = spark.createDataFrame(stop_rows, ["stop_code", "longitude"]).selectExpr(
        "*", "1L area_id", "52D latitude"
    )
    assert_rows_equal(
        stop_closure_impact(points_df, stops_df),
        [(1, "a", 75, 5), (1, "b", 70, 0), (1, "c", 0, 0)],
    )
