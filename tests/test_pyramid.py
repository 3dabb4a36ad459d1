"""Tests that points and the cells of every zoom level are aggregated in partitions of bounded size."""

from pyspark.sql import functions as F

from stopreach import session
from stopreach.operators.scoring import score_points
from stopreach.operators.surfaces import build_pyramid
from tests.support.compare import assert_rows_equal


def _max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partition_count_scales_with_point_count(spark, at_any_size, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    areas_df = spark.sql("SELECT 1L AS area_id, 0D AS west, 1D AS north")
    position_exprs = "1L AS area_id", "id / 20 - 10 AS longitude", "0D AS latitude"
    points_df = spark.range(2400).selectExpr(
        "id AS point_id", "3L AS population", *position_exprs
    )
    scored_df = score_points(points_df, spark.range(5).selectExpr(*position_exprs))
    cells_df = build_pyramid(scored_df, areas_df, 3)
    assert _max_partition_rows(scored_df) < 400 and _max_partition_rows(cells_df) < 400
    level_totals_df = cells_df.groupBy("zoom_out").agg(
        F.count("*"), F.sum("population")
    )
    assert_rows_equal(level_totals_df, [(level, 2400, 7200) for level in range(3)])
