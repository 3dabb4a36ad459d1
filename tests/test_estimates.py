"""Test that sketch- and sample-based estimates stay within their documented error bounds."""

import math
from statistics import fmean

import pytest

from stopreach.operators.words import find_heavy_hitters
from stopreach.plans import coverage, sheets, texts
from tests.support.brute_force import defined_rows, group_by_key
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal


def test_sampled_coverage_is_within_tolerance_and_deterministic(spark, data_dir):
    estimates = coverage.coverage_estimate(spark, data_dir).collect()
    points_by_area = group_by_key(defined_rows("point_access", data_dir))
    assert sorted(estimate.area_id for estimate in estimates) == sorted(points_by_area)
    for area_id, n_points, n_sampled, estimated_coverage in estimates:
        assert (n_points, n_sampled) == (
            len(points_by_area[area_id]),
            min(len(points_by_area[area_id]), 1000),
        )
        exact_coverage = fmean(point.covered for point in points_by_area[area_id])
        assert estimated_coverage == pytest.approx(
            exact_coverage, abs=0.08 if n_sampled < n_points else 1e-12
        )
    assert_rows_equal(coverage.coverage_estimate(spark, data_dir), estimates)


def test_distance_quantiles(spark, data_dir):
    points_by_area = group_by_key(
        point
        for point in defined_rows("point_access", data_dir)
        if point.nearest_m is not None
    )
    quantiles = sorted(coverage.distance_quantiles(spark, data_dir).collect())
    expected_rows = [
        (area_id, pct, len(points_by_area[area_id]))
        for area_id in sorted(points_by_area)
        for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in quantiles] == expected_rows
    for area_id, pct, n, estimate in quantiles:
        distances = sorted(point.nearest_m for point in points_by_area[area_id])
        low = distances[max(1, (pct - 1) * n // 100) - 1]
        high = distances[math.ceil((pct + 1) * n / 100) - 1]
        assert low - 1e-6 <= estimate <= high + 1e-6


def test_distinct_colours(spark, data_dir):
    readings_by_area = group_by_key(
        reading for reading in read_rows(data_dir, "map_pixels") if None not in reading
    )
    estimates = sheets.distinct_colours(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (area_id, len(readings)) for area_id, readings in readings_by_area.items()
    )
    for area_id, _, n_colours in estimates:
        assert (
            1
            <= n_colours
            == pytest.approx(
                len({reading[3:] for reading in readings_by_area[area_id]}),
                rel=0.1,
                abs=3,
            )
        )


def _check_frequent_words(estimates, exact_counts: dict):
    total = sum(exact_counts.values())
    assert {word for word, count in exact_counts.items() if count >= total / 1000} <= {
        row.word for row in estimates
    }
    for word, occurrences, total_words in estimates:
        assert total_words == total and exact_counts[word] >= total / 2000 >= abs(
            occurrences - exact_counts[word]
        )


def test_frequent_words(spark, data_dir):
    _check_frequent_words(
        texts.frequent_words(spark, data_dir).collect(),
        dict(defined_rows("word_count", data_dir)),
    )


def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"just": 200, "under": 99, **{f"w{n}": 1 for n in range(199_701)}}
    words = sorted(
        (word for word, count in counts.items() for _ in range(count)), key=len
    )
    lines_df = spark.createDataFrame(
        [(" ".join(words[start::50]),) for start in range(50)], "text string"
    )
    _check_frequent_words(find_heavy_hitters(lines_df).collect(), counts)
