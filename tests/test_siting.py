"""Tests for site selection, hubs and median centres against reference searches and their accuracy guarantees."""

from collections import namedtuple
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.errors import PythonException

from stopreach.kernels import centres
from stopreach.models.hubs import fit_hubs
from stopreach.plans import siting
from stopreach.sources.scratch import shared_folder
from tests.support.brute_force import (
    NEIGHBOUR_OFFSETS_8,
    defined_rows,
    group_by_key,
    metres,
)
from tests.support.builders import read_rows, write_tables
from tests.support.compare import (
    assert_rows_equal,
    count_rows_added,
    get_file_row_counts,
)

Position = namedtuple("Position", "longitude latitude")


def _get_points_in_bbox(data_dir: str) -> dict:
    bboxes = {area.area_id: area for area in read_rows(data_dir, "study_areas")}
    return group_by_key(
        point
        for point in defined_rows("points", data_dir)
        if (bbox := bboxes.get(point.area_id))
        and bbox.west <= point.longitude <= bbox.east
        and bbox.south <= point.latitude <= bbox.north
    )


def _weighted_mean(points, value_fn) -> float:
    return fmean(map(value_fn, points), [point.population for point in points])


def _weighted_centroid(points) -> Position:
    return Position(
        _weighted_mean(points, lambda p: p.longitude),
        _weighted_mean(points, lambda p: p.latitude),
    )


def _minimise_mean_distance(points, start) -> float:
    """Return the minimum population-weighted mean distance found by an eight-direction pattern search."""
    best, step = (_weighted_mean(points, lambda p: metres(p, start)), start), 0.02
    while step > 1e-7:
        neighbours = [
            Position(best[1].longitude + dx * step, best[1].latitude + dy * step)
            for dx, dy in NEIGHBOUR_OFFSETS_8
        ]
        candidate = min(
            (_weighted_mean(points, lambda p: metres(p, position)), position)
            for position in neighbours
        )
        best, step = (
            (candidate, step * 1.5)
            if candidate[0] < best[0] * (1 - 1e-7)
            else (best, step / 3)
        )
    return best[0]


def _check_centres(spark, data_dir):
    median_centres = siting.population_median_centre(spark, data_dir).collect()
    points_by_area = _get_points_in_bbox(data_dir)
    assert sorted(centre.area_id for centre in median_centres) == sorted(points_by_area)
    for centre in median_centres:
        points = points_by_area[centre.area_id]
        assert centre.population == sum(point.population for point in points)
        assert centre.mean_distance_m == pytest.approx(
            _weighted_mean(points, lambda p: metres(p, centre)), rel=1e-9, abs=1e-8
        )
        min_mean_distance = min(
            _minimise_mean_distance(points, start)
            for start in (centre, max(points, key=lambda p: p.population))
        )
        assert centre.mean_distance_m <= max(
            1.001 * min_mean_distance, min_mean_distance + 1
        )


def _check_hubs(spark, data_dir):
    hubs_by_area = group_by_key(siting.hub_sites(spark, data_dir).collect())
    points_by_area = _get_points_in_bbox(data_dir)
    assert hubs_by_area.keys() == points_by_area.keys()
    for area_id, points in points_by_area.items():
        hubs = sorted(
            hubs_by_area[area_id], key=lambda hub: (hub.longitude, hub.latitude)
        )
        assert [hub.hub_no for hub in hubs] == [1, 2, 3, 4][: len(hubs)]
        clusters = group_by_key(
            points, lambda p: min(hubs, key=lambda hub: metres(p, hub))
        )
        for hub in hubs:
            assert hub.population == sum(point.population for point in clusters[hub])
            assert metres(hub, _weighted_centroid(clusters[hub])) <= 25

        centroid = _weighted_centroid(points)
        quadrants = group_by_key(
            points,
            lambda p: (
                p.longitude >= centroid.longitude,
                p.latitude >= centroid.latitude,
            ),
        )
        cost, baseline_cost = (
            _weighted_mean(
                points, lambda p: min(metres(p, hub) for hub in candidate_hubs) ** 2
            )
            for candidate_hubs in (
                hubs,
                [_weighted_centroid(quadrant) for quadrant in quadrants.values()],
            )
        )
        assert cost <= 1.02 * baseline_cost + 1


def test_median_centres_are_within_tolerance_of_optimum(spark, data_dir):
    _check_centres(spark, data_dir)


def test_hubs_are_cluster_centroids_and_meet_quadrant_baseline(
    spark, data_dir, at_any_size
):
    _check_hubs(spark, data_dir)


def test_centres_and_hubs_for_skewed_country_sized_areas(spark, tmp_path):
    layouts = [
        [(1000, 1.0, 41.0), (1004, 9.0, 49.0)],
        [(1, 5.0, 45.0), (1, 5.0, 45.0), (3, 9.0, 45.0)],
        [(10**6, 1 + n * 1e-5, 41 + n * n * 1e-6) for n in range(30)]
        + [(1, 9.9, 49.9)],
        [(1 + n % 7, n * 37 % 1000 / 100, 40 + n * n % 997 / 100) for n in range(1500)],
    ]
    points = [
        (area_id, *point) for area_id, layout in enumerate(layouts) for point in layout
    ]
    data_dir = write_tables(
        tmp_path,
        study_areas=[
            (area_id, None, 0.0, 10.0, 40.0, 50.0, 1, None)
            for area_id in range(len(layouts))
        ],
        populated_points=[(point_id, *point) for point_id, point in enumerate(points)],
    )
    _check_centres(spark, data_dir)
    _check_hubs(spark, data_dir)


def test_greedy_siting_matches_reference(spark, data_dir):
    expected = []
    for area_id, pairs in group_by_key(
        pair for pair in defined_rows("site_offers", data_dir) if not pair.covered
    ).items():
        for round_no in range(1, 6):
            if pairs_by_site := group_by_key(pairs, lambda pair: pair.site_id):
                gains = {
                    site_id: sum(pair.population for pair in pairs_by_site[site_id])
                    for site_id in sorted(pairs_by_site)
                }
                best_site_id = max(gains, key=gains.get)
                expected.append((area_id, round_no, best_site_id, gains[best_site_id]))
                covered_point_ids = {
                    pair.point_id for pair in pairs_by_site[best_site_id]
                }
                pairs = [
                    pair for pair in pairs if pair.point_id not in covered_point_ids
                ]
    assert_rows_equal(siting.greedy_stop_siting(spark, data_dir), expected)


def test_additional_siting_rounds_stage_few_extra_rows(spark, data_dir):
    scratch_dir = Path(shared_folder(spark))
    staged_row_counts = []
    site_counts = []
    for n_sites in (1, 5):
        counts_before = get_file_row_counts(scratch_dir)
        site_counts.append(siting.greedy_stop_siting(spark, data_dir, n_sites).count())
        staged_row_counts.append(count_rows_added(scratch_dir, counts_before))
    assert (
        site_counts[1] > 2 * site_counts[0]
        and staged_row_counts[1] - staged_row_counts[0]
        <= site_counts[1] + 4 * site_counts[0]
    )


def test_duplicating_all_points_does_not_move_hubs(spark):
    point_exprs = [
        "1L AS area_id",
        "1 + id % 7 AS population",
        "sqrt(id) / 900 AS longitude",
        "sin(id) / 9 AS latitude",
    ]
    points_df = spark.range(40_000).selectExpr(*point_exprs)
    result_df = fit_hubs(points_df.union(points_df)).selectExpr(
        "* EXCEPT (population)", "population div 2"
    )
    assert_rows_equal(result_df, fit_hubs(points_df).collect())


def test_solvers_raise_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr(centres, "MAX_STEPS", 1)
    with pytest.raises(centres.ConvergenceError):
        centres.k_means(
            np.arange(9.0)[:, None], np.ones(9), np.zeros((1, 1)), 1, 0, np.asarray
        )
    with pytest.raises(PythonException, match="The median still moves"):
        siting.population_median_centre(spark, data_dir)
