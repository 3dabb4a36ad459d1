"""Test named queries on small edge-case tables, with expected results hand-computed from the intended behaviour."""

import json
from datetime import date

import pytest

from stopreach.jobs import intake, register
from stopreach.jobs.scores import sheet_access_score
from stopreach.plans import coverage, equity, feed, scores, scoring_grid, surfaces
from stopreach.sources.deliveries import read_image_files
from tests.support.builders import (
    COLOUR_BY_DENSITY,
    day,
    make_density_map,
    entries,
    make_feed_line,
    write_tables,
)
from tests.support.compare import assert_rows_equal

# The test data is located at the equator, where 0.001 degrees is 111 m.
_AREA = (1, None, 0.0, 1.0, 0.0, 1.0, 10, None)


def _make_feed_rows(*lines: str, area: int = 1) -> list[tuple]:
    return [(100 * area + n, area, day(-1), line) for n, line in enumerate(lines)]


def _make_point_rows(*rows: tuple, area: int = 1) -> list[tuple]:
    """Build point rows from ``(population, longitude, latitude)`` tuples."""
    return [(100 * area + n, area, *row) for n, row in enumerate(rows)]


def _make_update_row(
    update_id: int, stop_code: str, day_offset: float, position: tuple | None
) -> tuple:
    return (
        update_id,
        1,
        stop_code,
        position is None,
        day(day_offset),
        day(200),
        position and entries(*position),
    )


def test_feed_line_must_be_single_complete_json_object(spark, tmp_path):
    valid_line = make_feed_line(1.0, 2.0)
    # The malformed lines are synthetic.
    expected_statuses = {
        valid_line: "ok",
        valid_line + ",1]": "unreadable",
        valid_line + ",{}] <html>": "unreadable",
        valid_line + ',{"mark":"0"}]': "unreadable",
        valid_line + ",": "unreadable",
        valid_line[:-1] + ', "note": NaN}': "unreadable",
        valid_line[:-1] + ', "note": "a\tb"}': "unreadable",
        '{"values":"none","a":1,"a":2}': "no_entries",
        json.dumps({"values": json.dumps(entries(1.0, 2.0))}): "no_entries",
        json.dumps(
            {"values": list(map(json.dumps, entries(1.0, 2.0)))}
        ): "missing_coordinate",
        valid_line.replace("[", "[7, [], ")[:-1] + ', "a": 1, "a": 2}': "ok",
        valid_line[:-1] + ', "mark": [1], "misfit": "x"}': "ok",
    }
    validated_df = intake.stop_feed_ingest(
        spark, write_tables(tmp_path, stop_feed=_make_feed_rows(*expected_statuses))
    )
    assert [row.status for row in sorted(validated_df.collect())] == list(
        expected_statuses.values()
    )


def test_history_keeps_zero_duration_versions_and_skips_noop_updates(spark, tmp_path):
    changes = [
        (1, (0.0, 0.0)),
        (2, (1.0, 0.0)),
        (2, (2.0, 0.0)),
        (3, None),
        (4, None),
        (5, (2.0, 0.0)),
    ]
    updates = [
        _make_update_row(update_id, "a", *change)
        for update_id, change in enumerate(changes)
    ]
    data_dir = write_tables(
        tmp_path,
        stop_feed=_make_feed_rows(make_feed_line(0.0, 0.0, "a")),
        stop_updates=2 * updates,
    )
    versions = [
        (0.0, None, day(2)),
        (1.0, day(2), day(2)),
        (2.0, day(2), day(3)),
        (2.0, day(5), None),
    ]
    expected = [
        (1, "a", version, lon, 0.0, *validity)
        for version, (lon, *validity) in enumerate(versions, 1)
    ]
    assert_rows_equal(register.stop_history(spark, data_dir), expected)


def test_update_at_utc_month_boundary_takes_effect_next_month(spark, tmp_path):
    first_of_february = 31
    just_before_april = 90 - 1e-10
    updates = [
        _make_update_row(1, "a", first_of_february, (0.0, 0.0)),
        _make_update_row(2, "a", just_before_april, None),
    ]
    data_dir = write_tables(
        tmp_path,
        populated_points=_make_point_rows((5, 0.0, 0.008), (7, 0.0, 0.01)),
        stop_updates=updates,
    )
    expected = [
        (1, date(2025, month, 1), int(month == 3), 12, 5 * (month == 3))
        for month in range(1, 8)
    ]
    assert_rows_equal(coverage.coverage_monthly(spark, data_dir), expected)


def test_autocorrelation_for_alternating_constant_and_isolated_cells(spark, tmp_path):
    # With the stop in the middle cell, the scores are 1, 10 and 1, so deviations from the mean are -3, 6 and -3.
    alternating = _make_point_rows(
        (5, 0.0025, 0.001), (1, 0.0075, 0.001), (5, 0.0125, 0.001)
    )
    constant = _make_point_rows((1, 0.001, 0.001), (2, 0.006, 0.006), area=2)
    isolated = _make_point_rows((1, 0.0, 0.0), (1, 0.5, 0.5), area=3)
    stops = _make_feed_rows(make_feed_line(0.0075, 0.001)) + _make_feed_rows(
        make_feed_line(0.0, 0.0), area=3
    )
    data_dir = write_tables(
        tmp_path, populated_points=alternating + constant + isolated, stop_feed=stops
    )
    assert_rows_equal(
        equity.score_autocorrelation(spark, data_dir),
        [(1, 3, 2, -1.0), (2, 2, 1, None), (3, 2, 0, None)],
    )


def test_supply_regression_fits_line_and_handles_zero_variance(spark, tmp_path):
    # The weights are 1, 5 and 10.
    increasing = _make_point_rows((1, 0.0, 0.015), (2, 0.0, 0.005), (3, 0.0, 0.0))
    same_population = _make_point_rows((4, 0.0, 0.0), (4, 0.5, 0.0), area=2)
    same_weight = _make_point_rows((1, 0, 0), (9, 0, 0), area=3)
    stops = [
        line
        for area in (1, 2, 3)
        for line in _make_feed_rows(make_feed_line(0.0, 0.0), area=area)
    ]
    data_dir = write_tables(
        tmp_path,
        populated_points=increasing + same_population + same_weight,
        stop_feed=stops,
    )
    expected = [
        (1, 3, 4.5, -11 / 3, 243 / 244),
        (2, 2, None, None, None),
        (3, 2, 0.0, 10.0, None),
    ]
    assert_rows_equal(equity.stop_supply_regression(spark, data_dir), expected)


def test_missing_coordinate_shifts_subsequent_pairs(spark, tmp_path):
    lines = [
        make_feed_line("x1", "y1"),
        make_feed_line(None, "y2"),
        "{",
        make_feed_line("x3", "y3"),
        make_feed_line("x4", "y4"),
    ]
    expected = [
        (100, "x1", "y1", False),
        (101, None, "y2", True),
        (103, "x3", "y4", True),
        (104, "x4", None, False),
    ]
    pairs_df = feed.stops_positional_pairs(
        spark, write_tables(tmp_path, stop_feed=_make_feed_rows(*lines))
    )
    assert_rows_equal(
        pairs_df, [(1, index, *pair) for index, pair in enumerate(expected)]
    )


def test_floating_catchment_splits_supply_of_shared_stops(spark, tmp_path):
    points = _make_point_rows((100, 0.0, 0.0), (400, 0.0, 0.012), (9, 0.0, 0.5))
    stops = _make_feed_rows(
        make_feed_line(0.0, 0.006),
        make_feed_line(0.0, -0.001),
        make_feed_line(0.0, -0.001),
        make_feed_line(0.0, 0.9),
    )
    access_df = scores.floating_catchment_access(
        spark, write_tables(tmp_path, populated_points=points, stop_feed=stops)
    )
    assert_rows_equal(
        access_df, [(100, 1, 3, 22.0), (101, 1, 1, 2.0), (102, 1, 0, 0.0)]
    )


def test_gap_fill_interpolates_by_inverse_squared_distance_from_occupied_cells_only(
    spark, tmp_path
):
    # The map is a single row of seven cells. The first scores 10 and the fourth scores 5.
    study_area = (1, None, 0.0, 0.0075, 0.0, 0.0015, 2, None)
    points = _make_point_rows((1, 0.0005, 0.001), (1, 0.0035, 0.001))
    stops = _make_feed_rows(make_feed_line(0.0005, 0.001))
    data_dir = write_tables(
        tmp_path, study_areas=[study_area], populated_points=points, stop_feed=stops
    )
    expected = [
        (1, 0, column, float(score), column % 3 > 0)
        for column, score in enumerate([10, 9, 6, 5, 5, 5])
    ]
    assert_rows_equal(surfaces.surface_gap_fill(spark, data_dir), expected)


def test_grid_scoring_misses_stop_across_cell_boundary(spark, tmp_path):
    points = _make_point_rows((2, 0.0499, 0.01), (3, 0.052, 0.01), (5, 0.5, 0.5))
    stops = _make_feed_rows(make_feed_line(0.0501, 0.01))
    data_dir = write_tables(
        tmp_path, study_areas=[_AREA], populated_points=points, stop_feed=stops
    )
    # Without the grid, the points score 5, 2 and 0. With the grid, the first point scores 0.
    assert_rows_equal(
        scoring_grid.grid_score_loss(spark, data_dir), [(1, 10, 2, 0.6, 1.6)]
    )


def test_sheet_scoring_skips_areas_with_readable_maps_and_keeps_unserved_points(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        study_areas=[(area, *_AREA[1:]) for area in (1, 2)],
        map_images=[
            (1, 1, "map.png", day(0), b""),
            (2, 2, "map.png", day(0), make_density_map([[0]])),
        ],
        map_pixels=[
            (area, 0, column, *COLOUR_BY_DENSITY[1])
            for area in (1, 2)
            for column in (0, 1)
        ],
        stop_feed=_make_feed_rows(make_feed_line(0.0, 1.0))
        + _make_feed_rows(make_feed_line(0.0, 1.0), area=2),
    )
    expected = [(1, 5, 0.0, 1.0, 1, 0, 0, 2, 0.0), (1, 5, 0.5, 1.0, 0, 0, 0, 0, None)]
    assert_rows_equal(sheet_access_score(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("pattern", "expected"), [("", [1, 2, 3, 4]), ("1_1.png", [1]), ("a*", [2, 3, 4])]
)
def test_discovers_empty_map_files_recursively(spark, tmp_path, pattern, expected):
    for name in (
        "1_1.png",
        "a b/1_2.png",
        "a b/c/d/1_3.png",
        "aé/1_4.png",
        "_hidden/1_5.png",
        "a b/.1_6.png",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"full" if "1_2" in name else b"")
    assert (
        sorted(
            file.image_id
            for file in read_image_files(spark, str(tmp_path / pattern)).collect()
        )
        == expected
    )
