"""Test the DataFrame functions on small inputs with hand-calculated expected results."""

import json
from itertools import product

import pytest

from stopreach.analyses import equity, network, point_statistics, validation
from stopreach.functions.colour import STANDARD_LEGEND, LegendColour
from stopreach.operators import raster
from stopreach.operators.scoring import pooled_scores
from stopreach.operators.sheets import classify_sheets
from stopreach.operators.surfaces import bin_scores
from stopreach.sources.schemas import TABLES
from stopreach.sources.tables import read_legend
from tests.support.builders import (
    COLOUR_BY_DENSITY,
    append_parquet_file,
    day,
    make_feed_line,
)
from tests.support.compare import assert_rows_equal

# Metres per 0.001 degrees of latitude.
_STEP_M = 111.19492664455873


@pytest.fixture(scope="module")
def areas(spark):
    """Return a single study area with population 10, spanning longitude 20 to 21 and latitude 50 to 51."""
    return spark.createDataFrame(
        [(1, "Town", 20.0, 21.0, 50.0, 51.0, 10, None)], TABLES["study_areas"]
    )


def _make_points_df(spark, *rows):
    """Build a points DataFrame for area 1 from ``(population, longitude, latitude)`` tuples."""
    return spark.createDataFrame(
        [(n, 1, *row) for n, row in enumerate(rows)], TABLES["populated_points"]
    )


def _stops(spark, *rows):
    """Build a stops DataFrame for area 1 from ``(stop_code, longitude, latitude)`` tuples."""
    schema = "record_id long, area_id long, stop_code string, longitude double, latitude double"
    return spark.createDataFrame([(n, 1, *row) for n, row in enumerate(rows)], schema)


def _make_sheet_df(spark, *readings):
    """Build a classified map sheet for area 1 from ``(row, column, colour)`` tuples."""
    rows = [(1, row, column, *colour) for row, column, colour in readings]
    return classify_sheets(
        spark.createDataFrame(rows, TABLES["map_pixels"]), STANDARD_LEGEND
    )


def test_pixel_uses_max_density_and_colour_ties_resolve_to_higher_class(spark):
    tied_colour = (255, 255, 245)
    sheet = _make_sheet_df(
        spark,
        (0, 63, COLOUR_BY_DENSITY[2]),
        (0, 63, COLOUR_BY_DENSITY[7]),
        (0, 64, tied_colour),
        (-1, -1, COLOUR_BY_DENSITY[0]),
    )
    assert_rows_equal(sheet.pixels(), [(1, 0, 63, 7), (1, 0, 64, 1), (1, -1, -1, 0)])


@pytest.mark.parametrize(
    "densities", [[0], [3, 4, 100], [0, 1, 2, 7, 8, 2**31 - 1]], ids=str
)
def test_pixel_uses_max_density_with_custom_legends(spark, densities):
    legend = [
        LegendColour(density, 40 * index, 0, 0)
        for index, density in enumerate(densities)
    ]
    pairs = list(product(legend, legend))
    readings = [
        (1, 0, 3 * index, *colour[1:])
        for index, pair in enumerate(pairs)
        for colour in pair
    ]
    sheet = classify_sheets(
        spark.createDataFrame(readings, TABLES["map_pixels"]), legend
    )
    assert_rows_equal(
        sheet.pixels(),
        [(1, 0, 3 * index, max(pair).density) for index, pair in enumerate(pairs)],
    )


@pytest.mark.parametrize(
    "palette", [[], [(0, -1, 0, 0, 0)], [(0, 1, None, 0, 0)]], ids=str
)
def test_rejects_invalid_legend(spark, tmp_path, palette):
    append_parquet_file(tmp_path, "map_palette", palette)
    with pytest.raises(ValueError, match="A legend needs"):
        read_legend(spark, f"{tmp_path}/map_palette.parquet")


def test_blank_interior_rows_and_columns_are_collapsed_or_preserved(spark, areas):
    sheet = _make_sheet_df(
        spark,
        (5, 60, COLOUR_BY_DENSITY[1]),
        (8, 69, COLOUR_BY_DENSITY[3]),
        (0, 0, COLOUR_BY_DENSITY[0]),
    )
    # 10 people / 4 density units = 2.5 per unit, which rounds half-to-even to 2.
    assert_rows_equal(
        raster.to_points(sheet, areas),
        [(1, 0, 0, 2, 20.0, 51.0), (1, 1, 1, 6, 20.5, 50.5)],
    )
    with_gaps_df = raster.georeference_within_margins(sheet, areas)
    assert_rows_equal(
        with_gaps_df, [(1, 5, 60, 1, 20.0, 51.0), (1, 8, 69, 3, 20.9, 50.25)]
    )


def test_apportionment_breaks_remainder_ties_in_row_major_order(spark, areas):
    sheet = _make_sheet_df(
        spark,
        (1, 0, COLOUR_BY_DENSITY[1]),
        (0, 70, COLOUR_BY_DENSITY[1]),
        (0, 99, COLOUR_BY_DENSITY[1]),
    )
    assert_rows_equal(
        raster.apportion_exactly(sheet, areas),
        [(1, 0, 70, 1, 4), (1, 0, 99, 1, 3), (1, 1, 0, 1, 3)],
    )


def test_duplicate_points_pool_stop_distances(spark, areas):
    points_df = _make_points_df(spark, (4, 20.01, 50.01), (4, 20.01, 50.01))
    stops_df = _stops(
        spark, ("a", 20.01, 50.01), ("b", 20.01, 50.013), ("c", 20.01, 50.04)
    )
    # The pooled distances are 0, 0, 3, 3, 30 and 30, in units of _STEP_M.
    assert_rows_equal(
        pooled_scores(points_df, stops_df, areas),
        [(1, 4, 20.01, 50.01, 2, 2, 0, 8, _STEP_M)],
    )


@pytest.mark.parametrize(
    ("rule", "shown"),
    [("last", (1, 2, 50.0)), ("mean", (4, 5.0, 20.0)), ("max", (4, 6, 50.0))],
)
def test_scores_in_same_cell_are_aggregated_by_rule(spark, areas, rule, shown):
    scores_df = spark.createDataFrame(
        [
            (1, 1, 20.0007, 50.9995, 2, 50.0),
            (1, 3, 20.0002, 50.9999, 6, 10.0),
            (1, 9, 21.5, 50.5, 9, 9.0),
        ],
        "area_id long, population long, longitude double, latitude double, score long, avg_3_distances double",
    )
    assert_rows_equal(
        bin_scores(scores_df, areas, rule).drop("height", "width"), [(1, 0, 0, *shown)]
    )


def test_gini_when_only_a_quarter_of_population_has_access(spark):
    points_df = _make_points_df(spark, (1, 20.0, 50.0), (3, 20.5, 50.5))
    assert_rows_equal(
        equity.access_inequality(points_df, _stops(spark, ("a", 20.0, 50.0))),
        [(1, 4, 2.5, 0.75)],
    )


def test_stop_code_with_two_positions_counts_each_point_once(spark):
    points_df = _make_points_df(spark, (5, 20.0, 50.0), (7, 20.0, 50.008))
    stops_df = _stops(
        spark,
        ("a", 20.0, 50.0),
        ("a", 20.0, 50.001),
        ("b", 20.0, 50.016),
        (None, 20.0, 50.0),
    )
    assert_rows_equal(
        network.stop_closure_impact(points_df, stops_df),
        [(1, "a", 12, 5), (1, "b", 7, 0)],
    )
    assert_rows_equal(
        network.stop_listing_conflicts(stops_df), [(1, "a", 1, 2, 2, _STEP_M)]
    )


def test_population_on_bin_edge_falls_in_upper_bin(spark):
    points_df = _make_points_df(
        spark, *[(population, 20.0, 50.0) for population in (1, 3, 4, 31)]
    )
    assert_rows_equal(
        point_statistics.equal_width_counts(points_df),
        [(1, 1.0, 31.0, [2, 1, 0, 0, 0, 0, 0, 0, 0, 1])],
    )


def test_points_are_repaired_only_if_result_is_within_bounding_box(spark, areas):
    positions = [
        (20.5, 50.5),
        (50.5, 20.5),
        (20.5e6, 50.5),
        (50.5e6, 20.5e6),
        (0.0, 0.0),
        (None, 9e9),
    ]
    repaired_df = validation.point_repairs(
        _make_points_df(spark, *[(5, *position) for position in positions]), areas
    )
    expected = {1: "swapped", 2: "micro_degrees", 3: "micro_degrees,swapped"}
    assert_rows_equal(
        repaired_df,
        [(point_id, 1, repairs, 20.5, 50.5) for point_id, repairs in expected.items()],
    )


def test_feed_lines_are_repaired_only_if_result_is_within_bounding_box(spark, areas):
    # The malformed lines are synthetic test data.
    uppercase_line = json.dumps(
        {
            "values": [
                {"key": "DLUG_GEO", "value": "50,5"},
                {"key": "SZER_GEO", "value": "20.5"},
            ]
        }
    )
    lines = [
        make_feed_line(20.5, 50.5),
        make_feed_line("20,5", 50.5),
        uppercase_line,
        make_feed_line("2,5", 50.5),
        make_feed_line("NaN", 1),
        "{",
    ]
    feed_df = spark.createDataFrame(
        [(n, 1, day(0), line) for n, line in enumerate(lines)], TABLES["stop_feed"]
    )
    expected = [
        (1, 1, "decimal_comma", 20.5, 50.5),
        (2, 1, "key_case,decimal_comma,swapped", 20.5, 50.5),
    ]
    assert_rows_equal(validation.stop_feed_repairs(feed_df, areas), expected)
