"""Test that every query expressible in SQL exactly matches its reference SQL definition."""

import pytest

from stopreach.jobs import intake, maps, points, register, words
from stopreach.jobs.scores import (
    access_score,
    access_score_gridless,
    access_score_ring,
    sheet_access_score,
)
from stopreach.plans import (
    coverage,
    equity,
    feed,
    network,
    point_statistics,
    scores,
    scoring_grid,
    sheets,
    siting,
    surfaces,
)
from tests.support.brute_force import defined_rows, load_readable_maps
from tests.support.builders import read_rows, write_tables
from tests.support.compare import assert_matches_definition

# These queries use different code paths on large tables: salted joins, sliced windows or split blocks.
SIZE_DEPENDENT_QUERIES = [
    access_score_ring,
    coverage.coverage_monthly,
    equity.area_ranking,
    feed.stops_positional_pairs,
    intake.points_validation,
    network.stop_closure_impact,
    network.stop_interchanges,
    network.stop_spacing,
    point_statistics.population_values,
    points.sheet_population_points,
    register.stop_history,
    scores.access_score_unserved,
    scores.nearest_stops,
    sheets.population_apportion_conserving,
    siting.planned_stop_gain,
]
OTHER_QUERIES = [
    access_score,
    access_score_gridless,
    coverage.coverage_by_band,
    coverage.worst_served_cells,
    equity.access_inequality,
    equity.score_autocorrelation,
    equity.stop_supply_regression,
    feed.stop_feed_key_profile,
    feed.stop_feed_repairs,
    feed.stops_explode,
    feed.stops_parse,
    feed.stops_pivot,
    intake.stop_feed_ingest,
    maps.score_map_snapshot,
    maps.score_maps,
    maps.surface_pyramid,
    network.stop_catchments,
    network.stop_listing_conflicts,
    point_statistics.point_area,
    point_statistics.point_repairs,
    point_statistics.population_bins,
    point_statistics.population_histogram,
    register.score_refresh,
    register.stop_register_upsert,
    scores.access_score_as_of,
    scores.floating_catchment_access,
    scores.point_stop_pairs,
    scoring_grid.grid_cell_summary,
    scoring_grid.grid_miss_audit,
    scoring_grid.grid_nearest_stops,
    scoring_grid.grid_neighbour_cells,
    scoring_grid.grid_score_loss,
    sheets.palette_classify,
    sheets.palette_fit,
    sheets.raster_georeference_margins,
    sheets.raster_trim,
    surfaces.score_map_legends,
    surfaces.stop_distance_surface,
    surfaces.surface_gap_fill,
    words.word_count,
]


def test_sheet_scores_match_scores_of_derived_points(spark, data_dir, tmp_path):
    areas_with_maps = {file.area_id for file, _ in load_readable_maps(data_dir)}
    sheet_points = [
        point
        for point in defined_rows("sheet_population_points", data_dir)
        if point.area_id not in areas_with_maps
    ]
    reference_dir = write_tables(
        tmp_path,
        populated_points=[
            (point_id, point.area_id, *point[3:])
            for point_id, point in enumerate(sheet_points)
        ],
        **{name: read_rows(data_dir, name) for name in ("study_areas", "stop_feed")},
    )
    scores_df = sheet_access_score(spark, data_dir)
    assert_matches_definition(
        scores_df.where("avg_3_distances IS NOT NULL"), "access_score", reference_dir
    )
    assert scores_df.count() == len(sheet_points) > 0
