"""Tests for physical query plans: predicate pushdown, column pruning, join strategies and shuffles."""

import re

import pytest

from stopreach.analyses import access, coverage, equity, network, point_statistics
from stopreach.operators.feed import parse_stops
from stopreach.operators.points import with_coverage
from stopreach.operators.scoring import gridless_scores, score_points
from stopreach.plans.inputs import Inputs
from stopreach.sources import tables

_NATIVE_QUERIES = [
    access.point_stop_pairs,
    coverage.coverage_by_band,
    equity.access_inequality,
    score_points,
    with_coverage,
]


@pytest.fixture
def inputs(spark, data_dir, monkeypatch) -> Inputs:
    """Return the input tables, forcing the read path used for large tables."""
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    return Inputs(spark, data_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("analysis", _NATIVE_QUERIES)
def test_radius_queries_use_equi_joins_without_python_udfs(
    inputs, plan_of, at_any_size, analysis
):
    plan = plan_of(analysis(inputs.points, inputs.stops))
    assert re.search("BroadcastHashJoin|SortMergeJoin", plan)
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|SinglePartition", plan)


def test_pairs_are_aggregated_without_shuffle_after_join(inputs, plan_of, at_any_size):
    post_join_plan = plan_of(score_points(inputs.points, inputs.stops)).split("Join")[0]
    assert "HashAggregate" in post_join_plan and "Exchange" not in post_join_plan


def test_counting_stop_codes_per_point_does_not_shuffle_pairs(
    inputs, plan_of, at_any_size
):
    plan = plan_of(network.stop_closure_impact(inputs.points, inputs.stops))
    assert "Exchange" not in plan.split("Window [")[1].split("Join")[0]


def test_large_stops_table_uses_salted_sort_merge_join(inputs, plan_of, as_if_large):
    assert re.search(
        r"SortMergeJoin .*_salt",
        plan_of(access.point_stop_pairs(inputs.points, inputs.stops)),
    )


def test_nearest_stop_search_shuffles_once(inputs, plan_of):
    assert (
        plan_of(gridless_scores(inputs.points, inputs.stops)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_feed_is_parsed_once_without_shuffle(inputs, plan_of):
    plan = plan_of(parse_stops(inputs.feed))
    from_json_calls = re.findall(r"from_json\((.*?), (?:payload|concat)", plan)
    # One call validates syntax, one parses entries and one handles schema mismatches. No filter re-evaluates them.
    assert (
        len(from_json_calls) == len(set(from_json_calls)) == 3
        and "Exchange" not in plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(inputs, plan_of):
    plan = plan_of(point_statistics.population_bins(inputs.points, 5), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThan\(population,0\).*LessThanOrEqual\(latitude,90.0\)",
        plan,
    )
    assert "point_id" not in re.search("ReadSchema: .*", plan)[0]


def test_packed_sheets_have_far_fewer_rows_than_readings(inputs):
    assert inputs.sheets.packed.count() < inputs.readings.count() / 10
