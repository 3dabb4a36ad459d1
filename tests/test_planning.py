"""Tests for outlines, stop consolidation and the map-survey comparison against reference implementations."""

import json
import math
import random
from collections import Counter
from itertools import pairwise

from stopreach.jobs.outlines import underserved_outlines
from stopreach.operators import cover
from stopreach.operators.outlines import outline_vertices
from stopreach.plans.editions import map_survey_comparison
from stopreach.plans.network import stop_consolidation
from tests.support.brute_force import (
    NEIGHBOUR_OFFSETS_4,
    defined_rows,
    group_by_key,
    map_points,
    find_connected_components,
)
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal

_CELL_SCHEMA = "area_id long, cell_x int, cell_y int"


def _trace_rings(polygon: set) -> list[list[tuple]]:
    """Trace each boundary ring with the interior on the left, turning right at ambiguous vertices."""
    edges = set()
    for x, y in polygon:
        edges.update(
            pairwise(complex(x, y) + offset for offset in (0, 1, 1 + 1j, 1j, 0))
        )
    boundary = {edge for edge in edges if edge[::-1] not in edges}
    rings = []
    while boundary:
        edge, ring = min(boundary, key=lambda edge: (edge[0].real, edge[0].imag)), []
        while edge in boundary:
            boundary.remove(edge)
            vertex, direction = edge[1], edge[1] - edge[0]
            candidates = [(vertex, vertex + direction * turn) for turn in (-1j, 1, 1j)]
            edge = next(
                candidate
                for candidate in candidates
                if candidate in edges and candidate[::-1] not in edges
            )
            ring += (
                [] if edge == candidates[1] else [(int(vertex.real), int(vertex.imag))]
            )
        rings.append(ring[ring.index(min(ring)) :] + ring[: ring.index(min(ring))])
    return sorted(rings)


def _expected_vertices(cells) -> list[tuple]:
    expected = []
    for area_id, polygons in group_by_key(
        sorted(find_connected_components(cells, NEIGHBOUR_OFFSETS_4)),
        lambda polygon: polygon[0][0],
    ).items():
        for polygon_no, polygon in enumerate(polygons, 1):
            for ring_no, ring in enumerate(
                _trace_rings({cell[1:] for cell in polygon})
            ):
                assert len(set(ring)) == len(ring)
                expected += [
                    (area_id, polygon_no, ring_no, vertex_no, *vertex)
                    for vertex_no, vertex in enumerate(ring)
                ]
    return expected


def test_hole_touching_exterior_at_vertex_is_separate_ring(spark):
    cells = [
        (1, x, y) for x in range(3) for y in range(3) if (x, y) not in ((1, 1), (2, 2))
    ]
    exterior = [(0, 0), (3, 0), (3, 2), (2, 2), (2, 3), (0, 3)]
    hole = [(1, 1), (1, 2), (2, 2), (2, 1)]
    expected = [
        (1, 1, ring_no, vertex_no, *vertex)
        for ring_no, ring in enumerate([exterior, hole])
        for vertex_no, vertex in enumerate(ring)
    ]
    assert_rows_equal(
        outline_vertices(spark.createDataFrame(cells, _CELL_SCHEMA)), expected
    )


def test_outlines_of_random_grid_match_reference(spark, at_any_size):
    rng = random.Random(6)
    cells = [
        (1, x, y) for x in range(-9, 9) for y in range(-9, 9) if rng.random() < 0.65
    ]
    assert_rows_equal(
        outline_vertices(spark.createDataFrame(cells, _CELL_SCHEMA)),
        _expected_vertices(set(cells)),
    )


def test_outlines_are_exported_as_closed_rings_in_degrees(spark, data_dir, tmp_path):
    points = defined_rows("point_access", data_dir)
    expected = _expected_vertices(
        {
            (point.area_id, point.cell_x, point.cell_y)
            for point in points
            if not point.covered
        }
    )
    assert_rows_equal(underserved_outlines(spark, data_dir, str(tmp_path)), expected)
    exported = []
    for feature in [
        item
        for file in tmp_path.glob("outlines/*/part-*")
        for item in json.load(file.open())["features"]
    ]:
        for ring_no, ring in enumerate(feature["geometry"]["coordinates"]):
            assert ring[0] == ring[-1] and feature["geometry"]["type"] == "Polygon"
            vertices = [
                (round(longitude / 0.005), round(latitude / 0.005))
                for longitude, latitude in ring[:-1]
            ]
            exported += [
                (*feature["properties"].values(), ring_no, vertex_no, *vertex)
                for vertex_no, vertex in enumerate(vertices)
            ]
    assert sorted(exported) == sorted(expected)


def test_consolidation_keeps_greedy_cover_without_redundant_stops(spark, data_dir):
    population_by_point = {
        point.point_id: point.population for point in defined_rows("points", data_dir)
    }
    pairs = [
        pair
        for pair in defined_rows("point_stop_pairs", data_dir)
        if pair.distance_m < 1000
    ]
    greedy_stop_ids = set()
    for uncovered_pairs in group_by_key(pairs, lambda pair: pair.area_id).values():
        while pairs_by_stop := group_by_key(
            uncovered_pairs, lambda pair: pair.record_id
        ):
            best_stop_id = max(
                sorted(pairs_by_stop),
                key=lambda stop_id: sum(
                    population_by_point[pair.point_id]
                    for pair in pairs_by_stop[stop_id]
                ),
            )
            greedy_stop_ids.add(best_stop_id)
            covered_point_ids = {pair.point_id for pair in pairs_by_stop[best_stop_id]}
            uncovered_pairs = [
                pair
                for pair in uncovered_pairs
                if pair.point_id not in covered_point_ids
            ]

    result_df = stop_consolidation(spark, data_dir)
    kept_stop_ids = {stop.record_id for stop in result_df.where("kept").collect()}
    pairs_by_point = group_by_key(
        [pair for pair in pairs if pair.record_id in kept_stop_ids],
        lambda pair: pair.point_id,
    )
    exclusive_population = Counter()
    for point_id, (pair, *other_pairs) in pairs_by_point.items():
        exclusive_population[pair.record_id] += (
            0 if other_pairs else population_by_point[point_id]
        )
    assert kept_stop_ids < greedy_stop_ids and pairs_by_point.keys() == {
        pair.point_id for pair in pairs
    }
    assert_rows_equal(
        result_df,
        [
            (*s[:2], exclusive_population[s[0]] > 0, exclusive_population[s[0]])
            for s in defined_rows("stops_parse", data_dir)
        ],
    )


def test_multi_pass_set_cover_matches_single_task_result(spark, monkeypatch):
    rng = random.Random(8)
    rows = [
        (1, rng.randint(1, 2), sorted(rng.sample(range(n // 6, n // 6 + 5), 3)))
        for n in range(300)
    ]
    groups_df = spark.createDataFrame(
        rows, "area_id long, population long, reach array<long>"
    )
    single_task_rows = cover.greedy_set_cover(groups_df).collect()
    monkeypatch.setattr(cover, "MAX_TASK_OFFERS", 0)
    assert_rows_equal(cover.greedy_set_cover(groups_df), single_task_rows)


def test_maps_are_compared_with_survey_per_cell(spark, data_dir):
    def sum_population_by_cell(points) -> Counter:
        population_by_cell = Counter()
        for *_, population, longitude, latitude in points:
            population_by_cell[
                math.floor(longitude / 0.005), math.floor(latitude / 0.005)
            ] += population
        return population_by_cell

    map_points_by_area = group_by_key(
        map_points(data_dir, newest_only=True), lambda point: point[1]
    )
    survey_points_by_area = group_by_key(
        defined_rows("points", data_dir), lambda point: point.area_id
    )
    expected = []
    for area_id, _, west, east, south, north, *_ in read_rows(data_dir, "study_areas"):
        map_population = sum_population_by_cell(map_points_by_area.get(area_id, []))
        points_in_bbox = [
            p[:5]
            for p in survey_points_by_area.get(area_id, [])
            if west <= p.longitude <= east and south <= p.latitude <= north
        ]
        if map_population and (
            survey_population := sum_population_by_cell(points_in_bbox)
        ):
            totals = map_population.total(), survey_population.total()
            shares = {
                cell: (
                    map_population[cell] / totals[0],
                    survey_population[cell] / totals[1],
                )
                for cell in map_population | survey_population
            }
            total_variation = (
                sum(
                    abs(map_share - survey_share)
                    for map_share, survey_share in shares.values()
                )
                / 2
            )
            expected += [
                (
                    area_id,
                    *c,
                    map_points_by_area[area_id][0][0],
                    map_population[c],
                    survey_population[c],
                    *shares[c],
                    total_variation,
                )
                for c in shares
            ]
    assert_rows_equal(map_survey_comparison(spark, data_dir), expected)
    assert expected
