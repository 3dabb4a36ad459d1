"""Test connected components and shortest-path step counts against flood-fill reference implementations."""

import random
from pathlib import Path

from stopreach.operators.components import grid_regions, with_component
from stopreach.operators.wavefront import steps_to_sources
from stopreach.plans import coverage, sheets
from stopreach.sources.scratch import shared_folder
from tests.support.brute_force import (
    NEIGHBOUR_OFFSETS_4,
    NEIGHBOUR_OFFSETS_8,
    defined_rows,
    group_by_key,
    find_connected_components,
)
from tests.support.compare import (
    assert_rows_equal,
    count_rows_added,
    get_file_row_counts,
)


def _cell(point) -> tuple:
    return point.area_id, point.cell_x, point.cell_y


def _multi_source_bfs(passable_cells: set, sources: dict) -> dict:
    """Map each reachable cell to its step count and nearest source, breaking ties by lowest source ID."""
    visited, frontier, steps = {}, sources, 0
    while frontier:
        visited.update({cell: (steps, source) for cell, source in frontier.items()})
        candidates = sorted(
            (source, (area_id, x + dx, y + dy))
            for (area_id, x, y), source in frontier.items()
            for dx, dy in NEIGHBOUR_OFFSETS_8
        )
        frontier = {
            cell: source
            for source, cell in reversed(candidates)
            if cell in passable_cells and cell not in visited
        }
        steps += 1
    return visited


def _make_winding_path() -> list[tuple]:
    """Build a path that repeatedly crosses the same tile boundaries, at both negative and positive coordinates."""
    horizontal_cells = [(1, x, y) for y in range(-6, 7, 3) for x in range(-7, 8)]
    turn_cells = [(1, 7 if y // 3 % 2 == 0 else -7, y) for y in range(-6, 6) if y % 3]
    return horizontal_cells + turn_cells


def test_settlement_patches(spark, data_dir, at_any_size):
    density = {
        pixel[:3]: pixel.density
        for pixel in defined_rows("palette_classify", data_dir)
        if pixel.density
    }
    expected = [
        (*patch[0], len(patch), sum(map(density.get, patch)))
        for patch in find_connected_components(density, NEIGHBOUR_OFFSETS_4)
    ]
    assert_rows_equal(sheets.settlement_patches(spark, data_dir), expected)


def test_underserved_zones(spark, data_dir, at_any_size):
    points_by_cell = group_by_key(
        [
            point
            for point in defined_rows("point_access", data_dir)
            if not point.covered
        ],
        _cell,
    )
    expected = []
    for zone in find_connected_components(points_by_cell, NEIGHBOUR_OFFSETS_8):
        populations = [
            point.population for cell in zone for point in points_by_cell[cell]
        ]
        expected.append((*zone[0], len(zone), len(populations), sum(populations)))
    assert_rows_equal(coverage.underserved_zones(spark, data_dir), expected)


def test_steps_to_stop(spark, data_dir, at_any_size):
    points_by_cell = group_by_key(defined_rows("point_access", data_dir), _cell)
    sources = {}
    for stop in sorted(defined_rows("stops_parse", data_dir), reverse=True):
        sources[
            stop.area_id, stop.longitude / 0.005 // 1, stop.latitude / 0.005 // 1
        ] = stop.record_id
    reachable = _multi_source_bfs(set(points_by_cell), sources)
    expected = [
        (
            *cell,
            sum(p.population for p in points_by_cell[cell]),
            *reachable.get(cell, (None, None)),
        )
        for cell in points_by_cell
    ]
    assert_rows_equal(coverage.steps_to_stop(spark, data_dir), expected)


def test_wavefront_follows_path_that_revisits_tiles(spark, as_if_large):
    cells = [*_make_winding_path(), (1, 40, 40)]
    sources = {(1, -7, -6): 9, (1, 7, 6): 4}
    cells_df = spark.createDataFrame(
        [(*cell, sources.get(cell)) for cell in cells],
        "area_id long, cell_x int, cell_y int, source long",
    )
    reachable = _multi_source_bfs(set(cells), sources)
    scratch_dir = Path(shared_folder(spark))
    row_counts_before = get_file_row_counts(scratch_dir)
    assert_rows_equal(
        steps_to_sources(cells_df),
        [(*cell, *reachable.get(cell, (None, None))[::-1]) for cell in cells],
    )
    # Only cells, initial states, updates and their tile-boundary copies are written, regardless of iteration count.
    assert count_rows_added(scratch_dir, row_counts_before) < 5 * len(cells)


def test_diagonal_connectivity_across_tile_corners(spark, as_if_large):
    diagonal_cells = [(1, -1, -1), (1, 0, 0), (2, 7, 8), (2, 8, 7)]
    cells_df = spark.createDataFrame(
        diagonal_cells, "area_id long, cell_x int, cell_y int"
    )
    assert_rows_equal(
        grid_regions(cells_df, [], corners=True), [(1, -1, -1, 2), (2, 7, 8, 2)]
    )
    assert grid_regions(cells_df, [], corners=False).count() == 4


def test_components_of_chain_and_star_graphs_too_large_for_one_task(spark, as_if_large):
    chain = random.Random(1).sample(range(200), 200)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])] + [
        (1, 1000, leaf) for leaf in range(1001, 1100)
    ]
    nodes = [(1, node) for node in (*range(200), *range(1000, 1100), 5000)] + [
        (2, 0),
        (2, 1),
    ]
    labelled_df = with_component(
        spark.createDataFrame(nodes, "area_id long, node long"),
        spark.createDataFrame(edges, "area_id long, a long, b long"),
    )
    sizes_df = labelled_df.groupBy("area_id", "component").count().drop("component")
    assert_rows_equal(sizes_df, [(1, 200), (1, 100), (1, 1), (2, 1), (2, 1)])
