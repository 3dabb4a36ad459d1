"""Tests for rendered maps and figures, read back from their output files."""

from itertools import product
from xml.etree import ElementTree

import numpy as np
import pytest

from stopreach.jobs import maps
from tests.support.brute_force import decode_png, defined_rows, group_by_key
from tests.support.builders import (
    day,
    make_feed_line,
    get_latest_release_dir,
    write_tables,
)

_SVG = "{http://www.w3.org/2000/svg}"
_FILE_NAMES = {"score": "score", "avg_3_distances": "avg"}


def test_pixel_colours_match_cell_values(spark, data_dir, tmp_path, at_any_size):
    cells_by_area = group_by_key(defined_rows("score_maps", data_dir))
    shapes = {
        area.area_id: (area.height, area.width)
        for area in defined_rows("map_shapes", data_dir)
    }
    images = maps.score_map_images(spark, data_dir, str(tmp_path)).collect()
    assert sorted(image[:2] for image in images) == sorted(
        product(cells_by_area, _FILE_NAMES)
    )
    for area_id, layer, width, height, low, high, png in images:
        values = np.zeros(shapes[area_id])
        for cell in cells_by_area[area_id]:
            values[cell.map_row, cell.map_col] = getattr(cell, layer)
        assert (height, width, low, high) == pytest.approx(
            (*values.shape, values.min(), values.max())
        )
        normalised = (values - low) / (high - low) if high > low else values * 0
        channels = [
            np.interp(normalised, [0, 0.5, 1], colour_stops)
            for colour_stops in ((59, 221, 180), (76, 221, 4), (192, 221, 38))
        ]
        assert (
            np.abs(np.array(decode_png(bytes(png))) - np.stack(channels, axis=-1)).max()
            <= 0.501
        )
        assert (
            get_latest_release_dir(tmp_path / "pictures")
            / f"{area_id}/{_FILE_NAMES[layer]}.png"
        ).read_bytes() == png


def test_tiles_match_scored_regions_of_full_image(spark, data_dir, tmp_path):
    tile_size = 100
    full_images = {
        row[:2]: np.array(decode_png(bytes(row.png)))
        for row in maps.score_map_images(spark, data_dir).collect()
    }
    cells = defined_rows("score_maps", data_dir)
    expected_keys = {
        (c.area_id, layer, c.map_row // tile_size, c.map_col // tile_size)
        for c in cells
        for layer in _FILE_NAMES
    }
    tiles = maps.score_map_tiles(spark, data_dir, str(tmp_path), tile_size).collect()
    assert sorted(tile[:4] for tile in tiles) == sorted(expected_keys)
    for area_id, layer, row, column, *_, png in tiles:
        expected_pixels = full_images[area_id, layer][
            row * tile_size : (row + 1) * tile_size,
            column * tile_size : (column + 1) * tile_size,
        ]
        assert np.array_equal(decode_png(bytes(png)), expected_pixels)
        tile_path = (
            get_latest_release_dir(tmp_path / "tiles")
            / f"{area_id}/{_FILE_NAMES[layer]}_tiles/{row}/{column}.png"
        )
        assert tile_path.read_bytes() == png


@pytest.mark.parametrize(
    ("job", "folder", "published"),
    [
        (maps.score_map_images, "pictures", {"2/score.png", "2/avg.png"}),
        (
            maps.score_map_tiles,
            "tiles",
            {"2/score_tiles/3/3.png", "2/avg_tiles/3/3.png"},
        ),
        (
            maps.score_figure_archive,
            "score_archive",
            {"2/score.svg", "2/score_tiles/3/3.png"},
        ),
    ],
)
def test_rerun_publishes_only_its_own_files_and_keeps_previous_release(
    spark, tmp_path, job, folder, published
):
    areas = [(area_id, None, 0.0, 1.0, 0.0, 1.0, 5, None) for area_id in (1, 2)]
    releases = []
    for run, locations in enumerate(([(1, 0.1, 0.9), (2, 0.1, 0.9)], [(2, 0.9, 0.1)])):
        points = [(area_id, area_id, 5, *position) for area_id, *position in locations]
        feed = [
            (area_id, area_id, day(0), make_feed_line(*position))
            for area_id, *position in locations
        ]
        data_dir = write_tables(
            tmp_path / str(run),
            study_areas=areas,
            populated_points=points,
            stop_feed=feed,
        )
        job(spark, data_dir, str(tmp_path))
        releases.append(get_latest_release_dir(tmp_path / folder))
    previous_files, latest_files = (
        {str(file.relative_to(release)) for file in release.rglob("*.*")}
        for release in releases
    )
    assert (
        latest_files == published
        and len(previous_files) == 4
        and all(path.match("????-??-??-??-??-??") for path in releases)
    )


def test_map_figures_have_title_axes_colour_bar_and_tile_links(
    spark, data_dir, tmp_path
):
    legends = group_by_key(
        sorted(defined_rows("score_map_legends", data_dir)), lambda tick: tick[:2]
    )
    shapes = {area.area_id: area for area in defined_rows("map_shapes", data_dir)}
    cells_by_area = group_by_key(defined_rows("score_maps", data_dir))
    figures = maps.score_map_figures(spark, data_dir, str(tmp_path)).collect()
    assert sorted(figure[:2] for figure in figures) == sorted(legends)
    for figure in figures:
        area = shapes[figure.area_id]
        area_dir = get_latest_release_dir(tmp_path / "figures") / str(area.area_id)
        document = ElementTree.parse(area_dir / f"{_FILE_NAMES[figure.layer]}.svg")
        texts = {text.text for text in document.iter(f"{_SVG}text")}
        assert {figure.title, "Longitude", "Latitude"} <= texts
        assert any(
            (area.area_name or "") in text and str(area.area_id) in text
            for text in texts
        )
        labels = [
            int(text.text) for text in document.iterfind(f"{_SVG}text[@class='bar']")
        ]
        assert labels == [tick.tick_label for tick in legends[figure[:2]]]
        assert (
            document.find(f"{_SVG}svg").get("viewBox")
            == f"0 0 {area.width} {area.height}"
        )
        links = {
            (int(link.get("y")), int(link.get("x"))): link.attrib
            for link in document.iter(f"{_SVG}image")
        }
        assert links.keys() == {
            (cell.map_row // 256 * 256, cell.map_col // 256 * 256)
            for cell in cells_by_area[area.area_id]
        }
        for link in links.values():
            dimensions = np.frombuffer(
                (area_dir / link["href"]).read_bytes(), ">u4", 2, 16
            )
            assert dimensions.tolist() == [int(link["width"]), int(link["height"])]
        assert "base64" not in figure.svg


def test_histogram_bar_heights_match_counts(spark, data_dir, tmp_path):
    histograms = group_by_key(sorted(defined_rows("population_histogram", data_dir)))
    assert maps.population_histogram_figures(
        spark, data_dir, str(tmp_path)
    ).count() == 2 * len(histograms)
    for area_id, bins in histograms.items():
        counts = np.array([row.n_points for row in bins])
        for scale, scaled_counts in (("linear", counts), ("log", np.log1p(counts))):
            document = ElementTree.parse(
                get_latest_release_dir(tmp_path / "histograms")
                / f"{area_id}/histogram_{scale}.svg"
            )
            heights = np.array(
                [
                    float(bar.get("height"))
                    for bar in document.iterfind(f"{_SVG}rect[{_SVG}title]")
                ]
            )
            assert heights / heights.max() == pytest.approx(
                scaled_counts / scaled_counts.max(), abs=0.001
            )
