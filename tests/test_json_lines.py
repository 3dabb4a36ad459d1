"""Test that jobs write compressed JSON Lines, split into files that tasks can read in parallel."""

import gzip
import json

import pytest

from stopreach.jobs import end_to_end, points, scores
from stopreach.sources import sinks
from tests.support.builders import day, make_density_map, make_feed_line, write_tables


@pytest.fixture
def town(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        study_areas=[(1, "Town", 21.0, 21.02, 52.0, 52.02, 30, 1)],
        map_images=[(7, 1, "map.png", day(1), make_density_map([[1, 2]]))],
        populated_points=[(1, 1, 5, 21.0, 52.02)],
        stop_feed=[(1, 1, day(0), make_feed_line(21.0, 52.02))],
    )


def _read_json_lines(directory) -> list[dict]:
    contents = [gzip.decompress(file.read_bytes()) for file in directory.glob("part-*")]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_limits_records_per_gzip_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "LINES_PER_GZIP_FILE", 40)
    sinks.write_json_lines(spark.range(0, 100, 1, 1), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert sorted(record["id"] for record in _read_json_lines(tmp_path)) == list(
        range(100)
    )


def test_intermediate_stage_outputs_are_compressed(spark, town, tmp_path):
    end_to_end.accessibility_end_to_end(spark, town, str(tmp_path))
    assert sorted(
        point["population"] for point in _read_json_lines(tmp_path / "points")
    ) == [10, 20]
    assert sorted(
        (row["population"], row["score"])
        for row in _read_json_lines(tmp_path / "scores")
    ) == [(10, 1), (20, 1)]


def test_compressed_points_overwrite_uncompressed_output(spark, town, tmp_path):
    sinks.write_json_lines(spark.range(3), f"{tmp_path}/points", compress=False)
    rows = (
        points.population_points(spark, town, str(tmp_path))
        .orderBy("grid_col")
        .collect()
    )
    records = sorted(
        _read_json_lines(tmp_path / "points"), key=lambda point: point["grid_col"]
    )
    assert records == [point.asDict() for point in rows] and [
        point.population for point in rows
    ] == [10, 20]


def test_scores_are_compressed_and_export_is_uncompressed(spark, town, tmp_path):
    scores.access_score(spark, town, str(tmp_path))
    scores.export_single_file(spark, str(tmp_path))
    (record,), (export_file,) = _read_json_lines(tmp_path / "scores"), tmp_path.glob(
        "scores_export/part-*"
    )
    assert (record["0_100_stops"], record["score"]) == (1, 2) and json.loads(
        export_file.read_text()
    ) == record
