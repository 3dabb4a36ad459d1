"""End-to-end tests of the CLI jobs, using input files small enough to verify by hand."""

import json
from pathlib import Path

import pytest

from stopreach import catalogue
from stopreach.__main__ import main
from stopreach.jobs import end_to_end, points, scores
from stopreach.sources.tables import read_table
from tests.support import brute_force
from tests.support.builders import (
    COLOUR_BY_DENSITY,
    append_parquet_file,
    make_density_map,
    encode_png,
    make_feed_line,
    get_latest_release_dir,
    read_rows,
    write_tables,
)
from tests.support.compare import assert_matches_definition, assert_rows_equal

_BBOX_ARGS = ["--box", "20.852142", "21.257111", "52.100750", "52.366347"]
# These stops are 0, 68, 682, 1363, 2045 and 1112 m from the point (21.0, 52.2). Only two are in its grid cell.
_STOPS = [
    (21.0, 52.2),
    (21.001, 52.2),
    (21.01, 52.2),
    (21.02, 52.2),
    (21.03, 52.2),
    (21.0, 52.21),
]


def _run(*args) -> None:
    main([str(arg) for arg in args])


def _read_lines(directory) -> list[str]:
    return sorted(
        line
        for file in directory.glob("part-*")
        for line in file.read_text().split("\n")
        if line
    )


def _read_json_lines(directory) -> list[dict]:
    return [json.loads(line) for line in _read_lines(directory)]


def test_points_from_single_map(spark, tmp_path):
    (tmp_path / "map.png").write_bytes(
        make_density_map([[10, 0, 7], [0, 0, 0], [9, 0, 8]])
    )
    _run(
        "points",
        "--maps",
        tmp_path / "map.png",
        *_BBOX_ARGS,
        1765000,
        "--output",
        tmp_path,
        "--documents",
    )
    assert [
        (p["population"], p["longitude"], p["latitude"])
        for p in _read_json_lines(tmp_path / "points")
    ] == [
        (519120, 20.852142, 52.366347),
        (363384, 21.054626, 52.366347),
        (467208, 20.852142, 52.233549),
        (415296, 21.054626, 52.233549),
    ]
    assert len(list(tmp_path.glob("documents/*/part-*"))) == 1


def test_points_with_custom_palette(spark, tmp_path):
    (tmp_path / "map.png").write_bytes(
        encode_png([[(9, 9, 9), (120, 120, 120), (250, 250, 250)]])
    )
    append_parquet_file(
        tmp_path,
        "map_palette",
        [(0, 3, 0, 0, 0), (1, 1, 128, 128, 128), (2, 0, 255, 255, 255)],
    )
    palette_path = tmp_path / "map_palette.parquet"
    _run(
        "points",
        "--maps",
        tmp_path / "map.png",
        "--palette",
        palette_path,
        *_BBOX_ARGS,
        400,
        "--output",
        tmp_path,
    )
    assert [point["population"] for point in _read_json_lines(tmp_path / "points")] == [
        300,
        100,
    ]


def test_points_converts_jpeg_and_reports_unreadable_files(spark, tmp_path):
    maps_dir = tmp_path / "all maps" / "2025"
    jvm = spark.sparkContext._jvm
    maps_dir.mkdir(parents=True)
    (tmp_path / "map.png").write_bytes(
        encode_png([[COLOUR_BY_DENSITY[9]] * 16 + [COLOUR_BY_DENSITY[3]] * 16])
    )
    # JPEG compression blurs the colour boundary, so derive the expected points from a lossless copy of the JPEG.
    for src, dst in (
        (tmp_path / "map.png", maps_dir / "map.jpg"),
        (maps_dir / "map.jpg", tmp_path / "copy.png"),
    ):
        image = jvm.javax.imageio.ImageIO.read(jvm.java.io.File(str(src)))
        assert jvm.javax.imageio.ImageIO.write(
            image, dst.suffix[1:], jvm.java.io.File(str(dst))
        )
    # Synthetic unreadable files: one truncated after its header and one empty.
    (maps_dir / "cut.webp").write_bytes(b"RIFF\0\0\0\0WEBP")
    (maps_dir / "empty.jpg").touch()
    _run(
        "points",
        "--maps",
        maps_dir.parent,
        "--convert",
        *_BBOX_ARGS,
        19200,
        "--output",
        tmp_path,
    )
    _run(
        "points",
        "--maps",
        tmp_path / "copy.png",
        *_BBOX_ARGS,
        19200,
        "--output",
        tmp_path / "of copy",
    )
    actual, expected = (
        sorted(
            (p["longitude"], p["latitude"], p["population"])
            for p in _read_json_lines(output_dir / "points")
        )
        for output_dir in (tmp_path, tmp_path / "of copy")
    )
    assert actual == expected and len(actual) == 32
    assert spark.read.parquet(f"{tmp_path}/unreadable").count() == 2


def test_points_from_map_directory(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "map_images")
    maps_dir = tmp_path / "all maps" / "2025"
    maps_dir.mkdir(parents=True)
    for file in files:
        (maps_dir / f"{file.area_id}_{file.image_id}_{file.file_name}").write_bytes(
            file.image_bytes or b""
        )
    _run(
        "points",
        "--maps",
        maps_dir.parent,
        "--areas",
        f"{data_dir}/study_areas.parquet",
        "--output",
        tmp_path,
    )
    actual = [tuple(point.values()) for point in _read_json_lines(tmp_path / "points")]
    assert sorted(actual) == sorted(brute_force.map_points(data_dir))
    unreadable_ids = [
        file[:1] for file in files if not brute_force.decode_png(file.image_bytes)
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable").select("image_id"), unreadable_ids
    )


def test_scores_and_maps_for_single_point(spark, tmp_path, capsys):
    # The malformed lines are synthetic.
    (tmp_path / "points.json").write_text(
        '{"population": 5, "longitude": 21.0, "latitude": 52.2}\n{"popul\n'
    )
    feed_lines = [
        "<html>",
        make_feed_line(None, 52.2),
        *[make_feed_line(*position) for position in _STOPS],
    ]
    (tmp_path / "feed.json").write_text("\n".join(feed_lines))
    command = [
        "scores",
        "--points",
        tmp_path / "points.json",
        "--feed",
        tmp_path / "feed.json",
        *_BBOX_ARGS,
    ]
    columns = (
        "0_100_stops",
        "100_1000_stops",
        "1000_2000_stops",
        "score",
        "avg_3_distances",
    )
    for ring, expected in ((0, [2, 0, 0, 4, 34.076]), (1, [2, 1, 2, 6, 249.891])):
        _run(
            *command, "--ring", ring, "--output", tmp_path, "--single-file", "--preview"
        )
        (record,) = _read_json_lines(tmp_path / "scores")
        assert [record[column] for column in columns] == pytest.approx(
            expected, abs=0.001
        )
        assert _read_json_lines(tmp_path / "scores_export") == [record]
        assert len(list(tmp_path.glob("scores_export/part-*"))) == 1
        assert "avg_3_distances" in capsys.readouterr().out

        _run("maps", "--scores", tmp_path / "scores", *_BBOX_ARGS, "--output", tmp_path)
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/score_surface"),
            [(1, 166, 147, record["score"])],
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/avg_surface"),
            [(1, 166, 147, record["avg_3_distances"])],
        )
        published = [
            file
            for kind in ("pictures", "figures")
            for file in get_latest_release_dir(tmp_path / kind).glob("1/*.*")
        ]
        assert {file.name for file in published} == {
            "score.png",
            "avg.png",
            "score.svg",
            "avg.svg",
        }


@pytest.mark.parametrize(
    ("flags", "expected"),
    [([], [5]), (["--floor"], []), (["--floor", "--keep-unserved"], [0])],
)
def test_scores_for_point_just_west_of_bbox_with_stop_inside(
    spark, tmp_path, flags, expected
):
    (tmp_path / "points.json").write_text(
        '{"population": 1, "longitude": 20.85, "latitude": 52.2}'
    )
    (tmp_path / "feed.json").write_text(make_feed_line(20.855, 52.2))
    input_args = [
        "--points",
        tmp_path / "points.json",
        "--feed",
        tmp_path / "feed.json",
    ]
    _run("scores", *input_args, *_BBOX_ARGS, *flags, "--output", tmp_path)
    assert [
        record["score"] for record in _read_json_lines(tmp_path / "scores")
    ] == expected


def test_scores_for_multiple_areas(spark, data_dir, tmp_path):
    for table, subdir in (("populated_points", "points"), ("stop_feed", "feed")):
        read_table(spark, data_dir, table).write.json(f"{tmp_path}/{subdir}")
    areas_path = f"{data_dir}/study_areas.parquet"
    _run(
        "scores",
        "--points",
        tmp_path / "points",
        "--feed",
        tmp_path / "feed",
        "--areas",
        areas_path,
        "--output",
        tmp_path,
    )
    assert_matches_definition(
        scores.read_scores(spark, f"{tmp_path}/scores"), "access_score", data_dir
    )


def test_all_jobs_for_single_bbox(spark, tmp_path):
    (tmp_path / "map.png").write_bytes(make_density_map([[1, 0], [0, 1]]))
    (tmp_path / "feed.json").write_text(make_feed_line(-1.0, 3.0))
    bbox_args = ["--box", -1, -0.99, 2.99, 3, 4]
    _run(
        "all",
        "--maps",
        tmp_path / "map.png",
        "--feed",
        tmp_path / "feed.json",
        *bbox_args,
        "--output",
        tmp_path / "out",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/score_surface").select("score"),
        [(5,), (3,)],
    )
    assert (
        get_latest_release_dir(tmp_path / "out" / "figures") / "1" / "score.svg"
    ).exists()


def test_pipeline_stops_on_failure_and_resumes_from_failed_stage(
    spark, data_dir, tmp_path
):
    def fail(*_):
        raise OSError("made up for the test")

    output_dir = tmp_path / "output"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        end_to_end.StageFailedError, match="Stage scores failed"
    ):
        patch.setattr(scores, "run", fail)
        end_to_end.accessibility_end_to_end(spark, data_dir, str(output_dir))
    assert not (output_dir / "cells").exists()
    (output_dir / "scores").mkdir()
    (output_dir / "scores" / "part-0.json").write_text(
        '{"area_id": 1, "longitude": 21.0, "latitude": 52.2, "score": 999}'
    )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(points, "publish_points", fail)
        cells_df = end_to_end.accessibility_end_to_end(
            spark, data_dir, str(output_dir), resume=True
        )
        with pytest.raises(end_to_end.StageFailedError, match="Stage points failed"):
            end_to_end.accessibility_end_to_end(spark, data_dir, str(output_dir))
    assert (output_dir / "progress").read_text() == ""

    expected_points = brute_force.map_points(data_dir, newest_only=True)
    reference_dir = write_tables(
        tmp_path / "expected",
        populated_points=[
            (point_id, point[1], *point[4:])
            for point_id, point in enumerate(expected_points)
        ],
        **{name: read_rows(data_dir, name) for name in ("study_areas", "stop_feed")},
    )
    assert_matches_definition(
        cells_df.drop("image_id", "population"), "score_maps", reference_dir
    )
    source_rows = {
        (image_id, area_id, population)
        for image_id, area_id, _, _, population, _, _ in expected_points
    }
    assert (
        set(cells_df.select("image_id", "area_id", "population").collect())
        <= source_rows
    )


def test_word_count(spark, tmp_path):
    (tmp_path / "texts" / "more").mkdir(parents=True)
    (tmp_path / "texts" / "a.txt").write_bytes(b'to be,\tor "not"\r\n\fto')
    (tmp_path / "texts" / "more" / "b.txt").write_bytes("be  To be\n".encode())
    _run("words", "--input", tmp_path / "texts", "--output", tmp_path)
    assert _read_lines(tmp_path / "word_counts") == [
        '"not"\t1',
        "To be\t1",
        "be\t1",
        "be,\t1",
        "or\t1",
        "to\t2",
    ]


def test_runs_query_by_name(spark, data_dir, tmp_path):
    _run("run", "point_area", "--data", data_dir, "--output", tmp_path)
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/results/point_area"), "point_area", data_dir
    )


def test_runs_job_by_name_with_parameter_override(spark, data_dir, tmp_path):
    _run(
        "run",
        "surface_pyramid",
        "--data",
        data_dir,
        "--output",
        tmp_path,
        "--set",
        "levels=2",
        "--keep-result",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/results/surface_pyramid")
        .select("zoom_out")
        .distinct(),
        [(0,), (1,)],
    )
    assert sorted(level.name for level in tmp_path.glob("pyramid/zoom_out=*")) == [
        "zoom_out=0",
        "zoom_out=1",
    ]


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        _run("run", "--help")
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, query in catalogue.discover_queries().items():
        assert name in help_text and f"`{name}`" in readme
        assert (
            catalogue.get_query_description(query).endswith(".")
            and catalogue.get_query_description(query) in help_text
        )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "nothing", "--data", "in"],
        ["run", "stops_parse", "--data", "in", "--set", "every=1 minute"],
        ["run", "worst_served_cells", "--data", "in", "--set", "top"],
        ["scores", "--points", "in", "--feed", "in", *_BBOX_ARGS, "--cell-size", 0],
        ["maps", "--scores", "in", "--box", 2, 1, 0, 1],
        ["maps", "--scores", "in"],
    ],
)
def test_rejects_invalid_arguments(spark, tmp_path, arguments):
    with pytest.raises(SystemExit):
        _run(*arguments, "--output", tmp_path)
