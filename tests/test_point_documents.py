"""Tests for nested JSON documents built from maps that span multiple row bands and column runs."""

import json

from stopreach.jobs.points import publish_documents

_HEIGHT, _WIDTH = 140, 70


def _make_points_df(spark):
    position_exprs = (
        f"int(id div 2 div {_WIDTH}) AS grid_row",
        f"int(id div 2 % {_WIDTH}) AS grid_col",
    )
    value_exprs = (
        "id + 1 AS population",
        "id / 128 AS longitude",
        "id / 256 AS latitude",
    )
    return (
        spark.range(2 * _HEIGHT * _WIDTH)
        .where("id % 7 > 0")
        .selectExpr("id % 2 AS image_id", *position_exprs, *value_exprs)
    )


def test_points_are_numbered_and_written_in_order_across_bands(
    spark, tmp_path, at_any_size
):
    records = (
        publish_documents(_make_points_df(spark), str(tmp_path))
        .orderBy("point_no")
        .toArrow()
        .to_pylist()
    )
    for image_id in (0, 1):
        ids = [n for n in range(image_id, 2 * _HEIGHT * _WIDTH, 2) if n % 7]
        expected = [
            {"coordinates": {"lon": n / 128, "lat": n / 256}, "population": n + 1.0}
            for n in ids
        ]
        (part_file,) = tmp_path.glob(f"documents/image_id={image_id}/part-*")
        assert json.loads(part_file.read_text()) == expected
        expected_records = [
            {"image_id": image_id, "point_no": point_no, **point}
            for point_no, point in enumerate(expected)
        ]
        assert [
            record for record in records if record["image_id"] == image_id
        ] == expected_records


def test_numbering_does_not_reshuffle_staged_runs(spark, tmp_path, capsys):
    publish_documents(_make_points_df(spark), str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out.split("FileScan")[0]


def _make_single_map_df(spark):
    position_exprs = (
        f"int(id div {_WIDTH}) AS grid_row",
        f"int(id % {_WIDTH}) AS grid_col",
    )
    value_exprs = (
        "id + 1 AS population",
        f"id % {_WIDTH} / 128 AS longitude",
        f"id div {_WIDTH} / 256 AS latitude",
    )
    return spark.range(0, _HEIGHT * _WIDTH, 1, 1).selectExpr(
        "5L AS image_id", *position_exprs, *value_exprs
    )


def test_points_are_grouped_into_runs_before_shuffle(spark, tmp_path, monkeypatch):
    points_df = _make_single_map_df(spark)
    shuffled_row_counts = []
    original_repartition = type(points_df).repartition

    def count_and_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(points_df), "repartition", count_and_repartition)
    assert publish_documents(points_df, str(tmp_path)).count() == _HEIGHT * _WIDTH
    # Two runs per grid row, plus one record that closes the document.
    assert max(shuffled_row_counts) == 2 * _HEIGHT + 1


def test_runs_split_across_partitions_are_merged(spark, tmp_path):
    points_df = _make_single_map_df(spark)
    expected = [
        {"coordinates": {"lon": lon, "lat": lat}, "population": n}
        for *_, n, lon, lat in points_df.collect()
    ]
    records_df = publish_documents(
        points_df.repartition(3, "population"), str(tmp_path)
    ).orderBy("point_no")
    (part_file,) = tmp_path.glob("documents/image_id=5/part-*")
    assert json.loads(part_file.read_text()) == expected
    assert records_df.toArrow().to_pylist() == [
        {"image_id": 5, "point_no": point_no, **point}
        for point_no, point in enumerate(expected)
    ]
