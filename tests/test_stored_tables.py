"""Tests for tables persisted between job runs: upserts, idempotency and failure recovery."""

import random
from pathlib import Path

import pytest

from stopreach.jobs import intake, maps, register
from stopreach.operators.scoring import score_points
from stopreach.operators.stored_table import StoredTable
from stopreach.plans.inputs import Inputs
from stopreach.sources import files
from tests.support.brute_force import defined_rows
from tests.support.builders import (
    append_parquet_file,
    day,
    entries,
    make_feed_line,
    read_rows,
    write_tables,
)
from tests.support.compare import (
    assert_matches_definition,
    assert_rows_equal,
    count_rows_added,
    get_file_row_counts,
)

_SCHEMA = "key bigint, value string"


def _open_table(spark, table_dir) -> StoredTable:
    return StoredTable(spark, str(table_dir), _SCHEMA, ["key"])


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = _open_table(spark, tmp_path)
    stored_table.overwrite(spark.range(20).selectExpr("id AS key", "'old' AS value"))
    return stored_table


def _make_new_rows_df(spark, *bounds: int):
    return spark.range(*bounds).selectExpr("id AS key", "'new' AS value")


def test_upsert_writes_only_upserted_rows(spark, tmp_path, table):
    counts_before = get_file_row_counts(tmp_path)
    table.upsert(_make_new_rows_df(spark, 3, 4))
    assert_rows_equal(
        table.read(), [(key, "new" if key == 3 else "old") for key in range(20)]
    )
    assert_rows_equal(
        table.read(matching=_make_new_rows_df(spark, 3, 5)), [(3, "new"), (4, "old")]
    )
    assert count_rows_added(tmp_path, counts_before) == 1


def test_compaction_bounds_run_count_and_preserves_deletes(spark, tmp_path, table):
    expected, rng = dict.fromkeys(range(20), "old"), random.Random(4)
    for i in range(12):
        upsert_key, delete_key = rng.sample(range(25), 2)
        table.upsert(
            spark.sql(f"SELECT {upsert_key}L AS key, '{i}' AS value"),
            gone=_make_new_rows_df(spark, delete_key, delete_key + 1),
        )
        expected = {
            key: value
            for key, value in {**expected, upsert_key: str(i)}.items()
            if key != delete_key
        }
        assert_rows_equal(_open_table(spark, tmp_path).read(), expected.items())
    assert len(list(tmp_path.glob("runs/*"))) <= 4


def test_upsert_interrupted_during_manifest_write_leaves_table_unchanged(
    spark, tmp_path, table, monkeypatch
):
    def write_half_and_fail(_, path, text):
        Path(path).write_text(text[: len(text) // 2])
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(files, "write_text", write_half_and_fail)
        table.upsert(_make_new_rows_df(spark, 10, 60))
    assert_rows_equal(
        _open_table(spark, tmp_path).read(), [(key, "old") for key in range(20)]
    )
    _open_table(spark, tmp_path).upsert(_make_new_rows_df(spark, 10, 60))
    assert_rows_equal(
        _open_table(spark, tmp_path).read(),
        [(key, "old" if key < 10 else "new") for key in range(60)],
    )


def test_feed_ingest_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        intake.stop_feed_ingest(spark, data_dir, str(tmp_path))
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/stops"), "stops_parse", data_dir
    )
    payloads = {
        line.record_id: line.payload for line in read_rows(data_dir, "stop_feed")
    }
    invalid_lines = [
        line
        for line in defined_rows("stop_feed_ingest", data_dir)
        if line.status != "ok"
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_lines").select(
        "record_id", "status", "payload"
    )
    assert_rows_equal(
        quarantined_df,
        [
            (line.record_id, line.status, payloads[line.record_id])
            for line in invalid_lines
        ],
    )


def test_every_point_is_either_valid_or_quarantined(spark, data_dir, tmp_path):
    intake.points_validation(spark, data_dir, str(tmp_path))
    valid_df = spark.read.parquet(f"{tmp_path}/valid_points").selectExpr(
        "point_id", "area_id", "'ok' AS status"
    )
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/quarantined_points")
        .where("status <> 'ok'")
        .select(*valid_df.columns)
    )
    assert_matches_definition(
        valid_df.union(quarantined_df), "points_validation", data_dir
    )


def test_register_upsert_is_idempotent_across_batch_counts(spark, data_dir, tmp_path):
    for n_batches in (4, 1):
        stops_df = register.stop_register_upsert(
            spark, data_dir, str(tmp_path), n_batches
        )
        assert_matches_definition(stops_df, "stop_register_upsert", data_dir)
    valid_ids = {
        update.update_id for update in defined_rows("counted_updates", data_dir)
    }
    rejected_ids = {
        update[:1]
        for update in read_rows(data_dir, "stop_updates")
        if update.update_id not in valid_ids
    }
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantined_updates").select("update_id"),
        rejected_ids,
    )


def test_score_refresh_matches_full_recomputation_and_is_idempotent(
    spark, data_dir, tmp_path
):
    assert register.score_refresh(spark, data_dir, str(tmp_path)).count() > 0
    counts_before = get_file_row_counts(tmp_path / "point_scores")
    assert register.score_refresh(spark, data_dir, str(tmp_path)).count() == 0
    assert get_file_row_counts(tmp_path / "point_scores") == counts_before != {}

    stops_df = spark.createDataFrame(defined_rows("stop_register_upsert", data_dir))
    expected = (
        score_points(Inputs(spark, data_dir).points, stops_df)
        .select("point_id", "score")
        .collect()
    )
    assert_rows_equal(
        register.open_scores(spark, str(tmp_path)).read().select("point_id", "score"),
        expected,
    )


@pytest.mark.parametrize("cut_short", [False, True])
def test_incremental_refresh_detects_stop_restored_to_original_position(
    spark, tmp_path, cut_short
):
    output_dir = tmp_path / "output"
    data_dir = write_tables(
        tmp_path / "data",
        populated_points=[(7, 1, 1, 0.0, 0.0)],
        stop_feed=[(1, 1, day(-1), make_feed_line(0.0, 0.0, "a"))],
        stop_updates=[(1, 1, "a", True, day(1), day(1), None)],
    )
    assert_rows_equal(
        register.score_refresh(spark, data_dir, str(output_dir)), [(7, 1, 10, 0)]
    )
    if cut_short:
        _open_table(spark, output_dir / "scored_stops").invalidate()
    append_parquet_file(
        data_dir,
        "stop_updates",
        [(2, 1, "a", False, day(2), day(2), entries(0.0, 0.0))],
    )
    assert_rows_equal(
        register.score_refresh(spark, data_dir, str(output_dir)), [(7, 1, 0, 10)]
    )


def test_incremental_refresh_handles_inserted_updated_and_deleted_points(
    spark, tmp_path
):
    feed = [(1, 1, day(-1), make_feed_line(0.0, 0.0, "a"))]
    output_dir = tmp_path / "output"
    unchanged = [(100 + n, 1, 10, 0.0, 0.0) for n in range(50)]
    initial = [
        (1, 1, 1, 0.0, 0.0),
        (2, 1, 1, 0.0, 0.0),
        (3, 1, 1, 0.0, 0.0),
        (4, 1, 1, 0.0, 0.0),
    ]
    updated = [
        (1, 1, 2, 0.0, 0.0),
        (2, 1, 1, 0.0, 0.0001),
        (3, 1, None, 0.0, 0.0),
        (5, 1, 1, 0.0, 0.005),
    ]
    register.score_refresh(
        spark,
        write_tables(
            tmp_path / "a", populated_points=unchanged + initial, stop_feed=feed
        ),
        output_dir,
    )
    counts_before = get_file_row_counts(output_dir / "point_scores")
    data_dir = write_tables(
        tmp_path / "b", populated_points=unchanged + updated, stop_feed=feed
    )
    assert_rows_equal(
        register.score_refresh(spark, data_dir, output_dir), [(1, 1, 10, 5)]
    )
    expected = [
        (*updated[0], 5),
        (*updated[1], 10),
        (*updated[3], 5),
        *[(*point, 1) for point in unchanged],
    ]
    assert_rows_equal(register.open_scores(spark, output_dir).read(), expected)
    assert count_rows_added(output_dir / "point_scores", counts_before) == 5


def test_snapshots_are_timestamped_and_never_overwritten(spark, tmp_path):
    for score in (1, 2):
        cell_sql = f"SELECT 1L AS area_id, 0 AS map_row, 1 AS map_col, 1 AS height, 2 AS width, {score}L AS score"
        maps.publish_snapshot(spark.sql(cell_sql), str(tmp_path))
    snapshots = sorted(tmp_path.glob("snapshots/score-????-??-??-??-??-??"))
    for score, snapshot in zip((1.0, 2.0), snapshots, strict=True):
        assert_rows_equal(
            spark.read.parquet(str(snapshot)), [(1, 0, 0, 0.0), (1, 0, 1, score)]
        )


def test_pyramid_is_partitioned_by_zoom_level(spark, data_dir, tmp_path):
    level_df = (
        maps.surface_pyramid(spark, data_dir, str(tmp_path))
        .where("zoom_out = 4")
        .drop("zoom_out")
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/pyramid/zoom_out=4"), level_df.collect()
    )
