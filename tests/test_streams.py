"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from stopreach.streaming import maps, points, runner, stop_updates, texts
from tests.support import brute_force
from tests.support.builders import (
    TABLE_SCHEMAS,
    append_parquet_file,
    day,
    make_density_map,
    entries,
    read_rows,
    write_tables,
)
from tests.support.compare import (
    assert_matches_definition,
    assert_rows_equal,
    count_rows_added,
    get_file_row_counts,
)


def _run_interrupted_stream(spark, data_dir, tmp_path, module, name, table):
    """Stream the table in random order in two halves, restarting after a simulated failure.

    The second batch fails after its output is written but before it is committed to the checkpoint.
    """
    rows = read_rows(data_dir, table)
    job = getattr(module, name)
    output_dir = str(tmp_path / "output")
    random.Random(3).shuffle(rows)
    for other_table in TABLE_SCHEMAS.keys() - {table}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            f"{data_dir}/{other_table}.parquet"
        )
    append_parquet_file(tmp_path, table, rows[::2])
    job(spark, str(tmp_path), output_dir)
    append_parquet_file(tmp_path, table, rows[1::2])

    def run_failing_stream(stream_df, process_batch, *args):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        runner.run_stream(stream_df, process_batch_and_fail, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(module, "run_stream", run_failing_stream)
        job(spark, str(tmp_path), output_dir)
    return job(spark, str(tmp_path), output_dir)


def test_restarted_map_stream_returns_points_from_latest_maps(
    spark, data_dir, tmp_path
):
    result_df = _run_interrupted_stream(
        spark, data_dir, tmp_path, maps, "stream_image_points", "map_images"
    )
    expected = brute_force.map_points(data_dir, newest_only=True)
    assert_rows_equal(
        result_df,
        [
            (area_id, row, column, image_id, *rest)
            for image_id, area_id, row, column, *rest in expected
        ],
    )
    images = read_rows(data_dir, "map_images")
    unreadable_ids = [
        image[:1] for image in images if not brute_force.decode_png(image.image_bytes)
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/unreadable").select("image_id"),
        unreadable_ids,
    )


def test_blank_latest_map_clears_area_and_supersedes_late_older_map(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", study_areas=[(1, None, 1.0, 2.0, 3.0, 4.0, 10, None)]
    )
    for image_id, published_day, density, n_points in (
        (1, 1, 5, 1),
        (2, 9, 0, 0),
        (3, 5, 5, 0),
    ):
        append_parquet_file(
            data_dir,
            "map_images",
            [
                (
                    image_id,
                    1,
                    "map.png",
                    day(published_day),
                    make_density_map([[density]]),
                )
            ],
        )
        assert (
            maps.stream_image_points(spark, data_dir, str(tmp_path / "output")).count()
            == n_points
        )


def test_late_update_between_two_updates_retracts_their_jump(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")

    def ingest_and_get_jumps(*moves):
        updates = [
            (update_id, 1, "a", False, day(event_day), day(9), entries(0.0, lat))
            for update_id, event_day, lat in moves
        ]
        append_parquet_file(data_dir, "stop_updates", updates)
        return stop_updates.stream_stop_jumps(
            spark, data_dir, str(tmp_path / "output")
        ).select("update_id")

    assert_rows_equal(ingest_and_get_jumps((1, 1, 0.0), (2, 3, 0.012)), [(2,)])
    assert_rows_equal(ingest_and_get_jumps((3, 2, 0.006)), [])
    # An in-order update is compared with the stored position, and a later batch preserves its jump.
    assert_rows_equal(ingest_and_get_jumps((4, 4, 0.03)), [(4,)])
    assert_rows_equal(ingest_and_get_jumps((5, 5, 0.031)), [(4,)])
    # A jump is retracted even if its update is redelivered in the same batch as the late update.
    assert_rows_equal(ingest_and_get_jumps((4, 4, 0.03), (6, 3.5, 0.029)), [(6,)])


def _make_position_update(
    update_id: int, stop_code: str, event_day: float, lat: float
) -> tuple:
    return (
        update_id,
        1,
        stop_code,
        False,
        day(event_day),
        day(event_day),
        entries(0.0, lat),
    )


@pytest.mark.parametrize(
    ("job", "table", "row", "n_written"),
    [
        (
            points.stream_population_surface,
            "populated_points",
            lambda n: (n, 1, 5, 1 + n / 200, 3.5),
            1,
        ),
        (texts.stream_word_count, "documents", lambda n: (n, f"the word{n}"), 2),
        (
            stop_updates.stream_stop_register,
            "stop_updates",
            lambda n: _make_position_update(n, f"stop {n}", 1, 0.0),
            1,
        ),
        (
            stop_updates.stream_stop_jumps,
            "stop_updates",
            lambda n: _make_position_update(n, f"stop {n % 9}", n, n / 10),
            3,
        ),
    ],
)
def test_incremental_batch_writes_only_changed_rows(
    spark, tmp_path, job, table, row, n_written
):
    area = (1, None, 1.0, 2.0, 3.0, 4.0, 10, None)
    output_dir = tmp_path / "output"
    data_dir = write_tables(
        tmp_path / "data", study_areas=[area], **{table: list(map(row, range(100)))}
    )
    n_rows_before = job(spark, data_dir, str(output_dir)).count()
    counts_before = get_file_row_counts(output_dir)
    append_parquet_file(data_dir, table, [row(100)])
    assert job(spark, data_dir, str(output_dir)).count() == n_rows_before + 1
    assert count_rows_added(output_dir, counts_before) == n_written


def test_new_map_does_not_rewrite_points_of_other_areas(spark, tmp_path):
    areas = [(area_id, None, 1.0, 2.0, 3.0, 4.0, 100, None) for area_id in range(9)]
    output_dir = tmp_path / "output"
    initial_images = [
        (area_id, area_id, "map.png", day(1), make_density_map([[5] * 10]))
        for area_id in range(9)
    ]
    data_dir = write_tables(
        tmp_path / "data", study_areas=areas, map_images=initial_images
    )
    assert maps.stream_image_points(spark, data_dir, str(output_dir)).count() == 90
    counts_before = get_file_row_counts(output_dir)
    append_parquet_file(
        data_dir, "map_images", [(99, 1, "map.png", day(2), make_density_map([[5, 5]]))]
    )
    assert maps.stream_image_points(spark, data_dir, str(output_dir)).count() == 82
    assert count_rows_added(output_dir, counts_before) == 3


def test_only_late_updates_read_history_and_older_partitions_are_pruned(
    spark, tmp_path
):
    output_dir = tmp_path / "output"
    history = [
        _make_position_update(1, "a", 1, 0.0),
        _make_position_update(2, "a", 2, 0.1),
        _make_position_update(3, "a", 150, 0.1),
    ]
    data_dir = write_tables(tmp_path / "data", stop_updates=history)
    stop_updates.stream_stop_jumps(spark, data_dir, str(output_dir))
    # Deliberately corrupt the oldest moves partition so that any read of it fails.
    for file in min(output_dir.glob("moves/period=*")).glob("*.parquet"):
        file.write_bytes(b"not Parquet")
    for update in (
        _make_position_update(4, "a", 151, 0.2),
        _make_position_update(5, "a", 140, 0.3),
    ):
        append_parquet_file(data_dir, "stop_updates", [update])
        jumps_df = stop_updates.stream_stop_jumps(spark, data_dir, str(output_dir))
    assert_rows_equal(
        jumps_df.select("previous_update_id", "update_id"),
        [(1, 2), (2, 5), (5, 3), (3, 4)],
    )


def test_jumps_match_reference_across_batches_of_late_tied_and_duplicate_updates(
    spark, tmp_path
):
    rng = random.Random(9)
    data_dir = write_tables(tmp_path / "data")
    updates = [
        _make_position_update(
            n, rng.choice("abc"), 20 * rng.randrange(9), rng.randrange(4) / 200
        )
        for n in range(60)
    ]
    for _ in range(6):
        append_parquet_file(data_dir, "stop_updates", rng.choices(updates, k=15))
        jumps_df = stop_updates.stream_stop_jumps(
            spark, data_dir, str(tmp_path / "output")
        )
        assert_matches_definition(jumps_df, "stream_stop_jumps", data_dir)
