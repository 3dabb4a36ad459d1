"""Test the jobs that read map images against a per-pixel reference implementation."""

import json
from collections import Counter
from fractions import Fraction
from itertools import chain, pairwise

from stopreach.jobs import intake
from stopreach.jobs.points import population_points, population_points_nested
from stopreach.plans import editions
from tests.support import brute_force
from tests.support.builders import day, make_density_map, read_rows, write_tables
from tests.support.compare import assert_rows_equal


def _classify_file_error(data: bytes | None) -> str | None:
    if brute_force.decode_png(data):
        return None
    return (
        "empty"
        if not data
        else "corrupt" if data.startswith(b"\x89PNG\r\n\x1a\n") else "unsupported"
    )


def test_population_points_match_reference(spark, data_dir, at_any_size):
    assert_rows_equal(
        population_points(spark, data_dir), brute_force.map_points(data_dir)
    )


def test_decodes_pixels_and_reports_unreadable_files(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "map_images")
    expected = [
        (file.image_id, y, x, *colour)
        for file in files
        for y, row in enumerate(brute_force.decode_png(file.image_bytes) or [])
        for x, colour in enumerate(row)
    ]
    assert_rows_equal(intake.image_pixels(spark, data_dir, str(tmp_path)), expected)
    expected_errors = [
        (file.image_id, error)
        for file in files
        if (error := _classify_file_error(file.image_bytes))
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable").select("image_id", "status"),
        expected_errors,
    )


def test_validation_and_quarantine(spark, data_dir, tmp_path):
    invalid_files = [
        (file, error)
        for file in read_rows(data_dir, "map_images")
        if (error := _classify_file_error(file.image_bytes))
    ]
    expected = [
        (file.image_id, file.area_id, error, len(file.image_bytes or b""), None, None)
        for file, error in invalid_files
    ]
    for file, rows in brute_force.load_readable_maps(data_dir):
        status = "ok" if any(map(any, rows)) else "blank"
        expected.append(
            (
                file.image_id,
                file.area_id,
                status,
                len(file.image_bytes),
                len(rows[0]),
                len(rows),
            )
        )
    assert_rows_equal(intake.image_validation(spark, data_dir, str(tmp_path)), expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_images").select(
        "image_id", "status", "image_bytes"
    )
    assert_rows_equal(
        quarantined_df,
        [(file.image_id, error, file.image_bytes) for file, error in invalid_files],
    )


def test_apportionment_drift(spark, data_dir):
    population_by_area = {
        area.area_id: area.total_population
        for area in read_rows(data_dir, "study_areas")
    }
    expected = []
    for file, densities in brute_force.load_readable_maps(data_dir):
        if (total := population_by_area.get(file.area_id)) is not None:
            trimmed = brute_force.trim_margins(densities)
            density_units = sum(map(sum, densities))
            population_per_unit = (
                round(Fraction(total, density_units)) if density_units else None
            )
            shape = (len(trimmed), len(trimmed[0])) if trimmed else (0, 0)
            allocated = density_units * (population_per_unit or 0)
            expected.append(
                (
                    file.image_id,
                    file.area_id,
                    *shape,
                    density_units,
                    population_per_unit,
                    allocated,
                    allocated - total,
                )
            )
    assert_rows_equal(editions.apportion_drift(spark, data_dir), expected)


def test_changes_between_editions(spark, data_dir, at_any_size):
    expected = []
    for maps in brute_force.group_by_key(
        brute_force.load_readable_maps(data_dir), lambda pair: pair[0].area_id
    ).values():
        for (old_file, old_grid), (file, new_grid) in pairwise(maps):
            if (len(old_grid), len(old_grid[0])) == (len(new_grid), len(new_grid[0])):
                transitions = Counter(zip(chain(*old_grid), chain(*new_grid)))
                expected += [
                    (file.area_id, file.image_id, old_file.image_id, *transition, n)
                    for transition, n in transitions.items()
                ]
    assert_rows_equal(editions.edition_changes(spark, data_dir), expected)


def _read_documents(output) -> dict:
    files = list(output.glob("documents/image_id=*/part-*"))
    documents = {
        int(file.parent.name.split("=")[1]): json.loads(file.read_text())
        for file in files
    }
    assert len(documents) == len(files)
    return documents


def test_nested_documents_preserve_point_order_and_are_overwritten_on_rerun(
    spark, data_dir, tmp_path
):
    expected = {}
    for image_id, *_, population, lon, lat in brute_force.map_points(data_dir):
        expected.setdefault(image_id, []).append(
            {"coordinates": {"lon": lon, "lat": lat}, "population": float(population)}
        )
    nested_df = population_points_nested(spark, data_dir, str(tmp_path))
    assert _read_documents(tmp_path) == expected
    assert_rows_equal(
        nested_df,
        [
            (image_id, n, *item.values())
            for image_id in expected
            for n, item in enumerate(expected[image_id])
        ],
    )

    single_map_dir = write_tables(
        tmp_path / "later",
        study_areas=[(1, None, 1.0, 2.0, 3.0, 4.0, 10, None)],
        map_images=[(77, 1, "map.png", day(0), make_density_map([[5]]))],
    )
    population_points_nested(spark, single_map_dir, str(tmp_path))
    assert _read_documents(tmp_path) == {
        77: [{"coordinates": {"lon": 1.0, "lat": 4.0}, "population": 10.0}]
    }
