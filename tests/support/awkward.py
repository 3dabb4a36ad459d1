"""Rows that are valid for the tables and hard for the code. All of it, the damage too, is made up for the tests."""

import json
import math
import random

from tests.support.builders import (
    COLOUR_BY_DENSITY,
    day,
    make_density_map,
    encode_png,
    entries,
    make_feed_line,
)

DATE_LINE, POLE, ORIGIN, NO_STOPS, NO_POINTS, TINY, ONE_CELL, CROWD, UNKNOWN = range(
    9001, 9010
)
_FIRST_ID = 1_000_000

_AREAS = [
    (DATE_LINE, "Date line", 179.94, 180.0, -16.55, -16.5, 1000, 10_000),
    (POLE, "Pole", -0.2, 0.2, 89.96, 90.0, 35, None),
    (ORIGIN, "Null & <Island>", -0.06, 0.060001, -0.06, 0.06, 123_456_789_012, 5),
    (NO_STOPS, None, 10.0, 10.05, 50.0, 50.05, 3, 0),
    (NO_POINTS, "No points", 10.0, 10.05, 50.0, 50.05, 0, 77),
    (TINY, "Smaller than a cell", 5.0, 5.0004, 5.0, 5.0004, 25, 1),
    (ONE_CELL, "One cell", 6.0, 6.0015, 6.0, 6.0015, 7, 1),
    (CROWD, "Copies", 30.0, 30.03, 60.0, 60.03, 500, 1),
]

_MALFORMED_LINES = [
    None,
    "",
    "null",
    "7",
    "{}",
    "<html>busy</html>",
    '{"values": null}',
    '{"values": []}',
    '{"values": "none"}',
    '{"values": {"key": "dlug_geo", "value": "0.01"}}',
    '{"values": [null]}',
    '{"values": [{"key": null, "value": "1"}, {"key": "note"}]}',
    make_feed_line(0.01, 0.01)[:-1],
    make_feed_line(0.01, 0.01) + " and more",
    make_feed_line(0.01, 0.01) * 2,
    f"[{make_feed_line(0.01, 0.01)}]",
    make_feed_line(0.01, 0.01).replace('"', "'"),
    make_feed_line(0.01, 0.01).replace("dlug_geo", "DLUG_GEO"),
    make_feed_line(None, 0.01, "half"),
    *[
        make_feed_line(text, 0.01, "bad")
        for text in ("", "NaN", "null", "0,01", "1e-2")
    ],
    *[
        make_feed_line(text, 0.01, "bad")
        for text in ("+1", ".5", "5.", "1\n", "\t1", "١")
    ],
    make_feed_line("180.000001", 0.0, "far"),
    make_feed_line(0.0, "52000000", "far"),
    json.dumps({"values": [{"key": "dlug_geo", "value": None}, *entries(0.01, 0.01)]}),
]

_EDGE_CASE_LINES = [
    make_feed_line(" 0.012  ", "-0", " padded "),
    make_feed_line("-180", "90", "corner"),
    make_feed_line(0.013, 0.013),
    "\n "
    + make_feed_line(0.014, 0.014, "żółć 🚌").replace("dlug_geo", "dlug\\u005fgeo")
    + "\t",
    json.dumps(
        {
            "values": [
                None,
                5,
                *entries(0.015, 0.015, "mixed"),
                *entries(1.0, 1.0, "ignored"),
            ],
            "page": 1,
        }
    ),
    *[
        json.dumps({"values": [{"key": "valid_from", "value": text}]})
        for text in (
            "2024-02-29",
            "2023-02-29",
            "2024-1-05",
            " 2024-01-05",
            "2024-01-05T10:00",
            "0000-01-01",
        )
    ],
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "study_areas": _AREAS,
        "populated_points": _assign_ids(_generate_points(rng)),
        "stop_feed": _assign_ids(
            (area_id, day(-1), line) for area_id, line in _generate_feed(rng)
        ),
        "stop_updates": _generate_updates(rng),
        "planned_stops": _assign_ids(_generate_sites(rng)),
        "map_pixels": list(_generate_readings(rng)),
        "map_images": _assign_ids(
            (area_id, "map.png", published_at, data)
            for area_id, published_at, data in _generate_images(rng)
        ),
        "pixel_labels": _assign_ids(
            [(POLE, 1, 2, None, 3), (POLE, 0, 0, 0, None), (POLE, 0, 0, 0, None)]
        ),
        "documents": _assign_ids(
            (text,) for text in (None, "", " \t\r\n\f", "a A a, a b\x0bc", '﻿"a"\rb\fa')
        ),
    }


def _assign_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, _FIRST_ID)]


def _random_position(rng: random.Random, area_id: int) -> tuple[float, float]:
    longitude, latitude = {
        DATE_LINE: (
            rng.choice((-1, 1)) * rng.uniform(179.96, 180),
            rng.uniform(-16.55, -16.5),
        ),
        POLE: (rng.uniform(-180, 180), rng.uniform(89.96, 90)),
        ORIGIN: (rng.uniform(-0.12, 0.07), rng.uniform(-0.07, 0.07)),
        CROWD: (rng.uniform(30, 30.03), rng.uniform(60, 60.03)),
    }.get(area_id, (rng.uniform(10, 10.05), rng.uniform(50, 50.05)))
    return round(longitude, 6), round(latitude, 6)


def _generate_points(rng):
    for area_id in (DATE_LINE, POLE, ORIGIN, ORIGIN, NO_STOPS, CROWD, UNKNOWN):
        yield from (
            (area_id, 6 * rng.randint(2, 12), *_random_position(rng, area_id))
            for _ in range(60)
        )
    for population in (None, 0, -9999, 1, 54, 55, 10**12):
        yield ORIGIN, population, 0.01, 0.01
    for position in (
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.inf),
        (-999.0, -999.0),
        (0.0, 90.000001),
    ):
        yield ORIGIN, 5, *position
    # Points on the bounding box edges, just outside them, and equidistant from two stops.
    for position in (
        (0.0, 0.0),
        (-0.0, 0.0),
        (-0.06, 0.06),
        (-0.0605, 0.0605),
        (0.060001, -0.06),
        (0.0, 0.03125),
    ):
        yield ORIGIN, 5, *position
    yield from [(POLE, 6, 0.0, 90.0), (POLE, 6, 0.0, -90.0)]
    yield from [(DATE_LINE, 6, 180.0, -16.52), (DATE_LINE, 6, -180.0, -16.52)]
    yield from [
        (TINY, 4, 5.0002, 5.0002),
        (ONE_CELL, 2, 6.0005, 6.001),
        (ONE_CELL, 2, 6.0005, 6.001),
    ]
    yield from [(CROWD, 6, 30.01, 60.01)] * 150


def _generate_feed(rng):
    for area_id in (DATE_LINE, POLE, ORIGIN, NO_POINTS, UNKNOWN):
        yield from (
            (
                area_id,
                make_feed_line(
                    *_random_position(rng, area_id), f"s{rng.randint(1, 9)}"
                ),
            )
            for _ in range(14)
        )
    yield from ((ORIGIN, line) for line in _MALFORMED_LINES + _EDGE_CASE_LINES)
    yield from [
        (ORIGIN, make_feed_line(0.001, 0.03125, "east")),
        (ORIGIN, make_feed_line(-0.001, 0.03125, "west")),
    ]
    yield from [
        (DATE_LINE, make_feed_line(sign * 179.9997, -16.53, f"side {sign}"))
        for sign in (1, -1)
    ]
    yield from [
        (TINY, make_feed_line(5.0002, 5.0002, "only")),
        (ONE_CELL, make_feed_line(6.001, 6.001, "only")),
    ]
    yield from [(CROWD, make_feed_line(30.0101, 60.01, "copy"))] * 60
    # A chain of stops spaced 89 m apart, with a single 101 m gap.
    yield from (
        (CROWD, make_feed_line(30.02, 60 + n * 0.0008 + (n > 24) * 0.00011, "chain"))
        for n in range(30)
    )


def _generate_updates(rng):
    rows = []
    for _ in range(150):
        area_id = rng.choice((DATE_LINE, ORIGIN, ORIGIN, UNKNOWN))
        position = rng.choice(
            [_random_position(rng, area_id)] * 3
            + [(0.01, 0.0), ("0.0100", "-0"), ("n/a", 0.0)]
        )
        changed_at = day(
            rng.choice((-400, 0, 31, 31, 59, 58.99999, 200, rng.uniform(0, 180)))
        )
        received_at = day(
            (changed_at - day(0)).total_seconds() / 86400
            + rng.choice((0, 1 / 24, 0.042, 45))
        )
        stop_code = rng.choice(("s1", "s1", "s1", "s2", "S2", "new", None))
        stop_entries = rng.choice([entries(*position)] * 9 + [None])
        rows.append(
            (
                area_id,
                stop_code,
                rng.random() < 0.25,
                rng.choice([changed_at] * 15 + [None]),
                received_at,
                stop_entries,
            )
        )
    rows_with_ids = _assign_ids(rows)
    return rows_with_ids + rng.choices(rows_with_ids, k=30)


def _generate_sites(rng):
    for area_id in (DATE_LINE, POLE, ORIGIN, NO_STOPS, NO_POINTS, UNKNOWN):
        positions = [_random_position(rng, area_id) for _ in range(9)]
        yield from ((area_id, *position) for position in positions + positions[:3])
    yield from [(ORIGIN, None, 0.0), (ORIGIN, math.nan, 0.0), (ORIGIN, 0.0, 52e6)]


def _generate_readings(rng):
    colours = [
        *COLOUR_BY_DENSITY.values(),
        *[COLOUR_BY_DENSITY[0]] * 7,
        (255, 255, 245),
        (0, 0, 0),
        (250, None, 3),
    ]
    for area_id in (DATE_LINE, ORIGIN, NO_STOPS, NO_POINTS, UNKNOWN):
        for _ in range(500):
            row = rng.randint(0, 19)
            column = rng.randint(0, 19)
            yield area_id, row, column, *(
                COLOUR_BY_DENSITY[0]
                if row in (0, 11) or column == 5
                else rng.choice(colours)
            )
    yield from [
        (POLE, 3, 3, *COLOUR_BY_DENSITY[10]),
        (TINY, 0, 0, *COLOUR_BY_DENSITY[10]),
        (ONE_CELL, 0, 0, *COLOUR_BY_DENSITY[0]),
    ]
    yield from [
        (CROWD, 2**31 - 1, 2**31 - 1, *COLOUR_BY_DENSITY[1]),
        *[(CROWD, 7, 7, *COLOUR_BY_DENSITY[2])] * 100,
    ]


def _generate_images(rng):
    def make_noisy_png(mode: str, width: int = 9) -> bytes:
        def make_pixel(row: int, column: int) -> tuple:
            colour = COLOUR_BY_DENSITY[
                0 if row in (0, 4) or column == 3 else rng.randint(0, 10)
            ]
            return tuple(max(0, channel - rng.randint(0, 4)) for channel in colour)

        return encode_png(
            [[make_pixel(row, column) for column in range(width)] for row in range(8)],
            mode,
        )

    valid_png = make_noisy_png("rgb")
    yield from [
        (ORIGIN, day(3), valid_png),
        (ORIGIN, day(1), make_noisy_png("rgba")),
        (ORIGIN, day(3), make_noisy_png("indexed")),
    ]
    yield from [
        (ORIGIN, day(0), make_noisy_png("rgb", 12)),
        (ORIGIN, day(2), valid_png[:-12]),
        (ORIGIN, day(9), valid_png[:70]),
    ]
    yield from (
        (DATE_LINE, day(9), data)
        for data in (None, b"", b"RIFF\0\0\0\0WEBP", b"<html>", valid_png[:8])
    )
    yield from (
        (area_id, day(1), valid_png)
        for area_id in (DATE_LINE, DATE_LINE, UNKNOWN, NO_STOPS)
    )
    yield from [(CROWD, day(1), valid_png), (CROWD, day(2), make_density_map([[0, 0]]))]
    yield from [
        (POLE, day(1), make_density_map([[10]])),
        (TINY, day(1), make_density_map([[10]])),
    ]
