"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import math
import zlib
from collections import defaultdict, namedtuple
from fractions import Fraction
from functools import cache

from stopreach.definitions import definition
from tests.support.builders import (
    COLOUR_BY_DENSITY,
    make_png_chunk,
    predict_png_byte,
    read_rows,
)
from tests.support.compare import run_sql

NEIGHBOUR_OFFSETS_4 = [(0, 1), (1, 0), (0, -1), (-1, 0)]
NEIGHBOUR_OFFSETS_8 = NEIGHBOUR_OFFSETS_4 + [(1, 1), (1, -1), (-1, 1), (-1, -1)]


@cache
def defined_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL definition and return its rows as named tuples."""
    table = run_sql(definition(name), data_dir)
    row_type = namedtuple(name, table.column_names)
    return [row_type(**record) for record in table.to_pylist()]


def group_by_key(rows, key=lambda row: row.area_id) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def metres(a, b) -> float:
    """Return the haversine distance in metres between two objects with longitude and latitude attributes."""
    lat_a = math.radians(a.latitude)
    lat_b = math.radians(b.latitude)
    delta_lon = math.radians(b.longitude - a.longitude)
    haversine = math.sin(math.radians(b.latitude - a.latitude) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def find_connected_components(cells, offsets) -> list[list[tuple]]:
    """Find connected components of ``(area_id, x, y)`` cells by flood fill. Each component is sorted."""
    unvisited, components = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for area_id, x, y in component:
            neighbours = unvisited & {(area_id, x + dx, y + dy) for dx, dy in offsets}
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(sorted(component))
    return components


def squared_distance(a, b) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b))


@cache
def density_of(colour: tuple) -> int:
    return min(
        COLOUR_BY_DENSITY,
        key=lambda density: (
            squared_distance(colour, COLOUR_BY_DENSITY[density]),
            -density,
        ),
    )


@cache
def decode_png(data: bytes | None) -> list[list[tuple]] | None:
    """Decode a PNG byte by byte into rows of RGB tuples. Return None if the signature or IEND chunk is missing."""
    if (
        not data
        or not data.startswith(b"\x89PNG")
        or not data.endswith(make_png_chunk(b"IEND", b""))
    ):
        return None
    chunks, remaining = defaultdict(bytes), data[8:]
    while remaining:
        length = int.from_bytes(remaining[:4], "big")
        assert remaining.startswith(
            make_png_chunk(remaining[4:8], remaining[8 : 8 + length])
        )
        chunks[remaining[4:8]] += remaining[8 : 8 + length]
        remaining = remaining[12 + length :]
    pixel_bytes = {2: 3, 3: 1, 6: 4}[chunks[b"IHDR"][9]]
    row_bytes = int.from_bytes(chunks[b"IHDR"][:4], "big") * pixel_bytes
    raw = zlib.decompress(chunks[b"IDAT"])
    prev_row = [0] * (row_bytes + pixel_bytes)
    pixels = []
    for start in range(0, len(raw), row_bytes + 1):
        row = [0] * pixel_bytes
        for i in range(row_bytes):
            row.append(
                (
                    raw[start + 1 + i]
                    + predict_png_byte(
                        raw[start], row[i], prev_row[i + pixel_bytes], prev_row[i]
                    )
                )
                % 256
            )
        samples = [
            row[i : i + pixel_bytes] for i in range(pixel_bytes, len(row), pixel_bytes)
        ]
        pixels.append(
            [
                tuple(
                    chunks[b"PLTE"][3 * p[0] : 3 * p[0] + 3]
                    if pixel_bytes == 1
                    else p[:3]
                )
                for p in samples
            ]
        )
        prev_row = row
    return pixels


def load_readable_maps(data_dir: str) -> list[tuple]:
    """Return each decodable map image with its density grid, oldest first."""
    images = sorted(
        read_rows(data_dir, "map_images"),
        key=lambda image: (image.published_at, image.image_id),
    )
    decoded = [(image, decode_png(image.image_bytes)) for image in images]
    return [
        (image, [[density_of(colour) for colour in row] for row in pixels])
        for image, pixels in decoded
        if pixels
    ]


def trim_margins(densities: list[list[int]]) -> list[tuple]:
    columns = [column for column in zip(*filter(any, densities)) if any(column)]
    return list(zip(*columns))


def map_points(data_dir: str, newest_only: bool = False) -> list[tuple]:
    """Return ``(image_id, area_id, grid_row, grid_col, population, longitude, latitude)`` in row-major order."""
    areas = {area.area_id: area for area in read_rows(data_dir, "study_areas")}
    maps = {
        image.area_id if newest_only else image.image_id: (image, rows)
        for image, rows in load_readable_maps(data_dir)
    }
    points = []
    for image, densities in maps.values():
        area, trimmed = areas.get(image.area_id), trim_margins(densities)
        if area is None or not trimmed:
            continue
        west, east, south, north = (
            Fraction(str(bound))
            for bound in (area.west, area.east, area.south, area.north)
        )
        lon_step, lat_step = round((east - west) / len(trimmed[0]), 6), round(
            (north - south) / len(trimmed), 6
        )
        people_per_unit = round(Fraction(area.total_population, sum(map(sum, trimmed))))
        points += [
            (
                image.image_id,
                image.area_id,
                y,
                x,
                density * people_per_unit,
                float(west + x * lon_step),
                float(north - y * lat_step),
            )
            for y, row in enumerate(trimmed)
            for x, density in enumerate(row)
            if density * people_per_unit
        ]
    return points
