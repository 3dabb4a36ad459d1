"""Build input tables, feed lines and PNG files."""

import json
import struct
import uuid
import zlib
from collections import namedtuple
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stopreach.functions.colour import STANDARD_LEGEND

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RGB_COLUMNS = {"red": _INT, "green": _INT, "blue": _INT}
_POSITION_COLUMNS = {"longitude": _DOUBLE, "latitude": _DOUBLE}
_BBOX_COLUMNS = dict.fromkeys(("west", "east", "south", "north"), _DOUBLE)
TABLE_SCHEMAS = {
    "study_areas": {
        "area_id": _LONG,
        "area_name": _TEXT,
        **_BBOX_COLUMNS,
        "total_population": _LONG,
        "land_area_m2": _LONG,
    },
    "map_palette": {"idx": _LONG, "density": _INT, **_RGB_COLUMNS},
    "map_images": {
        "image_id": _LONG,
        "area_id": _LONG,
        "file_name": _TEXT,
        "published_at": _TIME,
        "image_bytes": pa.binary(),
    },
    "map_pixels": {
        "area_id": _LONG,
        "pixel_row": _INT,
        "pixel_col": _INT,
        **_RGB_COLUMNS,
    },
    "pixel_labels": {
        "label_id": _LONG,
        "area_id": _LONG,
        **_RGB_COLUMNS,
        "true_density": _INT,
    },
    "populated_points": {
        "point_id": _LONG,
        "area_id": _LONG,
        "population": _LONG,
        **_POSITION_COLUMNS,
    },
    "stop_feed": {
        "record_id": _LONG,
        "area_id": _LONG,
        "fetched_at": _TIME,
        "payload": _TEXT,
    },
    "stop_updates": {
        "update_id": _LONG,
        "area_id": _LONG,
        "stop_code": _TEXT,
        "removed": pa.bool_(),
        "changed_at": _TIME,
        "received_at": _TIME,
        "entries": pa.list_(pa.struct({"key": _TEXT, "value": _TEXT})),
    },
    "planned_stops": {"site_id": _LONG, "area_id": _LONG, **_POSITION_COLUMNS},
    "documents": {"doc_id": _LONG, "text": _TEXT},
}

COLOUR_BY_DENSITY = {colour.density: colour[1:] for colour in STANDARD_LEGEND}


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset_days)


def append_parquet_file(data_dir, name: str, rows: list[tuple]) -> None:
    """Append the rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir, **tables: list[tuple]) -> str:
    """Write all input tables and return the directory. The palette defaults to the standard legend, others to empty."""
    tables.setdefault(
        "map_palette",
        [(index, *colour) for index, colour in enumerate(STANDARD_LEGEND)],
    )
    for name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, name: str) -> list[tuple]:
    """Read a table's rows as named tuples."""
    row_type = namedtuple(name, TABLE_SCHEMAS[name])
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(row_type._fields))
    return [row_type(**record) for record in table.to_pylist()]


def get_latest_release_dir(output_dir: Path) -> Path:
    """Return the directory of the most recently published release."""
    return output_dir / (output_dir / "LATEST").read_text()


def entries(longitude, latitude, stop_code=None) -> list[dict]:
    fields = {"stop_code": stop_code, "szer_geo": latitude, "dlug_geo": longitude}
    return [
        {"key": key, "value": value if isinstance(value, str) else f"{value:.6f}"}
        for key, value in fields.items()
        if value is not None
    ]


def make_feed_line(longitude, latitude, stop_code=None) -> str:
    return json.dumps({"values": entries(longitude, latitude, stop_code)})


def make_png_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        len(body).to_bytes(4, "big")
        + chunk_type
        + body
        + zlib.crc32(chunk_type + body).to_bytes(4, "big")
    )


def make_png_file(
    width: int,
    height: int,
    colour_type: int,
    stream: bytes,
    table: bytes = b"",
    interlace: int = 0,
) -> bytes:
    """Build a PNG from a compressed stream, splitting it across two IDAT chunks."""
    chunks = [
        (b"IHDR", struct.pack(">2I5B", width, height, 8, colour_type, 0, 0, interlace)),
        (b"tEXt", b"Title\0map"),
    ]
    chunks += [(b"PLTE", table)] if table else []
    chunks += [(b"IDAT", stream[:5]), (b"IDAT", stream[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(make_png_chunk(*chunk) for chunk in chunks)


def predict_png_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    """Return the predicted byte value for one of the five PNG filter types."""
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda candidate: abs(left + up - upper_left - candidate),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def encode_png(
    pixels: list[list[tuple]], mode: str = "rgb", first_filter: int = 0
) -> bytes:
    """Encode rows of RGB tuples as an ``rgb``, ``rgba`` or ``indexed`` PNG, cycling through the filter types."""
    palette = sorted({colour for row in pixels for colour in row})
    colour_type, pixel_bytes, encode_pixel = {
        "rgb": (2, 3, lambda colour: colour),
        "rgba": (6, 4, lambda colour: (*colour, colour[0] % 3 * 100)),
        "indexed": (3, 1, lambda colour: (palette.index(colour),)),
    }[mode]
    raw = bytearray()
    prev_row = [0] * (pixel_bytes * (len(pixels[0]) + 1))
    for filter_index, colours in enumerate(pixels, first_filter):
        row = [0] * pixel_bytes + [
            value for colour in colours for value in encode_pixel(colour)
        ]
        raw.append(filter_index % 5)
        for i in range(pixel_bytes, len(row)):
            raw.append(
                (
                    row[i]
                    - predict_png_byte(
                        filter_index % 5,
                        row[i - pixel_bytes],
                        prev_row[i],
                        prev_row[i - pixel_bytes],
                    )
                )
                % 256
            )
        prev_row = row
    palette_data = (
        bytes(value for colour in palette for value in colour)
        if mode == "indexed"
        else b""
    )
    return make_png_file(
        len(pixels[0]), len(pixels), colour_type, zlib.compress(raw), palette_data
    )


def make_density_map(densities: list[list[int]], mode: str = "rgb") -> bytes:
    """Encode a density grid as a PNG using the exact legend colours."""
    return encode_png(
        [[COLOUR_BY_DENSITY[density] for density in row] for row in densities], mode
    )
