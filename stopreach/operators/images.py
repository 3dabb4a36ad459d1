"""Decode map files into tiles of pixels.

Only decoding and colour classification run in Python. They emit one row per tile, so Spark shuffles and joins
a few compact rows per map, distributes a large map across tasks, and explodes the tiles into pixels last.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions.colour import Legend, unpack_colour
from stopreach.kernels import png
from stopreach.operators.joins import join_lookup
from stopreach.operators.raster import TILE_KEYS, TILE_PIXELS, Rasters
from stopreach.session import task_count
from stopreach.sources.scratch import stage

IMAGE_KEYS = ("image_id", "area_id")
READABLE = "readable"
# Images with more pixels than this are decoded a second time instead of being buffered in memory.
MAX_HELD_PIXELS = 1 << 24

_FILE_COLUMNS = ["image_id", "area_id", "file_name", "published_at"]
_TILE_SCHEMA = (
    "image_id bigint, area_id bigint, file_name string, published_at timestamp, n_bytes bigint, status string,"
    " width int, height int, tile_row int, tile_col int, tile_width int, pixels array<int>"
)
_DECODED_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "status": pa.string(),
        **dict.fromkeys(("width", "height", *TILE_KEYS, "tile_width"), pa.int32()),
        "pixels": pa.list_(pa.int32()),
    }
)
# Maximum number of decoded tiles per Arrow batch returned to Spark.
_BATCH_TILES = 256


def decode_images(images: DataFrame, legend: Legend | None = None) -> DataFrame:
    """Decode all files into staged tiles, each with its ``pixels`` in row-major order.

    A pixel value is its 0xRRGGBB colour or, given a legend, the density of the nearest legend colour. ``status`` is
    ``READABLE``, ``empty``, ``unsupported`` (not a PNG) or ``corrupt``. An unreadable file produces a single
    row with null dimensions and pixels, and never fails the job.
    """
    tiles = _decode_to_tiles(images, partial(_iter_tiles, legend=legend))
    return stage(
        tiles.repartition(task_count(images.sparkSession), "image_id", *TILE_KEYS)
    )


def decode_selected_images(
    images: DataFrame, selected: DataFrame, legend: Legend
) -> DataFrame:
    """Run ``decode_images`` on only the files whose ``image_id`` is in ``selected``."""
    return decode_images(join_lookup(images, selected, ["image_id"], "semi"), legend)


def validate_files(images: DataFrame) -> DataFrame:
    """Like ``decode_images``, but return one metadata-only row per file, so no pixel data leaves its task."""
    return stage(_decode_to_tiles(images, lambda data: [_decode_file(data)[0]]))


def image_files(tiles: DataFrame) -> DataFrame:
    """Return one row per file, with its status and size."""
    return tiles.where("tile_row = 0 AND tile_col = 0").drop(
        *TILE_KEYS, "tile_width", "pixels"
    )


def readable_files(tiles: DataFrame) -> DataFrame:
    """Return the files that were decoded successfully."""
    return image_files(tiles).where(F.col("status") == READABLE)


def unreadable_files(tiles: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the reason in ``status``."""
    return image_files(tiles).where(F.col("status") != READABLE).drop("width", "height")


def latest_editions(files: DataFrame) -> DataFrame:
    """Return the latest file for each area by ``published_at``, breaking ties by highest ``image_id``."""
    latest = files.groupBy("area_id").agg(
        F.max(F.struct("published_at", "image_id")).alias("newest")
    )
    return latest.select("area_id", "newest.*")


def pixels(tiles: DataFrame) -> DataFrame:
    """Explode tiles decoded without a legend into one row per pixel, with its position and RGB channels."""
    return _explode_pixels(tiles, "colour").withColumns(unpack_colour("colour"))


def as_rasters(tiles: DataFrame) -> Rasters:
    """Wrap tiles decoded with a legend as density ``Rasters``."""
    return Rasters(
        IMAGE_KEYS,
        tiles.select(*IMAGE_KEYS, *TILE_KEYS, "tile_width", "pixels"),
        partial(_explode_pixels, name="density"),
    )


def _explode_pixels(tiles: DataFrame, name: str) -> DataFrame:
    """Return one row per pixel, with its tile's columns, its position, and its value in the column ``name``."""
    return tiles.select(
        *tiles.drop("pixels").columns, F.posexplode("pixels").alias("place", name)
    ).selectExpr(
        "*",
        f"tile_row * {TILE_PIXELS} + int(place div tile_width) AS pixel_row",
        f"tile_col * {TILE_PIXELS} + place % tile_width AS pixel_col",
    )


def _decode_to_tiles(
    images: DataFrame, decode_fn: Callable[[bytes], Iterable[dict]]
) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = enumerate(
                content.as_py() or b"" for content in batch["image_bytes"]
            )
            tiles = (
                (row_index, tile)
                for row_index, content in contents
                for tile in decode_fn(content)
            )
            while tile_batch := list(islice(tiles, _BATCH_TILES)):
                files = batch.select(_FILE_COLUMNS).take(
                    [row_index for row_index, _ in tile_batch]
                )
                decoded = pa.RecordBatch.from_pylist(
                    [tile for _, tile in tile_batch], _DECODED_SCHEMA
                )
                yield pa.record_batch(
                    [*files.columns, *decoded.columns],
                    [*_FILE_COLUMNS, *_DECODED_SCHEMA.names],
                )

    return images.select(*_FILE_COLUMNS, "image_bytes").mapInArrow(
        decode_batches, _TILE_SCHEMA
    )


def _iter_tiles(data: bytes, legend: Legend | None) -> Iterator[dict]:
    metadata, strips = _decode_file(data)
    if metadata["status"] != READABLE:
        yield metadata
    for tile_row, strip in enumerate(strips):
        for tile_col, left in enumerate(range(0, metadata["width"], TILE_PIXELS)):
            tile = strip[:, left : left + TILE_PIXELS]
            tile_info = {
                "tile_row": tile_row,
                "tile_col": tile_col,
                "tile_width": tile.shape[1],
            }
            yield {
                **metadata,
                **tile_info,
                "pixels": (
                    _colours_to_densities(tile.ravel(), legend)
                    if legend
                    else tile.ravel()
                ),
            }


def _colours_to_densities(colours: np.ndarray, legend: Legend) -> np.ndarray:
    """Map colours to densities as ``nearest_density`` does, evaluating each distinct colour only once."""
    classes = np.array(sorted(legend, reverse=True))
    unique_colours, inverse = np.unique(colours, return_inverse=True)
    channels = unique_colours[:, None] >> np.array([16, 8, 0]) & 255
    nearest_class = (
        np.square(classes[:, 1:]).sum(axis=1) - 2 * channels @ classes[:, 1:].T
    ).argmin(axis=1)
    return classes[nearest_class, 0].astype(np.int32)[inverse]


def _decode_file(data: bytes) -> tuple[dict, Iterable[np.ndarray]]:
    """Return a file's metadata row and pixel strips. The whole file is decoded before any strip is returned."""
    metadata = {"n_bytes": len(data), "tile_row": 0, "tile_col": 0}
    if not data.startswith(png.SIGNATURE):
        return {**metadata, "status": "unsupported" if data else "empty"}, []
    buffered_strips, width, height = [], 0, 0
    try:
        for strip in png.decode(data, TILE_PIXELS):
            width, height = strip.shape[1], height + len(strip)
            if width * height <= MAX_HELD_PIXELS:
                buffered_strips.append(strip)
    except png.CorruptImageError:
        return {**metadata, "status": "corrupt"}, []
    strips = (
        buffered_strips
        if width * height <= MAX_HELD_PIXELS
        else png.decode(data, TILE_PIXELS)
    )
    return {**metadata, "status": READABLE, "width": width, "height": height}, strips
