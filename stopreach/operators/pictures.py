"""Render map surfaces as PNG images, one pixel per cell.

Spark colours the occupied cells and groups them into chunks of bounded size. Tasks render and compress
the chunks in small batches, so a full image is only ever assembled from compressed data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.colour import ramp_colour
from stopreach.kernels import png
from stopreach.operators.joins import join_lookup
from stopreach.operators.surfaces import (
    LAYER_KEYS,
    LAYERS,
    layer_ranges,
    unpivot_layers,
)
from stopreach.sources.arrow_batches import limit_batch_bytes
from stopreach.sources.scratch import stage

# Maximum pixels per strip. Strips contain whole rows, so a single wider row can exceed this limit.
STRIP_PIXELS = 1 << 16

_PICTURE_COLUMNS = (*LAYER_KEYS, "width", "height", "low", "high")
_STRIP_TYPE = pa.struct(
    {"deflated": pa.binary(), "checksum": pa.int64(), "length": pa.int64()}
)


def render_layers(cells: DataFrame) -> DataFrame:
    """Render and stage one ``png`` per area and layer, with its dimensions and value range. Reads ``cells`` twice."""
    ranges = stage(
        layer_ranges(cells).withColumn(
            "strip_rows", F.expr(f"int(greatest(1, {STRIP_PIXELS} div width))")
        )
    )
    strip_pixels = (
        _with_colour(cells, ranges)
        .groupBy(*LAYER_KEYS, F.expr("int(map_row div strip_rows) AS strip_no"))
        .agg(_collect_pixels(F.expr("map_row % strip_rows"), F.col("map_col")))
    )
    strips = (
        ranges.withColumn(
            "strip_no", grid.explode_indices(F.expr("int(ceil(height / strip_rows))"))
        )
        .join(strip_pixels.hint("merge"), [*LAYER_KEYS, "strip_no"], "left")
        .withColumn(
            "strip",
            _render_strip(
                F.col("width"),
                F.expr("least(strip_rows, height - strip_no * strip_rows)"),
            ),
        )
    )
    images = strips.groupBy(*_PICTURE_COLUMNS).agg(
        F.expr("sort_array(collect_list(struct(strip_no, strip))) AS strips")
    )
    with limit_batch_bytes(cells.sparkSession):
        return stage(
            images.select(*_PICTURE_COLUMNS, _png_from_strips(F.col("strips.strip")))
        )


def render_tiles(
    cells: DataFrame, size: int, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Like ``render_layers``, but render tiles of ``size`` by ``size`` cells and skip empty tiles."""
    tile_indices = {
        "tile_row": F.expr(f"int(map_row div {size})"),
        "tile_col": F.expr(f"int(map_col div {size})"),
    }
    tiles = (
        _with_colour(cells, layer_ranges(cells))
        .where(F.col("layer").isin(*layers))
        .withColumns(tile_indices)
        .withColumn("height", F.expr(f"least({size}, height - tile_row * {size})"))
        .withColumn("width", F.expr(f"least({size}, width - tile_col * {size})"))
        .groupBy(*_PICTURE_COLUMNS, *tile_indices)
        .agg(_collect_pixels(F.col("map_row") % size, F.col("map_col") % size))
    )
    tile_png = F.arrow_udf(_render_pngs, "binary")(
        "width", "height", _background_colour(), "dots"
    ).alias("png")
    with limit_batch_bytes(cells.sparkSession):
        return stage(
            tiles.select(
                *LAYER_KEYS, *tile_indices, "width", "height", "low", "high", tile_png
            )
        )


def _with_colour(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    values = join_lookup(
        unpivot_layers(cells).drop("height", "width"), ranges, LAYER_KEYS
    )
    return values.withColumn(
        "colour", ramp_colour(F.col("value"), F.col("low"), F.col("high"))
    )


def _collect_pixels(row: Column, column: Column) -> Column:
    return F.collect_list(
        F.struct(row.alias("row"), column.alias("column"), "colour")
    ).alias("dots")


def _background_colour() -> Column:
    return ramp_colour(F.lit(0.0), F.col("low"), F.col("high"))


def _render_strip(width: Column, height: Column) -> Column:
    """Render the pixels in ``dots`` as a compressed strip, using the colour for value 0 as the background."""
    return F.arrow_udf(_paint, "deflated binary, checksum bigint, length bigint")(
        width, height, _background_colour(), "dots"
    )


def _png_from_strips(strips: Column) -> Column:
    return F.arrow_udf(_assemble_pngs, "binary")("width", "height", strips).alias("png")


def _render_pngs(
    widths: pa.Array, heights: pa.Array, backgrounds: pa.Array, dots: pa.Array
) -> pa.Array:
    """Render and assemble single-strip PNGs. Doing both in one UDF uses one Python worker per task instead of two."""
    strips = _paint(widths, heights, backgrounds, dots)
    return _assemble_pngs(widths, heights, pa.FixedSizeListArray.from_arrays(strips, 1))


def _paint(
    widths: pa.Array, heights: pa.Array, backgrounds: pa.Array, dots: pa.Array
) -> pa.Array:
    strips = []
    for width, height, background, pixels in zip(widths, heights, backgrounds, dots):
        colours = np.full((height.as_py(), width.as_py()), background.as_py(), np.int32)
        if pixels.is_valid:
            rows, columns, values = (
                field.to_numpy() for field in pixels.values.flatten()
            )
            colours[rows, columns] = values
        strips.append(png.compress_strip(colours))
    return pa.array(strips, _STRIP_TYPE)


def _assemble_pngs(widths: pa.Array, heights: pa.Array, strips: pa.Array) -> pa.Array:
    images = [
        png.join_strips(
            width.as_py(),
            height.as_py(),
            [tuple(strip.values()) for strip in image_strips.as_py()],
        )
        for width, height, image_strips in zip(widths, heights, strips)
    ]
    return pa.array(images, pa.binary())
