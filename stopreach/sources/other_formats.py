"""Convert density maps in other formats, such as JPEG, to plain PNG using Spark's image data source."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.kernels import png


def read_as_png(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and RGB-encoded ``png`` of each image at or under ``path`` that Spark can decode."""
    images = (
        spark.read.format("image")
        .option("recursiveFileLookup", "true")
        .option("dropInvalid", "true")
        .load(path)
    )
    png_col = F.arrow_udf(_encode_png_batch, "binary")(
        "image.width", "image.height", "image.data"
    )
    return images.select("_metadata.file_path", png_col.alias("png"))


def _encode_png_batch(
    widths: pa.Array, heights: pa.Array, pixels: pa.Array
) -> pa.Array:
    return pa.array(
        map(_encode_png, widths.to_pylist(), heights.to_pylist(), pixels.to_pylist()),
        pa.binary(),
    )


def _encode_png(width: int, height: int, pixels: bytes) -> bytes:
    """Encode 8-bit greyscale, BGR or BGRA pixel data as an RGB PNG."""
    channels = np.frombuffer(pixels, np.uint8).reshape(height, width, -1)
    blue, green, red = (
        np.broadcast_to(channels[..., :3], (height, width, 3))
        .astype(np.int32)
        .transpose(2, 0, 1)
    )
    return png.join_strips(
        width, height, [png.compress_strip(red << 16 | green << 8 | blue)]
    )
