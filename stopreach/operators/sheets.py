"""Classify scanned sheets of any size, given as one row per pixel reading.

To avoid shuffling individual readings, each row of a tile is first aggregated into a few bitmasks with one bit
per pixel column: one mask marks the columns that were read, and the others hold the bit planes of their densities.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions.colour import Legend, nearest_density
from stopreach.operators.raster import (
    TILE_KEYS,
    TILE_PIXELS,
    Rasters,
    bit_sql,
    tile_index,
)
from stopreach.session import task_count
from stopreach.sources.scratch import stage


def classify_sheets(readings: DataFrame, legend: Legend) -> Rasters:
    """Assign a density to each pixel of each area's sheet. Pixels with multiple readings take the maximum."""
    densities = sorted({0, *(colour.density for colour in legend)})
    bits = range(densities[-1].bit_length())
    masks = [f"{_bit_plane_mask_sql(densities, bit)} AS digit_{bit}" for bit in bits]
    packed = (
        readings.withColumn("density", nearest_density(legend))
        .groupBy("area_id", "pixel_row", tile_index("col"))
        .agg(F.expr(f"{_min_density_mask_sql(0)} AS was_read"), *map(F.expr, masks))
        .select("*", tile_index("row"))
        .repartition(task_count(readings.sparkSession), "area_id", *TILE_KEYS)
    )

    def unpack(df: DataFrame) -> DataFrame:
        density_sql = " | ".join(
            [
                "0",
                *(
                    f"shiftleft(shiftright(digit_{bit}, place) & 1, {bit})"
                    for bit in bits
                ),
            ]
        )
        return (
            df.selectExpr("*", f"explode(sequence(0, {TILE_PIXELS - 1})) AS place")
            .where("shiftright(was_read, place) & 1 = 1")
            .selectExpr(
                "*",
                f"tile_col * {TILE_PIXELS} + place AS pixel_col",
                f"int({density_sql}) AS density",
            )
        )

    return Rasters(("area_id",), stage(packed), unpack)


def _min_density_mask_sql(min_density: int) -> str:
    """Build a SQL aggregate for the bitmask of pixel columns with a reading of at least ``min_density``."""
    return f"bit_or(IF(density >= {min_density}, {bit_sql('col')}, 0))"


def _bit_plane_mask_sql(densities: list[int], bit: int) -> str:
    """Build a SQL aggregate for the bitmask of pixel columns whose maximum density has ``bit`` set.

    As ``densities`` ascend from 0, the bit flips at certain thresholds. It is set after an odd number of flips.
    """
    flip_masks = [
        _min_density_mask_sql(upper)
        for lower, upper in pairwise(densities)
        if (lower ^ upper) >> bit & 1
    ]
    return " ^ ".join(["0L", *flip_masks])
