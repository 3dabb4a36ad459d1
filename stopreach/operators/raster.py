"""Convert classified pixels to populated points: trim, georeference and apportion the population.

A raster is one map file or one area's scanned sheet, and is never collected on a single node. It is split
into 64 x 64 tiles, so that a tile's inhabited rows and columns each fit in one bigint bitmask.
Raster-level metadata is computed from these tile summaries and joined back before the pixels are
unpacked.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopreach.functions.arithmetic import WIDE_INTEGER, divide_half_even
from stopreach.operators.joins import broadcast_if_small, join_lookup
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.operators.points import BBOX_COLUMNS, with_area
from stopreach.sources.scratch import row_count, stage

PIXEL_KEYS = ("pixel_row", "pixel_col")
TILE_KEYS = ("tile_row", "tile_col")
TILE_PIXELS = 64

# Bounding boxes, pixel sizes and coordinates have six decimal places, so they are computed exactly in microdegrees.
_MICRODEGREES_PER_DEGREE = 1e6
_AXES = ("row", "col")


@dataclass(frozen=True)
class Rasters:
    """Classified rasters identified by the ``key`` columns, which include ``area_id``.

    Each row of ``packed`` holds many pixels of one tile (``TILE_KEYS``) and is cheap to re-read. ``unpack`` explodes
    these into one row per pixel (``PIXEL_KEYS``) with its ``density``, preserving any joined columns.
    """

    key: Sequence[str]
    packed: DataFrame
    unpack: Callable[[DataFrame], DataFrame]

    def pixels(self) -> DataFrame:
        """Return one row per pixel with its ``density``."""
        return self.unpack(self.packed).select(*self.key, *PIXEL_KEYS, "density")

    def inhabited_pixels(self) -> DataFrame:
        """Return the ``pixels`` with a positive density."""
        return self.pixels().where("density > 0")


def to_points(rasters: Rasters, areas: DataFrame) -> DataFrame:
    """Trim each raster, scale it to its area's bounding box, and return one point per pixel with non-zero population.

    Each point has its ``grid_row`` and ``grid_col`` in the trimmed raster, its ``population`` and its coordinates.
    """
    tiles = _summarise_tiles(rasters)
    tile_metadata = (
        with_area(
            _compute_trim_masks(tiles, rasters.key),
            areas,
            *BBOX_COLUMNS,
            "total_population",
            costly=True,
        )
        .select("*", *_geotransform(), people_per_unit().alias("unit"))
        .where("unit <> 0")
    )
    joined = rasters.packed.join(
        broadcast_if_small(tile_metadata, row_count(tiles)), [*rasters.key, *TILE_KEYS]
    )
    pixels = (
        rasters.unpack(joined)
        .where("density > 0")
        .select("*", *_trimmed_indices("grid"))
    )
    population = F.expr("density * unit AS population")
    return pixels.select(
        *rasters.key,
        "grid_row",
        "grid_col",
        population,
        *_pixel_coordinates("grid_row", "grid_col"),
    )


def people_per_unit() -> Column:
    """Return the population per unit of density. It is rounded to an integer, so area totals are only approximate."""
    return divide_half_even(F.col("total_population"), F.col("density_sum"))


def trim(rasters: Rasters) -> DataFrame:
    """Drop all blank rows and columns, and return the remaining pixels with their new indices and raster size."""
    tiles = _summarise_tiles(rasters)
    trim_masks = broadcast_if_small(
        _compute_trim_masks(tiles, rasters.key), row_count(tiles)
    )
    pixels = rasters.unpack(rasters.packed.join(trim_masks, [*rasters.key, *TILE_KEYS]))
    trimmed = pixels.where(
        " AND ".join(f"kept_{axis}s & {bit_sql(axis)} <> 0" for axis in _AXES)
    )
    return trimmed.select(
        *rasters.key,
        *PIXEL_KEYS,
        *_trimmed_indices("new"),
        "density",
        "height",
        "width",
    )


def extents(rasters: Rasters) -> DataFrame:
    """Return the ``height``, ``width`` and ``density_sum`` of each trimmed raster; all 0 for a blank raster."""
    unpivot_axes = "stack(2, true, tile_row, used_rows, false, tile_col, used_cols) AS (is_row, band, used)"
    return (
        _summarise_tiles(rasters)
        .selectExpr(*rasters.key, unpivot_axes, "density")
        .groupBy(*rasters.key, "is_row", "band")
        .agg(
            F.expr("bit_count(bit_or(used)) AS n_lines"),
            F.sum("density").alias("density"),
        )
        .groupBy(*rasters.key)
        .agg(
            F.expr("int(sum(IF(is_row, n_lines, 0))) AS height"),
            F.expr("int(sum(IF(is_row, 0, n_lines))) AS width"),
            F.expr("sum(IF(is_row, density, 0)) AS density_sum"),
        )
    )


def georeference_within_margins(rasters: Rasters, areas: DataFrame) -> DataFrame:
    """Map inhabited pixels to the bounding box, cropping blank margins but keeping interior blank rows and columns."""
    bounds = (
        rasters.inhabited_pixels()
        .groupBy(*rasters.key)
        .agg(
            F.expr("bigint(min(pixel_row)) AS first_row"),
            F.expr("bigint(min(pixel_col)) AS first_col"),
            F.expr("1L + max(pixel_row) - min(pixel_row) AS height"),
            F.expr("1L + max(pixel_col) - min(pixel_col) AS width"),
        )
    )
    geotransforms = with_area(bounds, areas, *BBOX_COLUMNS, costly=True).select(
        *rasters.key, "first_row", "first_col", *_geotransform()
    )
    pixels = rasters.unpack(
        join_lookup(rasters.packed, geotransforms, rasters.key)
    ).where("density > 0")
    return pixels.select(
        *rasters.key,
        *PIXEL_KEYS,
        "density",
        *_pixel_coordinates("pixel_row - first_row", "pixel_col - first_col"),
    )


def apportion_exactly(rasters: Rasters, areas: DataFrame) -> DataFrame:
    """Assign each inhabited pixel an integer ``population`` so that each raster sums to its area's total.

    Uses the largest remainder method. Pixels of equal density have the same remainder, so quotas are
    computed per density class. Only the pixels tied at the cutoff remainder need sorting; ties are broken
    by row, then by column.
    """
    pixels = rasters.inhabited_pixels()
    keys = list(rasters.key)
    raster_window = Window.partitionBy(*keys)
    remainder_window = raster_window.orderBy(F.desc("remainder"))
    density_classes = pixels.groupBy(*keys, "density").agg(
        F.count("*").alias("n_pixels")
    )
    quotas = (
        with_area(density_classes, areas, "total_population", costly=True)
        .withColumn(
            "density_sum", F.expr("sum(density * n_pixels)").over(raster_window)
        )
        .withColumn(
            "claim", F.expr(f"CAST(total_population AS {WIDE_INTEGER}) * density")
        )
        .withColumn("remainder", F.expr("bigint(pmod(claim, density_sum))"))
        .withColumn("whole", F.expr("(claim - remainder) div density_sum"))
        .withColumn(
            "left_over",
            F.col("total_population")
            - F.expr("sum(whole * n_pixels)").over(raster_window),
        )
        .withColumn(
            "n_tied", F.sum("n_pixels").over(remainder_window.rangeBetween(0, 0))
        )
        .withColumn(
            "n_extra",
            F.col("left_over")
            + F.col("n_tied")
            - F.sum("n_pixels").over(remainder_window),
        )
        .select(*keys, "density", "whole", "n_tied", "n_extra")
    )
    pixel_quotas = join_lookup(pixels, quotas, [*keys, "density"])
    needs_tiebreak = F.expr("n_extra > 0 AND n_extra < n_tied")
    ranked_ties = (
        prepare_ordered_rows(pixel_quotas.where(needs_tiebreak), keys, PIXEL_KEYS)
        .with_position("place")
        .frame()
    )
    ranked_pixels = ranked_ties.unionByName(
        pixel_quotas.where(~needs_tiebreak).withColumn("place", F.lit(0))
    )
    return ranked_pixels.select(
        *keys,
        *PIXEL_KEYS,
        "density",
        F.expr("whole + IF(place < n_extra, 1, 0) AS population"),
    )


def tile_index(axis: str) -> Column:
    """Return a pixel's ``tile_row`` or ``tile_col``, for the axis ``row`` or ``col``."""
    return F.shiftright(f"pixel_{axis}", TILE_PIXELS.bit_length() - 1).alias(
        f"tile_{axis}"
    )


def bit_sql(axis: str) -> str:
    """Return SQL for the single-bit mask of a pixel's ``row`` or ``col`` within its tile."""
    return f"shiftleft(1L, pixel_{axis} & {TILE_PIXELS - 1})"


def _summarise_tiles(rasters: Rasters) -> DataFrame:
    """Compute each tile's total ``density`` and the ``used_rows`` and ``used_cols`` bitmasks of inhabited pixels."""
    masks = [
        F.expr(f"bit_or(IF(density > 0, {bit_sql(axis)}, 0)) AS used_{axis}s")
        for axis in _AXES
    ]
    tiles = rasters.unpack(rasters.packed).groupBy(*rasters.key, *TILE_KEYS)
    return stage(tiles.agg(*masks, F.sum("density").alias("density")))


def _compute_trim_masks(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each tile's bitmasks of retained rows and columns, its offsets after trimming, and the raster extent.

    The windows run over a raster's tile rows or tile columns, of which a trillion-pixel sheet has only 16,000.
    """
    raster_window = Window.partitionBy(*keys)
    tile_masks = tiles.select(*keys, *TILE_KEYS)
    for axis, size_col in zip(_AXES, ("height", "width")):
        index_col = f"tile_{axis}"
        mask_col = f"kept_{axis}s"
        n_retained = F.bit_count(mask_col)
        axis_summaries = tiles.groupBy(*keys, index_col).agg(
            F.bit_or(f"used_{axis}s").alias(mask_col), F.sum("density").alias("density")
        )
        axis_masks = axis_summaries.select(
            *keys,
            index_col,
            mask_col,
            (F.sum(n_retained).over(raster_window.orderBy(index_col)) - n_retained)
            .cast("int")
            .alias(f"{axis}s_before"),
            F.sum(n_retained).over(raster_window).cast("int").alias(size_col),
            *(
                [F.sum("density").over(raster_window).alias("density_sum")]
                if axis == "row"
                else []
            ),
        )
        tile_masks = tile_masks.join(
            broadcast_if_small(axis_masks, row_count(tiles)), [*keys, index_col]
        )
    return tile_masks


def _trimmed_indices(prefix: str) -> list[Column]:
    """Return a pixel's trimmed indices: the tile offset plus the retained rows or columns preceding it in the tile."""
    preceding_masks = {
        axis: f"kept_{axis}s & ~shiftleft(-1L, pixel_{axis} & {TILE_PIXELS - 1})"
        for axis in _AXES
    }
    return [
        F.expr(
            f"{axis}s_before + bit_count({preceding_masks[axis]}) AS {prefix}_{axis}"
        )
        for axis in _AXES
    ]


def _geotransform() -> list[Column]:
    """Return a raster's north-west corner and pixel size in microdegrees."""
    west, east, south, north = (
        F.expr(f"bigint(rint({edge} * {_MICRODEGREES_PER_DEGREE}D))")
        for edge in BBOX_COLUMNS
    )
    return [
        west.alias("first_longitude"),
        north.alias("first_latitude"),
        divide_half_even(east - west, F.col("width")).alias("longitude_step"),
        divide_half_even(north - south, F.col("height")).alias("latitude_step"),
    ]


def _pixel_coordinates(row: str, column: str) -> list[Column]:
    return [
        F.expr(
            f"(first_longitude + ({column}) * longitude_step) / {_MICRODEGREES_PER_DEGREE}D AS longitude"
        ),
        F.expr(
            f"(first_latitude - ({row}) * latitude_step) / {_MICRODEGREES_PER_DEGREE}D AS latitude"
        ),
    ]
