"""Data quality checks for published map editions. ``tiles`` is the output of ``decode_images`` with a legend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.geo import is_inside_bbox
from stopreach.operators import images, raster
from stopreach.operators.joins import join_lookup
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.operators.points import BBOX_COLUMNS, LOCATION_KEYS, with_area
from stopreach.sources.scratch import row_count, stage


def apportion_drift(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each readable map's trimmed size, apportioned population and ``drift`` from the area's total population."""
    extents = raster.extents(images.as_rasters(tiles))
    return (
        with_area(extents, areas, "total_population", costly=True)
        .withColumn("people_per_unit", raster.people_per_unit())
        .withColumn("apportioned", F.expr("coalesce(density_sum * people_per_unit, 0)"))
        .selectExpr(
            *images.IMAGE_KEYS,
            "height AS kept_rows",
            "width AS kept_cols",
            "density_sum",
            "people_per_unit",
            "apportioned",
            "apportioned - total_population AS drift",
        )
    )


def edition_changes(tiles: DataFrame) -> DataFrame:
    """Count pixels per (old, new) density pair between an area's consecutive readable maps, if their dimensions match.

    Editions are joined at tile level before being exploded into pixels.
    """
    files = stage(
        images.readable_files(tiles).select(
            *images.IMAGE_KEYS, "published_at", "width", "height"
        )
    )
    edition_pairs = (
        prepare_ordered_rows(files, ["area_id"], ["published_at", "image_id"])
        .with_previous("before", "image_id", "width", "height")
        .frame()
        .where("width = before.width AND height = before.height")
        .selectExpr("image_id", "before.image_id AS previous_image_id")
    )
    new_tiles = tiles.selectExpr(
        *images.IMAGE_KEYS, *raster.TILE_KEYS, "pixels AS new_density"
    )
    old_tiles = tiles.selectExpr(
        "image_id AS previous_image_id", *raster.TILE_KEYS, "pixels AS old_density"
    )
    pixels = (
        join_lookup(new_tiles, edition_pairs, ["image_id"], max_rows=row_count(files))
        .join(old_tiles.hint("merge"), ["previous_image_id", *raster.TILE_KEYS])
        .selectExpr(
            *images.IMAGE_KEYS,
            "previous_image_id",
            "inline(arrays_zip(old_density, new_density))",
        )
    )
    changes = pixels.groupBy(
        "area_id", "image_id", "previous_image_id", "old_density", "new_density"
    )
    return changes.agg(F.count("*").alias("n_pixels"))


def map_survey_comparison(
    map_points: DataFrame, survey_points: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compare population per neighbourhood cell between one map per area and the survey points in its bounding box.

    Shares are relative to the area total from the same source. ``dissimilarity`` is the fraction of an area's population
    that would have to move for the two distributions to match. Areas missing either source are omitted.
    """
    survey_in_bbox = (
        with_area(survey_points, areas, *BBOX_COLUMNS)
        .where(is_inside_bbox())
        .selectExpr(*LOCATION_KEYS, "population AS survey")
    )
    all_points = map_points.selectExpr(
        *LOCATION_KEYS, "image_id", "population AS map"
    ).unionByName(survey_in_bbox, allowMissingColumns=True)
    agg_exprs = [
        F.max("image_id").alias("image_id"),
        F.sum("map").alias("map"),
        F.sum("survey").alias("survey"),
    ]
    cells = stage(
        all_points.withColumns(grid.neighbourhood_cell())
        .groupBy(*grid.CELL_KEYS)
        .agg(*agg_exprs)
    )
    totals = (
        cells.groupBy("area_id")
        .agg(*agg_exprs)
        .dropna()
        .toDF("area_id", "image_id", "map_total", "survey_total")
    )
    shares = join_lookup(
        cells.drop("image_id").fillna(0), totals, ["area_id"]
    ).selectExpr(
        *grid.CELL_KEYS,
        "image_id",
        "map AS map_population",
        "survey AS survey_population",
        "map / map_total AS map_share",
        "survey / survey_total AS survey_share",
    )
    dissimilarity = shares.groupBy("area_id").agg(
        F.expr("least(sum(abs(map_share - survey_share)) / 2, 1) AS dissimilarity")
    )
    return join_lookup(shares, dissimilarity, ["area_id"])
