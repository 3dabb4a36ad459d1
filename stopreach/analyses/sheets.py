"""Colour quality and shape analysis for scanned map sheets. ``readings`` must have all three colour channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions.colour import (
    Legend,
    legend_error,
    nearest_density,
    pack_colour,
)
from stopreach.models.colour_classes import ColourModel, predict
from stopreach.operators.components import grid_regions
from stopreach.operators.raster import Rasters


def palette_fit(readings: DataFrame, legend: Legend) -> DataFrame:
    """Return reading counts and colour error against the legend, per sheet and density class."""
    return (
        readings.select(
            "area_id",
            nearest_density(legend).alias("density"),
            legend_error(legend).alias("error"),
        )
        .groupBy("area_id", "density")
        .agg(
            F.count("*").alias("n_readings"),
            F.expr("count_if(error = 0) AS n_exact"),
            F.avg("error").alias("mean_error"),
            F.max("error").alias("max_error"),
        )
    )


def distinct_colours(readings: DataFrame) -> DataFrame:
    """Return each sheet's ``n_readings`` and approximate distinct colour count ``n_colours`` (about 2% relative error)."""
    approx_colour_count = F.approx_count_distinct(pack_colour(), rsd=0.02)
    return readings.groupBy("area_id").agg(
        F.count("*").alias("n_readings"), approx_colour_count.alias("n_colours")
    )


def reclassification(
    readings: DataFrame, legend: Legend, model: ColourModel
) -> DataFrame:
    """Return a confusion matrix per sheet: ``n_readings`` by ``legend_density`` and the model's ``predicted_density``."""
    predictions = predict(model, readings).withColumn(
        "legend_density", nearest_density(legend)
    )
    return predictions.groupBy("area_id", "legend_density", "predicted_density").agg(
        F.count("*").alias("n_readings")
    )


def settlement_patches(sheets: Rasters) -> DataFrame:
    """Return one row per 4-connected component of inhabited pixels, identified by its first pixel in row-major order."""
    cells = sheets.inhabited_pixels().withColumnsRenamed(
        {"pixel_row": "cell_x", "pixel_col": "cell_y"}
    )
    return grid_regions(cells, ["density"], corners=False).selectExpr(
        "area_id",
        "cell_x AS first_row",
        "cell_y AS first_col",
        "n_cells AS n_pixels",
        "density AS density_sum",
    )
