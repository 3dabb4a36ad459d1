"""Plans for scanned density sheets of arbitrary size, stored as one row per pixel reading."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import sheets
from stopreach.models import colour_classes
from stopreach.models.palettes import learn_palettes
from stopreach.operators import raster
from stopreach.plans.inputs import Inputs


def palette_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pixel the density class of its nearest legend colour."""
    return Inputs(spark, data_dir).sheets.pixels()


def palette_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sheet's colour distance from the legend, to detect faded or noisy scans."""
    inputs = Inputs(spark, data_dir)
    return sheets.palette_fit(inputs.readings, inputs.legend)


def palette_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each sheet's actual palette, for faded scans that no longer match the legend."""
    inputs = Inputs(spark, data_dir)
    return learn_palettes(inputs.readings, inputs.legend)


def sheet_reclassification(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compare predicted and legend-based colour classes for each sheet, to measure the impact of fading.

    ``model`` is the path of a file saved by ``pixel_class_model``. If omitted, trains on all labelled samples first.
    """
    inputs = Inputs(spark, data_dir)
    if model:
        classifier = colour_classes.load(spark, model)
    else:
        classifier = colour_classes.train(
            inputs.colour_samples.where("true_density IS NOT NULL")
        )
    return sheets.reclassification(inputs.readings, inputs.legend, classifier)


def distinct_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct colour count per sheet, a quick indicator of lossy scanning."""
    return sheets.distinct_colours(Inputs(spark, data_dir).readings)


def raster_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each sheet's blank rows and columns, including interior ones, and reindex the rest."""
    return raster.trim(Inputs(spark, data_dir).sheets)


def raster_georeference_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Georeference populated pixels, cropping only blank margins so that interior gaps are preserved."""
    inputs = Inputs(spark, data_dir)
    return raster.georeference_within_margins(inputs.sheets, inputs.areas)


def population_apportion_conserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each area's population across its sheet as integers that sum exactly to the area total."""
    inputs = Inputs(spark, data_dir)
    return raster.apportion_exactly(inputs.sheets, inputs.areas)


def settlement_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of populated pixels on each sheet."""
    return sheets.settlement_patches(Inputs(spark, data_dir).sheets)
