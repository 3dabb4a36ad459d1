"""Train and save the models, and evaluate them on held-out data."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.models import colour_classes, underserved
from stopreach.operators.joins import join_lookup
from stopreach.operators.points import LOCATION_KEYS, with_coverage
from stopreach.plans.inputs import Inputs
from stopreach.sources import files
from stopreach.sources.scratch import new_folder, row_count, stage

# Colour samples and areas with stops are held out if their ID is divisible by the corresponding value.
HOLD_OUT_SAMPLES = 5
HOLD_OUT_AREAS = 3


def pixel_class_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on hand-labelled samples to predict a colour's density class, including on faded scans.

    Returns predictions for the held-out and unlabelled samples. Writes ``colour_model.json``, which
    ``colour_classes.load`` reads, and its metrics in ``accuracy.json``.
    """
    samples = Inputs(spark, data_dir).colour_samples
    output = output or new_folder(spark, "models")
    is_held_out = F.expr(f"label_id % {HOLD_OUT_SAMPLES} = 0 OR true_density IS NULL")
    model = colour_classes.train(samples.where(~is_held_out))
    colour_classes.save(spark, model, f"{output}/colour_model.json")
    predictions = colour_classes.predict(model, samples.where(is_held_out))
    files.write_text(
        spark,
        f"{output}/accuracy.json",
        json.dumps(colour_classes.accuracy(predictions)),
    )
    return predictions.select("label_id", "predicted_density")


def underserved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on areas with stop data to predict which points lack a nearby stop in areas without it.

    Returns the ``probability`` for points in held-out areas and areas without stop data. Writes ``underserved_model``
    and its metrics in ``quality.json``. If the training set is empty, no model is saved and every probability is 0.5.
    """
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "models")
    examples = _build_examples(
        inputs.points, stage(inputs.stops.select(*LOCATION_KEYS)), inputs.areas
    )
    training_set = examples.where("role = 'train'")
    inference_set = examples.where("role IS DISTINCT FROM 'train'")
    if training_set.isEmpty():
        predictions = inference_set.withColumn("probability", F.lit(0.5))
        n_passes = 0
    else:
        model = underserved.train(training_set)
        model.write().overwrite().save(f"{output}/underserved_model")
        predictions = underserved.predict(model, inference_set)
        n_passes = underserved.training_passes(model)
    metrics = {
        **underserved.quality(predictions.where("role = 'test'")),
        "training_passes": n_passes,
    }
    files.write_text(spark, f"{output}/quality.json", json.dumps(metrics))
    return predictions.select("point_id", "area_id", "probability")


def _build_examples(points: DataFrame, stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each point with its features, its ``uncovered`` label and its area's ``role``: train, test or null."""
    area_splits = stops.selectExpr(
        "area_id", f"IF(area_id % {HOLD_OUT_AREAS} = 0, 'test', 'train') AS role"
    ).distinct()
    labelled = join_lookup(
        with_coverage(points, stops),
        area_splits,
        ["area_id"],
        "left",
        max_rows=row_count(stops),
    )
    features = underserved.with_features(stage(labelled), areas)
    label_expr = "double(NOT covered) AS uncovered"
    return stage(
        features.selectExpr(
            "point_id", "area_id", "role", label_expr, *underserved.FEATURES
        )
    )
