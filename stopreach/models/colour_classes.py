"""Train a classifier on hand-labelled samples to predict density class from colour, including on faded scans.

Fading spreads a class along a line toward the paper colour. A nearest-centroid classifier cannot model this,
but a Gaussian with per-class covariance can (quadratic discriminant analysis). Training needs only integer
sums per class, so it takes one aggregation and produces the same model regardless of partitioning.
"""

import json
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.functions.colour import CHANNELS, MAX_LEGEND_COLOURS
from stopreach.operators.columns import evaluate_once
from stopreach.sources import files

# Shrink each class's covariance toward the pooled covariance, weighted as this many extra samples.
_PRIOR_SAMPLES = 5
# Quadratic features: the pairwise products of 1, red, green and blue.
_TERMS = {f"term_{a}{b}": (a, b) for a, b in combinations_with_replacement(range(4), 2)}


class ColourClass(NamedTuple):
    """Gaussian parameters for one class: mean colour, row-major inverse covariance, and constant term."""

    density: int
    mean: list[float]
    precision: list[float]
    offset: float


ColourModel = list[ColourClass]


def train(samples: DataFrame) -> ColourModel:
    """Fit a model, then refit without the samples it misclassifies, which are mostly mislabelled."""
    initial_model = _fit(samples)
    return (
        _fit(predict(initial_model, samples).where("predicted_density = true_density"))
        or initial_model
    )


def predict(model: ColourModel, colours: DataFrame) -> DataFrame:
    """Add ``predicted_density``: the most likely class, or null if the model is empty. Ties go to the higher density.

    All three channels must be non-null.
    """
    scores = [
        f"named_struct('fit', {_log_likelihood_sql(colour_class)}, 'density', {colour_class.density})"
        for colour_class in model
    ]
    prediction = F.expr(
        f"array_max(array({', '.join(scores)})).density" if model else "int(NULL)"
    )
    # Shared non-nullable terms keep the generated code small enough for the JVM to compile.
    factors = ["1D", *(f"coalesce(double({channel}), 0D)" for channel in CHANNELS)]
    terms = {
        name: F.expr(f"{factors[a]} * {factors[b]}") for name, (a, b) in _TERMS.items()
    }
    return evaluate_once(colours.withColumns(terms), predicted_density=prediction).drop(
        *terms
    )


def accuracy(predictions: DataFrame) -> dict:
    """Return the number of samples with a ``true_density`` and the fraction whose ``predicted_density`` matches it."""
    is_correct = "int(predicted_density = true_density)"
    return (
        predictions.selectExpr(
            "count(true_density) AS n_labelled", f"avg({is_correct}) AS accuracy"
        )
        .first()
        .asDict()
    )


def save(spark: SparkSession, model: ColourModel, path: str) -> None:
    """Save the model as a single small JSON file."""
    files.write_text(
        spark, path, json.dumps([colour_class._asdict() for colour_class in model])
    )


def load(spark: SparkSession, path: str) -> ColourModel:
    """Load a model written by ``save``."""
    return [
        ColourClass(**fields) for fields in json.loads(files.read_text(spark, path))
    ]


def _log_likelihood_sql(colour_class: ColourClass) -> str:
    """Build the SQL for twice a class's log-likelihood, expanded into a weighted sum of ``_TERMS``."""
    centring_matrix = np.column_stack([np.negative(colour_class.mean), np.eye(3)])
    weights = (
        -centring_matrix.T
        @ np.reshape(colour_class.precision, (3, 3))
        @ centring_matrix
    )
    weights[0, 0] += colour_class.offset
    return " + ".join(
        f"{weights[a, b] * (1 if a == b else 2):.17e}D * {name}"
        for name, (a, b) in _TERMS.items()
    )


def _fit(samples: DataFrame) -> ColourModel:
    moments = samples.groupBy("true_density").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(channel) for channel in CHANNELS]).alias("sums"),
        F.array(
            *[F.expr(f"sum(bigint({a}) * {b})") for a, b in product(CHANNELS, CHANNELS)]
        ).alias("products"),
    )
    classes = sorted(moments.take(MAX_LEGEND_COLOURS + 1))
    if len(classes) > MAX_LEGEND_COLOURS:
        raise ValueError(f"The samples have more than {MAX_LEGEND_COLOURS} classes.")
    means = [np.array(row.sums) / row.n for row in classes]
    scatters = [
        np.reshape(row.products, (3, 3)) - row.n * np.outer(mean, mean)
        for row, mean in zip(classes, means)
    ]
    pooled_covariance = sum(scatters) / max(sum(row.n for row in classes), 1)

    model = []
    for row, mean, scatter in zip(classes, means, scatters):
        # Add unit variance to account for integer quantization of the channels and keep the matrix invertible.
        covariance = (scatter + _PRIOR_SAMPLES * pooled_covariance) / (
            row.n + _PRIOR_SAMPLES
        ) + np.eye(3)
        offset = 2 * np.log(row.n) - np.linalg.slogdet(covariance).logabsdet
        precision = np.linalg.inv(covariance).ravel().tolist()
        model.append(
            ColourClass(row.true_density, mean.tolist(), precision, float(offset))
        )
    return model
