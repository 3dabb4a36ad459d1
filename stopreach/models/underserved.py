"""Predict which points lack a stop within walking distance, using location and population density."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.geo import is_inside_bbox
from stopreach.operators.joins import join_lookup
from stopreach.operators.points import BBOX_COLUMNS
from stopreach.sources.scratch import row_count, stage

# SQL expression for each feature. None of them uses stop data.
FEATURES = {
    "log_population": "ln(population)",
    "relative_population": "ln(population) - area_log_population",
    "log_points_nearby": "ln(cell_points)",
    "relative_people_nearby": "ln(cell_people) - area_log_population",
    "log_point_density": "ln(area_points / ((east - west) * (north - south) * cos(radians((north + south) / 2))))",
    "off_centre": (
        "least(1, hypot((longitude - west) / (east - west) - 0.5, (latitude - south) / (north - south) - 0.5))"
    ),
    "outside_box": "int(NOT inside)",
}
_NEARBY_DEG = 0.015
# Training converges when the relative change in loss over one iteration falls below this tolerance.
# Reaching the iteration limit raises an error instead of returning an unconverged model.
_TOLERANCE = 1e-6
MAX_PASSES = 1000


def with_features(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, dropping points in unknown areas. Scans ``points`` twice."""
    points_with_cell = points.withColumns(grid.neighbourhood_cell(_NEARBY_DEG))
    cell_stats = stage(
        points_with_cell.groupBy(*grid.CELL_KEYS).agg(
            F.count("*").alias("cell_points"),
            F.sum("population").alias("cell_people"),
            F.sum(F.ln("population")).alias("cell_logs"),
        )
    )
    area_stats = cell_stats.groupBy("area_id").agg(
        F.sum("cell_points").alias("area_points"),
        F.expr("sum(cell_logs) / sum(cell_points) AS area_log_population"),
    )
    enriched = join_lookup(points_with_cell, cell_stats, grid.CELL_KEYS)
    area_stats_with_bbox = area_stats.join(
        areas.select("area_id", *BBOX_COLUMNS), "area_id"
    )
    enriched = join_lookup(
        enriched, area_stats_with_bbox, ["area_id"], max_rows=row_count(cell_stats)
    )
    feature_exprs = [f"{sql} AS {name}" for name, sql in FEATURES.items()]
    return enriched.withColumn("inside", is_inside_bbox()).selectExpr(
        *points.columns, *feature_exprs
    )


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``uncovered`` (0.0 or 1.0) on ``FEATURES``. Raises if it does not converge."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        labelCol="uncovered",
        probabilityCol="chances",
        regParam=0.001,
        tol=_TOLERANCE,
        maxIter=MAX_PASSES,
    )
    model = Pipeline(stages=[assembler, regression]).fit(training_data)
    if training_passes(model) >= MAX_PASSES:
        raise RuntimeError(
            f"The regression has not converged after {MAX_PASSES} passes."
        )
    return model


def training_passes(model: PipelineModel) -> int:
    """Return the number of iterations that ``train`` ran."""
    return model.stages[-1].summary.totalIterations


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the ``probability`` of being uncovered to rows that have the ``FEATURES`` columns."""
    return model.transform(rows).select(
        *rows.columns, vector_to_array("chances")[1].alias("probability")
    )


def quality(predictions: DataFrame) -> dict:
    """Evaluate ``probability`` against the ``uncovered`` label. ROC AUC is None unless both classes are present."""
    summary = predictions.selectExpr(
        "count(*) AS n_points",
        "avg(uncovered) AS uncovered_share",
        "avg(pow(probability - uncovered, 2)) AS brier_score",
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="uncovered"
    )
    has_both_classes = summary.n_points and 0 < summary.uncovered_share < 1
    return {
        **summary.asDict(),
        "area_under_roc": evaluator.evaluate(predictions) if has_both_classes else None,
    }
