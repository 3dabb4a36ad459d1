"""Evaluate learned palettes and model predictions against simple baselines."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from stopreach.jobs.training import pixel_class_model, underserved_model
from stopreach.models import colour_classes, underserved
from stopreach.plans.inputs import Inputs
from stopreach.plans.sheets import palette_learn, sheet_reclassification
from tests.support.brute_force import (
    defined_rows,
    density_of,
    group_by_key,
    squared_distance,
)
from tests.support.builders import (
    COLOUR_BY_DENSITY,
    day,
    make_feed_line,
    read_rows,
    write_tables,
)
from tests.support.compare import assert_rows_equal


def _squared_distances(colours, centroids) -> np.ndarray:
    return ((np.array(colours)[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def _compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    n_positive = sum(labels)
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_learned_palette_fits_at_least_as_well_as_legend_class_means(spark, data_dir):
    readings_by_area = group_by_key(
        reading for reading in read_rows(data_dir, "map_pixels") if None not in reading
    )
    palettes_by_area = group_by_key(sorted(palette_learn(spark, data_dir).collect()))
    assert palettes_by_area.keys() == readings_by_area.keys()
    for area_id, palette in palettes_by_area.items():
        colours, centroids = [reading[3:] for reading in readings_by_area[area_id]], [
            row[2:5] for row in palette
        ]
        assert [row.colour_no for row in palette] == list(range(11))[
            : len(palette)
        ] and centroids == sorted(set(centroids))
        sq_distances = _squared_distances(colours, centroids)
        assert {row.colour_no: row.n_readings for row in palette} == Counter(
            sq_distances.argmin(axis=1).tolist()
        )
        class_means = [
            np.mean(group, axis=0)
            for group in group_by_key(colours, density_of).values()
        ]
        assert (
            sq_distances.min(axis=1).mean()
            <= _squared_distances(colours, class_means).min(axis=1).mean() + 1e-6
        )


def test_colour_classifier_outperforms_nearest_centroid_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    samples = [
        sample
        for sample in read_rows(sample_dir, "pixel_labels")
        if None not in sample[2:5]
    ]
    splits = group_by_key(
        samples, lambda sample: sample.label_id % 5 == 0 or sample.true_density is None
    )
    predictions = dict(pixel_class_model(spark, sample_dir, str(tmp_path)).collect())
    assert predictions.keys() == {sample.label_id for sample in splits[True]}

    train_by_class = group_by_key(splits[False], lambda sample: sample.true_density)
    centroids = {
        density: np.mean([sample[2:5] for sample in group], axis=0)
        for density, group in train_by_class.items()
    }
    test_samples = [
        sample for sample in splits[True] if sample.true_density is not None
    ]
    n_baseline_correct = sum(
        min(centroids, key=lambda d: squared_distance(s[2:5], centroids[d]))
        == s.true_density
        for s in test_samples
    )
    n_correct = sum(
        predictions[sample.label_id] == sample.true_density for sample in test_samples
    )
    assert n_correct > n_baseline_correct
    report = json.loads((tmp_path / "accuracy.json").read_text())
    assert report == {
        "n_labelled": len(test_samples),
        "accuracy": pytest.approx(n_correct / len(test_samples)),
    }

    reloaded_model = colour_classes.load(spark, f"{tmp_path}/colour_model.json")
    classified_df = colour_classes.predict(
        reloaded_model, Inputs(spark, sample_dir).colour_samples
    )
    reloaded_predictions = dict(
        classified_df.select("label_id", "predicted_density").collect()
    )
    assert predictions.items() <= reloaded_predictions.items()


def test_colour_classifier_reclassifies_faded_pixels(spark, tmp_path):
    faded_class_10 = (110, 100, 170)
    samples = [
        (*colour, density)
        for colour, density in (
            (COLOUR_BY_DENSITY[10], 10),
            (faded_class_10, 10),
            (COLOUR_BY_DENSITY[9], 9),
        )
    ] * 20
    readings = [
        faded_class_10,
        faded_class_10,
        COLOUR_BY_DENSITY[10],
        COLOUR_BY_DENSITY[9],
        (None, 0, 0),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        pixel_labels=[
            (label_id, 1, *sample)
            for label_id, sample in enumerate([*samples, (0, 0, 0, None)])
        ],
        map_pixels=[(1, 0, 0, *colour) for colour in readings],
    )
    pixel_class_model(spark, data_dir, str(tmp_path))
    for model_path in (None, f"{tmp_path}/colour_model.json"):
        assert_rows_equal(
            sheet_reclassification(spark, data_dir, model_path),
            [(1, 9, 10, 2), (1, 10, 10, 1), (1, 9, 9, 1)],
        )


def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, data_dir, tmp_path
):
    samples = read_rows(data_dir, "pixel_labels")
    modified_samples = [
        sample._replace(true_density=3) if sample.label_id % 5 == 0 else sample
        for sample in reversed(samples)
    ]
    expected = pixel_class_model(spark, data_dir).collect()
    assert_rows_equal(
        pixel_class_model(spark, write_tables(tmp_path, pixel_labels=modified_samples)),
        expected,
    )


@pytest.mark.parametrize(
    ("training", "predicted"), [([], None), ([(1, 1, 9, 9, 9, 4)], 4)]
)
def test_colour_classifier_with_zero_or_one_training_sample(
    spark, tmp_path, training, predicted
):
    data_dir = write_tables(tmp_path, pixel_labels=[(5, 1, 200, 0, 0, 7), *training])
    assert_rows_equal(pixel_class_model(spark, data_dir), [(5, predicted)])


def test_underserved_model_outperforms_population_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    known_area_ids = {area.area_id for area in read_rows(sample_dir, "study_areas")}
    areas_with_stops = {
        stop.area_id for stop in defined_rows("stops_parse", sample_dir)
    }
    points = [
        point
        for point in defined_rows("point_access", sample_dir)
        if point.area_id in known_area_ids
    ]
    unseen_points = [
        point
        for point in points
        if point.area_id % 3 == 0 or point.area_id not in areas_with_stops
    ]
    probabilities = {
        row.point_id: row.probability
        for row in underserved_model(spark, sample_dir, str(tmp_path)).collect()
    }
    assert probabilities.keys() == {point.point_id for point in unseen_points} and all(
        0 <= p <= 1 for p in probabilities.values()
    )

    test_points = [
        point for point in unseen_points if point.area_id in areas_with_stops
    ]
    labels = [not point.covered for point in test_points]
    roc_auc = _compute_roc_auc(
        [probabilities[point.point_id] for point in test_points], labels
    )
    assert roc_auc > _compute_roc_auc(
        [-point.population for point in test_points], labels
    )
    report = json.loads((tmp_path / "quality.json").read_text())
    assert report["area_under_roc"] == pytest.approx(roc_auc, abs=0.002)
    assert 0 < report["training_passes"] < underserved.MAX_PASSES
    assert len(PipelineModel.load(f"{tmp_path}/underserved_model").stages) == 2

    modified_feed = [
        (
            line._replace(payload=make_feed_line(0.0, 0.0))
            if line.area_id % 3 == 0
            else line
        )
        for line in read_rows(sample_dir, "stop_feed")
    ]
    other_tables = {
        name: read_rows(sample_dir, name)
        for name in ("study_areas", "populated_points")
    }
    rerun_rows = underserved_model(
        spark, write_tables(tmp_path / "moved", stop_feed=modified_feed, **other_tables)
    ).collect()
    assert {row.point_id: row.probability for row in rerun_rows} == pytest.approx(
        probabilities, abs=1e-6
    )


@pytest.mark.parametrize(
    ("feed", "chance"), [([], 0.5), ([(1, 1, day(0), make_feed_line(0.5, 0.5))], 0.0)]
)
def test_underserved_model_with_empty_or_single_class_training_set(
    spark, tmp_path, feed, chance
):
    data_dir = write_tables(
        tmp_path,
        study_areas=[
            (area_id, None, 0.0, 1.0, 0.0, 1.0, 5, None) for area_id in (1, 2)
        ],
        populated_points=[(area_id, area_id, 5, 0.5, 0.5) for area_id in (1, 2)],
        stop_feed=feed,
    )
    assert_rows_equal(
        underserved_model(spark, data_dir).where("area_id = 2"), [(2, 2, chance)]
    )


def test_underserved_model_raises_if_regression_does_not_converge(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(underserved, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        underserved_model(spark, data_dir)
