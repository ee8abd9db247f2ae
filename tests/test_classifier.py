"""The label classifier: its optimum, stored form and counts by predicted label."""

from __future__ import annotations

import numpy as np

from pomona.operators.reduce import Reduction
from pomona.plans.classifier import recognised, train_label_classifier
from pomona.plans.reduction import valid_features
from pomona.session import work_dir
from tests.conftest import data_dir


def test_classifier_is_optimal_and_can_be_used_again(spark):
    folder, model_dir = data_dir("sf0.01"), work_dir(spark, "test-classifier")
    found = {r.path: r for r in train_label_classifier(spark, folder, model_dir=model_dir).collect()}
    rows = valid_features(spark, folder).select("path", "label", "features")
    assert set(found) == {r.path for r in rows.collect() if "/Test/" in r.path}
    again = {r.path: r for r in recognised(spark, rows, model_dir).collect()}
    assert all(again[p].predicted == r.predicted and r.correct == (r.label == r.predicted) for p, r in found.items())
    assert spark.read.parquet(f"{model_dir}/confusion").groupBy().sum("images").first()[0] == len(found)

    # At the optimum the mean gradient of the log-loss equals that of the penalty.
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(f"{model_dir}/classifier").stages
    weights, bias = model[0].coefficientMatrix.toArray(), model[0].interceptVector.toArray()
    train = Reduction.load(spark, f"{model_dir}/reduction").scores(rows.where("path like '%/Training/%' and label is not null")).collect()
    x = np.array([r.scores for r in train])
    logits = x @ weights.T + bias
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(train)), [model[1].getLabels().index(r.label) for r in train]] -= 1
    assert np.abs(p.T @ x / len(x) + 0.1 * weights).max() < 1e-4
