"""Refitted axes that stay comparable with older scores, checked with NumPy; components chosen by cross-validation."""

from __future__ import annotations

import hashlib

import numpy as np

from pomona.operators.reduce import Reduction, axis_signs
from pomona.plans.classifier import cross_validate_components
from pomona.plans.reduction import valid_features
from pomona.plans.refits import DEFAULT_REFIT_TIME, refit_aligned_components
from pomona.session import work_dir
from pomona.sources.features import latest_valid_features
from tests.conftest import data_dir


def _scores(fitted: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Component scores of ``rows`` on the k strongest axes of ``fitted``; 0 on axes without variance."""
    mean, deviation = fitted.mean(axis=0), fitted.std(axis=0, ddof=1)
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    _, strength, axes = np.linalg.svd((fitted - mean) * scale, full_matrices=False)
    strength = strength[:k] ** 2
    out = np.zeros((len(rows), k))
    axes = axes[:k].T * axis_signs(axes[:k].T)
    out[:, : len(strength)] = ((rows - mean) * scale @ axes) * (strength >= 1e-9 * strength[0])
    return out


def test_refitted_scores_stay_near_the_old_ones(spark):
    folder, out, k = data_dir("sf0.01"), work_dir(spark, "test-refit"), 8
    found = {r.path: r for r in refit_aligned_components(spark, folder, k=k, out_dir=out).collect()}
    table = spark.read.parquet(f"{folder}/image_features.parquet")
    old = latest_valid_features(table.where(f"extracted_at < timestamp'{DEFAULT_REFIT_TIME}'")).orderBy("path").collect()
    rows = valid_features(spark, folder).orderBy("path").collect()
    assert [r.path for r in rows] == sorted(found) and all(found[r.path].label == r.label for r in rows)

    x, x_old = (np.array([r.features for r in part], float) for part in (rows, old))
    new, before, after = _scores(x, x, k), _scores(x_old, x_old, k), _scores(x, x_old, k)
    left, _, right = np.linalg.svd(after.T @ before)
    assert np.allclose(new @ left @ right, np.array([found[r.path].pca_features for r in rows]), atol=1e-3)
    report = spark.read.parquet(f"{out}/movement").first()
    distances = np.linalg.norm(after @ left @ right - before, axis=1)
    assert report.images == len(old) and np.isclose(report.max_distance, distances.max(), atol=1e-3)
    again = Reduction.load(spark, f"{out}/reduction").scores(valid_features(spark, folder)).collect()
    assert all(np.allclose(r.scores, found[r.path].pca_features, atol=1e-3) for r in again)


def test_more_components_than_rows_have_variance(spark):
    found = refit_aligned_components(spark, data_dir("sf0.001")).collect()
    assert found and all(len(r.pca_features) == 50 and np.isfinite(r.pca_features).all() for r in found)


def test_cross_validation_predicts_only_unseen_images(spark):
    folder = data_dir("sf0.01")
    found = cross_validate_components(spark, folder, components=(5, 60), folds=3).collect()
    rows = [r for r in valid_features(spark, folder).collect() if "/Training/" in r.path and r.label is not None]
    x, labels = np.array([r.features for r in rows], float), np.array([r.label for r in rows])
    folds = np.array([int(hashlib.md5(r.path.encode()).hexdigest()[:8], 16) % 3 for r in rows])
    for row in found:
        correct = unsure = 0
        for fold in range(3):
            train = folds != fold
            scores = _scores(x[train], x, row.components)
            names, codes = np.unique(labels[train], return_inverse=True)
            p = _probabilities(scores[train], codes, scores[~train])
            best = np.sort(p, axis=1)
            unsure += (best[:, -2] > 0.98 * best[:, -1]).sum()
            correct += (names[p.argmax(axis=1)] == labels[~train]).sum()
        assert row.images == len(rows) and abs(row.correct - correct) <= unsure
        assert row.accuracy == row.correct / row.images


def _probabilities(train: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Class probabilities of ``rows`` by plain gradient descent on the penalised log-loss."""
    x, wanted = np.c_[train, np.ones(len(train))], np.eye(codes.max() + 1)[codes]
    weights = np.zeros((x.shape[1], wanted.shape[1]))
    penalty = np.r_[np.full(train.shape[1], 0.1), 0][:, None]
    softmax = lambda z: (e := np.exp(z - z.max(axis=1, keepdims=True))) / e.sum(axis=1, keepdims=True)
    step = 1 / (np.linalg.norm(x, 2) ** 2 / len(x) / 2 + 0.1)
    ahead, last = weights, weights
    for turn in range(1, 6000):
        weights = ahead - step * (x.T @ (softmax(x @ ahead) - wanted) / len(x) + penalty * ahead)
        ahead, last = weights + (turn - 1) / (turn + 2) * (weights - last), weights
    return softmax(np.c_[rows, np.ones(len(rows))] @ weights)
