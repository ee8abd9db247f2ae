"""Reduction jobs on the stored feature table against an independent NumPy computation."""

from __future__ import annotations

import numpy as np
import pytest

from pomona.operators.reduce import axis_signs
from pomona.plans import reduction as red
from pomona.plans.store_sql import VALID_LATEST
from tests.conftest import data_dir, duckdb_rows

ROOT = "s3a://img-lake-q7/fruit-dataset/fruit-images"
K = 50


@pytest.fixture(scope="module")
def expected():
    rows = duckdb_rows("sf0.01", f"WITH {VALID_LATEST} SELECT path, label, features FROM valid_latest ORDER BY path")
    paths = [r[0] for r in rows]
    labels = [r[1] for r in rows]
    x = np.array([r[2] for r in rows], dtype=np.float64)
    return _fit(paths, labels, x)


def _fit(paths, labels, x):
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    axes = vecs[:, :K] * axis_signs(vecs[:, :K])
    return {
        "paths": paths,
        "labels": labels,
        "mean": mean,
        "std": std,
        "z": z,
        "vals": np.clip(vals, 0, None),
        "axes": axes,
        "scores": z @ axes,
        "ratios": np.clip(vals, 0, None) / vals.sum(),
    }


def _by_path(df, col):
    return {r.path: np.array(r[col], dtype=np.float64) for r in df.collect()}


def test_variance_tables(spark, expected):
    folder = data_dir("sf0.01")
    ratios = {r.component: r.ratio for r in red.explained_variance(spark, folder).collect()}
    assert np.allclose([ratios[c] for c in range(K)], expected["ratios"][:K], atol=1e-9)
    cum = {r.component: r for r in red.cumulative_variance(spark, folder).collect()}
    assert np.allclose([cum[c].cumulative for c in range(K)], np.cumsum(expected["ratios"][:K]), atol=1e-9)
    assert cum[K - 1].kept_pct == round(100 * np.cumsum(expected["ratios"][:K])[-1], 2)
    needed = {r.threshold: r for r in red.components_for_variance(spark, folder).collect()}
    cumulative = np.cumsum(expected["ratios"])
    for t in (0.8, 0.9, 0.95):
        k = int(np.argmax(cumulative >= t)) + 1
        assert needed[t].k == k and abs(needed[t].cumulative - cumulative[k - 1]) < 1e-9
    summary = red.run_summary(spark, folder).first()
    assert summary.images == len(expected["paths"])
    assert summary.classes == len(set(expected["labels"]))
    assert summary.variance_pct == round(100 * cumulative[K - 1], 2)


def test_axes_scores_and_residuals(spark, expected):
    folder = data_dir("sf0.01")
    gaps = np.abs(np.diff(expected["vals"][: K + 1]))
    clear = [c for c in range(K) if gaps[c] > 1e-6 * expected["vals"][0] and (c == 0 or gaps[c - 1] > 1e-6 * expected["vals"][0])]
    loadings = np.zeros((1280, K))
    for r in red.fit_principal_axes(spark, folder).collect():
        loadings[r.dim, r.component] = r.loading
    assert np.allclose(loadings.T @ loadings, np.eye(K), atol=1e-8)
    for c in clear:
        assert np.allclose(loadings[:, c], expected["axes"][:, c], atol=1e-6)
    scores = _by_path(red.reduced_rows(spark, folder), "pca_features")
    index = {p: i for i, p in enumerate(expected["paths"])}
    for p, s in scores.items():
        assert np.allclose(s[clear], expected["scores"][index[p]][clear], atol=1e-3)
    errors = {r.path: r.error for r in red.reconstruction_error(spark, folder).collect()}
    z = expected["z"]
    resid = (z * z).sum(axis=1) - (expected["scores"] ** 2).sum(axis=1)
    for p, e in errors.items():
        assert abs(e - resid[index[p]]) < 1e-6 * max(1.0, abs(resid[index[p]]))
    stats = {r.component: r for r in red.component_score_stats(spark, folder).collect()}
    for c in range(K):
        assert abs(stats[c].mean) < 1e-9
        assert abs(stats[c].std ** 2 - expected["vals"][c]) < 1e-6 * max(1.0, expected["vals"][c])
    scaler = {r.dim: r for r in red.fit_feature_scaler(spark, folder).collect()}
    assert np.allclose([scaler[d].mean for d in range(1280)], expected["mean"])
    assert np.allclose([scaler[d].std for d in range(1280)], expected["std"])


def test_subspace_stability_against_numpy(spark):
    from pomona.plans.reduction import principal_cosines, subspace_stability

    folder = data_dir("sf0.01")
    got = {r.component: r for r in subspace_stability(spark, folder, k=10).collect()}
    rows = spark.read.parquet(f"{folder}/image_features.parquet")
    from pomona.sources.features import latest_valid_features
    from pyspark.sql import functions as F

    halves = []
    for h in (0, 1):
        part = latest_valid_features(rows).filter(F.pmod(F.xxhash64("path"), F.lit(2)) == h).collect()
        x = np.array([r.features for r in part], dtype=np.float64)
        fit = _fit([r.path for r in part], [r.label for r in part], x)
        vecs = np.linalg.eigh(np.cov(fit["z"], rowvar=False))[1][:, ::-1][:, :10]
        halves.append(vecs)
    want = principal_cosines(*halves)
    assert np.allclose([got[c].cosine for c in range(10)], want, atol=1e-6)
    assert all(0 <= got[c].axis_alignment <= 1 + 1e-9 for c in range(10))


def test_principal_cosines_of_known_subspaces():
    from pomona.plans.reduction import principal_cosines

    e = np.eye(4)
    assert np.allclose(principal_cosines(e[:, :2], e[:, [1, 0]]), [1, 1])
    tilted = np.stack([e[:, 0], (e[:, 1] + e[:, 2]) / np.sqrt(2)], axis=1)
    assert np.allclose(principal_cosines(e[:, :2], tilted), [1, 1 / np.sqrt(2)])


def test_standardised_rows_and_rankings(spark, expected):
    folder = data_dir("sf0.01")
    scaled = np.array([r.scaled for r in red.standardize_features(spark, folder).orderBy("path").collect()])
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
    sd = scaled.std(axis=0, ddof=1)
    assert np.all((np.abs(sd - 1) < 1e-9) | (np.abs(sd) < 1e-12))
    errors = sorted(((-r.error, r.path) for r in red.reconstruction_error(spark, folder).collect()))
    outliers = red.reconstruction_outliers(spark, folder).orderBy("rank").collect()
    assert [r.path for r in outliers] == [p for _, p in errors[:100]]
    assert [r.rank for r in outliers] == list(range(1, len(outliers) + 1))
    sample = red.sample_reduced_rows(spark, folder).collect()
    assert [r.path for r in sample] == sorted(expected["paths"], key=lambda p: p.encode())[:5]


def test_train_only_projection(spark):
    folder = data_dir("sf0.01")
    rows = duckdb_rows("sf0.01", f"WITH {VALID_LATEST} SELECT path, label, features FROM valid_latest ORDER BY path")
    train = [r for r in rows if r[0].startswith(f"{ROOT}/Training/")]
    test = [r for r in rows if r[0].startswith(f"{ROOT}/Test/")]
    fit = _fit([r[0] for r in train], [r[1] for r in train], np.array([r[2] for r in train], dtype=np.float64))
    xt = np.array([r[2] for r in test], dtype=np.float64)
    zt = np.where(fit["std"] > 0, (xt - fit["mean"]) / np.where(fit["std"] > 0, fit["std"], 1), 0.0)
    want = zt @ fit["axes"]
    gaps = np.abs(np.diff(fit["vals"][: K + 1]))
    clear = [c for c in range(K) if gaps[c] > 1e-6 * fit["vals"][0] and (c == 0 or gaps[c - 1] > 1e-6 * fit["vals"][0])]
    got = {r.path: np.array(r.pca_features) for r in red.project_test_split(spark, folder).collect()}
    assert set(got) == {r[0] for r in test}
    for i, r in enumerate(test):
        assert np.allclose(got[r[0]][clear], want[i][clear], atol=1e-3)
