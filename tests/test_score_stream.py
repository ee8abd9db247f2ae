"""Scoring a stream of vectors with saved axes, also across restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pomona.operators.reduce import axis_signs
from pomona.streaming import scores

SCHEMA = "path string, label string, features array<float>, extracted_at timestamp, model_tag string"
DAY = dt.datetime(2026, 1, 1)


def _row(path, day, vector, tag="a1"):
    return (path, path[:1], None if vector is None else [float(v) for v in vector], DAY + dt.timedelta(days=day), tag)


def _expected(first: list[tuple], arrived: list[tuple], k: int) -> dict:
    """Newest valid row per path, scored with NumPy on axes of the first rows."""
    valid = lambda rows: [r for r in rows if r[2] is not None and len(r[2]) == 5 and np.isfinite(r[2]).all()]
    newest = lambda rows: {r[0]: r for r in sorted(valid(rows), key=lambda r: (r[3], r[4]))}
    x = np.array([r[2] for r in newest(first).values()], np.float32).astype(float)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    scale = np.where(std > 0, 1 / np.where(std > 0, std, 1), 0)
    values, axes = np.linalg.eigh(np.cov(((x - mean) * scale).T))
    axes = axes[:, ::-1][:, :k]
    axes = axes * axis_signs(axes) * (values[::-1][:k] > 1e-9 * values[-1])
    return {p: (r[3], (np.array(r[2], np.float32) - mean) * scale @ axes) for p, r in newest(first + arrived).items()}


def _found(table) -> dict:
    return {r.path: (r.extracted_at, np.array(r.pca_features)) for r in table.read().collect()}


def _same(found: dict, expected: dict) -> bool:
    return found.keys() == expected.keys() and all(
        found[p][0] == expected[p][0] and np.allclose(found[p][1], expected[p][1], atol=1e-4) for p in expected
    )


def test_restarts_lose_and_repeat_nothing(spark, tmp_path):
    random = np.random.default_rng(8)
    # The last dimension never varies, and the fourth repeats the third, so two of five axes have no variance.
    vector = lambda: [*(v := random.normal(size=3)), v[2], 2.0]
    first = [_row(f"p{k}", 0, vector()) for k in range(30)] + [_row("p3", 1, vector()), _row("old", 0, [1.0])]
    batches = [
        [_row("p1", 5, vector()), _row("new", 5, vector()), _row("p2", 9, None), _row("bad", 9, [1, 2, 3, 4, float("nan")])],
        [_row("new", 4, vector()), _row("p1", 5, vector(), "a2"), _row("p4", -9, vector()), _row("p5", 7, [*random.normal(size=4), 9.0])],
    ]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)
    table = scores.start_reduced_table(spark, frame(first), out, k=5, dim=5)
    assert _same(_found(table), _expected(first, [], 5))
    arrived = []
    for batch in batches:
        arrived += batch
        frame(batch).write.mode("append").parquet(source)
        for _ in range(2):  # the second start finds nothing new
            table = scores.run_feature_scoring(spark, source, out, name_glob="*.parquet", dim=5)
        assert _same(_found(table), _expected(first, arrived, 5))
    assert table.version() == 3
    assert {r.path for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"p2", "bad"}
    scores.start_reduced_table(spark, frame(first[:5]), out, k=5, dim=5)
    assert _same(_found(table), _expected(first, arrived, 5))
