"""Whitening against plain arithmetic with Python integers."""

from __future__ import annotations

from collections import defaultdict
from math import floor

import numpy as np
import pytest

from pomona.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component int, x int, id int"


def _vectors() -> list[tuple]:
    random = np.random.default_rng(5)
    mixed = random.normal(size=(300, 6)) @ random.normal(size=(6, 6))
    rows = [(k, v.tolist(), 1, 2, 3) for k, v in enumerate(mixed)]
    rows += [rows[3]] * 200 + [(None, rows[4][1], None, None, None), (900, [-0.0] * 6, 1, 1, 1)]
    inf, nan = float("inf"), float("nan")
    return rows + [(k, v, 0, 0, 0) for k, v in enumerate([None, [], [None] * 6, [inf] * 6, [1.0] * 5 + [nan]], 1000)]


def _usable() -> list[tuple]:
    good = [(i, v) for i, v, *_ in _vectors() if v and all(c is not None and np.isfinite(c) for c in v)]
    return [(i, tuple(floor(256 * c) for c in v)) for i, v in good]


def test_whitened_scores_and_exact_deviations(spark):
    found = defaultdict(list)
    for r in whitening.whiten(spark.createDataFrame(_vectors(), SCHEMA).repartition(3), components=4).collect():
        found[r.component].append(r)
    rows, fitted = _usable(), sorted({x for _, x in _usable()})
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    deviations = sorted((str(i), sum((n * c - s) ** 2 for c, s in zip(x, sums))) for i, x in rows)
    covariance = np.cov(np.array(fitted, float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert sorted(found) == [1, 2, 3, 4]
    for component, part in found.items():
        assert sorted((str(r.vec_id), int(r.deviation)) for r in part) == deviations
        assert {r.n for r in part} == {n}
        np.testing.assert_allclose(part[0].explained, values[-component] / values.sum(), rtol=1e-9)
        assert part[0].identity_error < 1e-9
        centred = np.array([x for _, x in rows], float) - np.array(sums) / n
        expected = centred @ directions[:, -component] / np.sqrt(values[-component])
        order = lambda pairs: np.array([s for _, s in sorted(pairs)])
        got = order((str(r.vec_id), r.whitened) for r in part)
        wanted = order((str(i), e) for (i, _), e in zip(rows, expected))
        turned = order((str(i), -e) for (i, _), e in zip(rows, expected))
        assert np.allclose(got, wanted, atol=1e-7) or np.allclose(got, turned, atol=1e-7)


@pytest.mark.parametrize("top", [1, 1000, 1 << 40, (1 << 63) - 1])
@pytest.mark.parametrize("rows", [1, 63, 130])
def test_scatter_is_exact_for_all_magnitudes(top, rows):
    x = np.random.default_rng(rows).integers(-top, top, (rows, 3), endpoint=True)
    full = [[1, *map(int, row)] for row in x]
    expected = [[sum(row[i] * row[j] for row in full) for j in range(4)] for i in range(4)]
    assert whitening.scatter(x).tolist() == expected


def test_vectors_without_variance_or_rows_give_nothing(spark):
    table = spark.createDataFrame(_vectors(), SCHEMA)
    assert whitening.whiten(table.where("vec_id = 3"), components=4).isEmpty()
    assert whitening.whiten(table.where("vec_id < 0"), components=4).isEmpty()


def test_fewer_directions_than_components(spark):
    table = spark.createDataFrame([(k, [float(k), 2.0 * k, 1.0]) for k in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(table, components=4).collect()} == {1}
