"""Neighbour search and clustering against brute force on vectors built by the test."""

from __future__ import annotations

import numpy as np
from pomona.operators.neighbours import build_cells, knn, probe, radius_pairs

RNG = np.random.default_rng(21)


def _clustered(n: int, dim: int, centres: int) -> np.ndarray:
    c = RNG.normal(0, 5, (centres, dim))
    pick = RNG.integers(0, centres, n)
    x = c[pick] + RNG.normal(0, 1, (n, dim))
    x[:3] = x[3]
    return x


def _frame(spark, ids, x, id_name, vec_name):
    return spark.createDataFrame(
        [(i, v.tolist()) for i, v in zip(ids, x)], f"{id_name} string, {vec_name} array<double>"
    )


def _brute(q, c, k):
    d = np.sqrt(((q[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    return d


def test_exact_knn_equals_brute_force(spark):
    cand = _clustered(600, 6, 9)
    qs = _clustered(80, 6, 9)
    cids = [f"c{i:04d}" for i in range(len(cand))]
    qids = [f"q{i:03d}" for i in range(len(qs))]
    index = build_cells(_frame(spark, cids, cand, "cid", "cvec"), "cid", "cvec", cell_size=40, max_cells=12)
    assert len(index.cell_ids) > 1
    assert index.size.max() <= 2 * 60
    found = knn(_frame(spark, qids, qs, "qid", "qvec"), index, 5).collect()
    d = _brute(qs, cand, 5)
    got = {}
    for r in found:
        got.setdefault(r.qid, []).append((r.rank, r.cid, r.distance))
    for i, q in enumerate(qids):
        order = sorted(range(len(cids)), key=lambda j: (d[i, j], cids[j]))[:5]
        ranked = sorted(got[q])
        assert [c for _, c, _ in ranked] == [cids[j] for j in order]
        assert np.allclose([x for _, _, x in ranked], [d[i, j] for j in order])


def test_approx_knn_recall(spark):
    cand = _clustered(500, 5, 7)
    qs = _clustered(60, 5, 7)
    cids = [f"c{i:04d}" for i in range(len(cand))]
    qids = [f"q{i:03d}" for i in range(len(qs))]
    index = build_cells(_frame(spark, cids, cand, "cid", "cvec"), "cid", "cvec", cell_size=50)
    found = knn(_frame(spark, qids, qs, "qid", "qvec"), index, 5, exact=False).collect()
    d = _brute(qs, cand, 5)
    hits = 0
    for i, q in enumerate(qids):
        truth = {cids[j] for j in np.argsort(d[i], kind="stable")[:5]}
        mine = [r for r in found if r.qid == q]
        assert len({r.cid for r in mine}) == len(mine) <= 5
        hits += len(truth & {r.cid for r in mine})
    assert hits / (5 * len(qids)) >= 0.9


def test_self_knn_excludes_self(spark):
    x = _clustered(120, 4, 5)
    ids = [f"p{i:03d}" for i in range(len(x))]
    index = build_cells(_frame(spark, ids, x, "cid", "cvec"), "cid", "cvec", cell_size=20)
    found = knn(_frame(spark, ids, x, "qid", "qvec"), index, 3, exclude_self=True).collect()
    d = _brute(x, x, 3)
    np.fill_diagonal(d, np.inf)
    for i, q in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (d[i, j], ids[j]))[:3]
        assert [r.cid for r in sorted((r for r in found if r.qid == q), key=lambda r: r.rank)] == [ids[j] for j in order]


def test_radius_pairs_equal_brute_force(spark):
    x = _clustered(300, 3, 6) / 4
    ids = [f"p{i:03d}" for i in range(len(x))]
    index = build_cells(_frame(spark, ids, x, "cid", "cvec"), "cid", "cvec", cell_size=25)
    got = {(r.qid, r.cid) for r in radius_pairs(_frame(spark, ids, x, "qid", "qvec"), index, 0.3).collect()}
    d = _brute(x, x, 0)
    want = {(ids[i], ids[j]) for i in range(len(ids)) for j in range(len(ids)) if ids[i] < ids[j] and d[i, j] <= 0.3}
    assert got == want


def test_knn_with_a_large_group_of_copies(spark):
    base = _clustered(150, 4, 5)
    copies = np.repeat(base[:1], 120, axis=0)
    cand = np.vstack([base, copies])
    cids = [f"c{i:04d}" for i in range(len(cand))]
    qs = np.vstack([base[:1], _clustered(20, 4, 5)])
    qids = [f"q{i:03d}" for i in range(len(qs))]
    index = build_cells(
        _frame(spark, cids, cand, "cid", "cvec"), "cid", "cvec", cell_size=30, keep_copies=5
    )
    assert int(index.size.sum()) <= len(base) + 5
    found = knn(_frame(spark, qids, qs, "qid", "qvec"), index, 5).collect()
    d = _brute(qs, cand, 5)
    for i, q in enumerate(qids):
        order = sorted(range(len(cids)), key=lambda j: (d[i, j], cids[j]))[:5]
        got = [r.cid for r in sorted((r for r in found if r.qid == q), key=lambda r: r.rank)]
        assert got == [cids[j] for j in order]


def test_a_query_moves_once_per_block_however_many_cells_it_visits(spark):
    x = RNG.normal(size=(200, 20))
    ids = [f"p{i:03d}" for i in range(len(x))]
    index = build_cells(_frame(spark, ids, x, "cid", "cvec"), "cid", "cvec", cell_size=20)
    assert len(index.cell_ids) > 5
    visits = probe(index, _frame(spark, ids, x, "qid", "qvec"), "radius", radius=100.0)
    assert visits.count() == len(x)


def test_knn_over_several_blocks_and_slices(spark, monkeypatch):
    from pomona.operators import neighbours

    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 50)
    monkeypatch.setattr(neighbours, "PRODUCT_ROWS", 7)
    x = np.vstack([_clustered(240, 20, 5), RNG.normal(size=(60, 20))])
    ids = [f"p{i:03d}" for i in range(len(x))]
    index = build_cells(_frame(spark, ids, x, "cid", "cvec"), "cid", "cvec", cell_size=30)
    assert index.block.max() > 2
    found = {}
    for r in knn(_frame(spark, ids, x, "qid", "qvec"), index, 4, exclude_self=True).collect():
        found.setdefault(r.qid, {})[r.rank] = r.cid
    d = _brute(x, x, 4)
    np.fill_diagonal(d, np.inf)
    for i, q in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (d[i, j], ids[j]))[:4]
        assert found[q] == {r + 1: ids[j] for r, j in enumerate(order)}
