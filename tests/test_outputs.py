"""What jobs write on unusual data: labels with outer spaces, emptied images, constant dimensions, given locations."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from pomona import sinks
from pomona.layout import DEFAULT_IMAGE_ROOT, FEATURE_DIM
from pomona.operators.neighbours import build_cells, knn
from pomona.plans import extraction, maintenance, reduction
from pomona.sinks import BucketedTable
from pomona.sources.store import listed_files
from pomona.streaming import upserts
from tests.conftest import data_dir
from tests.imagegen import png_bytes

DAY = dt.datetime(2024, 1, 1)


def test_csv_keeps_labels_that_differ_in_outer_spaces(spark):
    labels = ["Apple", "Apple ", " Apple"]
    rows = spark.createDataFrame([(x, [0.5]) for x in labels], "label string, pca_features array<float>")
    path = sinks.write_single_csv(sinks.wide_components(rows, 1), tempfile.mkdtemp(prefix="pomona-csv-"))
    assert sorted(r.label for r in sinks.read_csv_export(spark, path, 1).collect()) == sorted(labels)


def test_an_emptied_image_loses_its_features(spark):
    image = bytearray(png_bytes(np.full((8, 8, 3), 90, np.uint8)))
    path = lambda name: f"{DEFAULT_IMAGE_ROOT}/Training/Plum/{name}.jpg"
    rows = [(path("a"), DAY, len(image), image), (path("b"), DAY, len(image), image)]
    rows.append((path("b"), DAY + dt.timedelta(days=1), 0, bytearray()))
    source, out = tempfile.mkdtemp(prefix="pomona-in-"), tempfile.mkdtemp(prefix="pomona-out-")
    schema = "path string, modification_time timestamp, length long, content binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/files")
    weights = spark.read.parquet(os.path.join(data_dir("sf0.01"), "model_weights.parquet"))
    table = upserts.run_new_image_extraction(spark, f"{source}/files", weights, out, name_glob="*.parquet")
    assert [r.path for r in upserts.current_features(table).collect()] == [path("a")]


def test_constant_dimensions_have_no_correlation(spark):
    random = np.random.default_rng(5)
    rows = []
    for k in range(8):
        vector = random.normal(size=FEATURE_DIM)
        vector[3] = 0.1
        rows.append((f"{DEFAULT_IMAGE_ROOT}/Training/Plum/{k}.jpg", "Plum", vector.tolist(), DAY, "m"))
    folder = tempfile.mkdtemp(prefix="pomona-in-")
    schema = "path string, label string, features array<float>, extracted_at timestamp, model_tag string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/image_features.parquet")
    found = reduction.feature_correlation_matrix(spark, folder).where("dim_i = dim_j").collect()
    assert {r.dim_i for r in found if r.cov == 0} == {3}
    assert all(abs(r.cov - 1) < 1e-9 for r in found if r.dim_i != 3)


def test_approximate_search_keeps_its_recall_with_many_cells(spark):
    random = np.random.default_rng(6)
    x = random.normal(size=(900, 12)) * np.linspace(4, 0.5, 12)
    frame = lambda rows, names: spark.createDataFrame([(f"{k:04d}", v.tolist()) for k, v in rows], names)
    index = build_cells(frame(list(enumerate(x))[:800], "cid string, cvec array<double>"), "cid", "cvec", cell_size=12)
    assert len(index.cell_ids) >= 50
    found = knn(frame(list(enumerate(x))[800:], "qid string, qvec array<double>"), index, 5, exact=False).collect()
    hits = 0
    for q in range(800, 900):
        truth = {f"{j:04d}" for j in np.argsort(((x[:800] - x[q]) ** 2).sum(axis=1), kind="stable")[:5]}
        hits += len(truth & {r.cid for r in found if r.qid == f"{q:04d}"})
    assert hits >= 0.9 * 500


def test_a_resumed_extraction_ends_like_an_uninterrupted_one(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    for name in ("image_files", "model_weights"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    whole = {r.path: r for r in extraction.extract_image_features(spark, source).collect()}
    paths = sorted(whole)
    late, early = dt.datetime(2030, 1, 1), dt.datetime(2000, 1, 1)
    # The stopped run left a third of the images undone, and made-up stale and broken rows.
    rows = [(p, whole[p].label, whole[p].features, late, "a") for p in paths[::3]]
    rows += [(p, whole[p].label, [0.0] * 1280, early, "a") for p in paths[1::6]]
    rows += [(p, whole[p].label, [1.0], late, "a") for p in paths[4::6]]
    listed = listed_files(spark.read.parquet(f"{folder}/image_files.parquet")).collect()
    rows += [(r.path, r.label, [0.0] * 1280, early, "a") for r in listed if r.path not in whole]  # unreadable by now
    schema = "path string, label string, features array<float>, extracted_at timestamp, model_tag string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/image_features.parquet")
    table = f"{folder}/finished"
    todo = {r.path: r.reason for r in maintenance.resume_feature_extraction(spark, folder, table_path=table).collect()}
    assert {p for p in todo if p in whole} == set(paths) - set(paths[::3])
    assert {todo[p] for p in paths[1::6]} == {"stale"} and {todo[p] for p in paths[4::6]} == {"invalid"}
    found = BucketedTable(spark, table).read().collect()
    assert len(found) == len(whole)
    assert all(r.label == whole[r.path].label and r.features == pytest.approx(whole[r.path].features, abs=1e-5) for r in found)
    again = maintenance.resume_feature_extraction(spark, folder, table_path=table)
    assert not {r.path for r in again.collect()} & set(whole)


def test_a_refreshed_table_keeps_what_holds_and_drops_removed_images(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    for name in ("image_files", "model_weights"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    whole = {r.path: r for r in extraction.extract_image_features(spark, source).collect()}
    late, early, paths = dt.datetime(2030, 1, 1), dt.datetime(2000, 1, 1), sorted(whole)
    # Made-up vectors, by place in the order of paths: current, outdated, of an older backbone, broken, absent.
    current = [0.5] * FEATURE_DIM
    kinds = [(current, late, "backbone-a1"), (current, early, "backbone-a1"), (current, late, "backbone-a0"), ([1.0], late, "backbone-a1")]
    rows = [(p, None, *kinds[k % 5]) for k, p in enumerate(paths) if k % 5 < 4]
    rows += [(paths[0], None, [0.25] * FEATURE_DIM, late - dt.timedelta(days=1), "backbone-a1"), rows[0]]
    rows.append((f"{DEFAULT_IMAGE_ROOT}/Training/Plum/removed.jpg", "Plum", current, late, "backbone-a1"))
    schema = "path string, label string, features array<float>, extracted_at timestamp, model_tag string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/image_features.parquet")

    found = {r.path: r for r in maintenance.refresh_feature_table(spark, folder, out_dir=f"{folder}/out").collect()}
    training = {p: r for p, r in found.items() if "/Training/" in p}
    assert set(training) == set(whole) and {p.split("/")[-3] for p in found} >= {"Training", "Test"}
    assert {p for p, r in found.items() if r.origin == "kept"} == set(paths[::5])
    for path, row in training.items():
        assert row.label == path.split("/")[-2]
        assert row.features == (current if row.origin == "kept" else pytest.approx(whole[path].features, abs=1e-5))
    counts = {r.origin: r.images for r in spark.read.parquet(f"{folder}/out/report").collect()}
    assert counts == {"kept": len(paths[::5]), "new": len(found) - len(paths[::5]), "dropped": 1}
    again = maintenance.refresh_feature_table(spark, folder, out_dir=f"{folder}/out").collect()
    assert {r.origin for r in again} == {"kept"} and {r.path: r.features for r in again} == {p: r.features for p, r in found.items()}
