"""Streams fed a table in several files, stopped part way and restarted from their checkpoint."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from pomona.plans import maintenance
from pomona.plans.extraction import extract_image_features
from pomona.streaming import arrivals, scaler_stats, upserts
from pomona.streaming.upserts import current_features
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def _split_table(name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files with increasing times, in a fresh staging folder."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))
    staging = tempfile.mkdtemp(prefix="pomona-stream-src-")
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return staging, paths


def _feed(paths: list[str], folder: str) -> None:
    for p in paths:
        dest = os.path.join(folder, os.path.basename(p))
        with open(p, "rb") as src, open(dest, "wb") as out:
            out.write(src.read())
        os.utime(dest, (os.path.getmtime(p),) * 2)


def _run_twice(paths, run, glob):
    source = tempfile.mkdtemp(prefix="pomona-stream-in-")
    out = tempfile.mkdtemp(prefix="pomona-stream-out-")
    _feed(paths[:2], source)
    run(source, out, glob)
    _feed(paths[2:], source)
    return run(source, out, glob)


def test_feature_upserts_survive_restart(spark):
    _, paths = _split_table("image_features", 5)
    holder = {}

    def run(source, out, glob):
        holder["out"] = out
        return upserts.run_feature_upserts(spark, source, out, name_glob=glob, max_files_per_trigger=1)

    table = _run_twice(paths, run, "image_features-*.parquet")
    expected = duckdb_rows("sf0.01", maintenance.NEWEST_VALID_FEATURES_SQL)
    assert_same_rows(table.read().collect(), expected)
    bad = spark.read.parquet(os.path.join(holder["out"], "quarantine")).count()
    invalid = duckdb_rows(
        "sf0.01",
        "SELECT count(*) FROM image_features WHERE features IS NULL OR len(features) <> 1280 "
        "OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0",
    )[0][0]
    assert bad == invalid


def test_arrivals_survive_restart(spark):
    _, paths = _split_table("image_files", 4)

    def run(source, out, glob):
        return arrivals.run_label_arrivals(spark, source, out, name_glob=glob, max_files_per_trigger=1)

    table = _run_twice(paths, run, "image_files-*.parquet")
    assert_same_rows(table.read().collect(), duckdb_rows("sf0.01", arrivals.STREAM_LABEL_ARRIVALS_SQL))


def test_scaler_statistics_survive_restart(spark):
    _, paths = _split_table("image_features", 4)

    def run(source, out, glob):
        return scaler_stats.run_scaler_statistics(spark, source, out, name_glob=glob, max_files_per_trigger=1)

    table = _run_twice(paths, run, "image_features-*.parquet")
    expected = duckdb_rows("sf0.01", scaler_stats.STREAM_SCALER_STATISTICS_SQL)
    assert_same_rows(table.read().collect(), expected, rel=1e-5, abs_tol=1e-7)


def test_new_image_extraction_matches_batch(spark):
    _, paths = _split_table("image_files", 3)
    weights = spark.read.parquet(os.path.join(data_dir("sf0.01"), "model_weights.parquet"))

    def run(source, out, glob):
        return upserts.run_new_image_extraction(spark, source, weights, out, name_glob=glob, max_files_per_trigger=1)

    table = _run_twice(paths, run, "image_files-*.parquet")
    streamed = {r.path: r for r in current_features(table).collect()}
    batch = {r.path: r for r in extract_image_features(spark, data_dir("sf0.01")).collect()}
    assert set(streamed) == set(batch)
    for path, row in batch.items():
        assert streamed[path].label == row.label
        assert np.allclose(streamed[path].features, row.features, atol=1e-6)


def _as_folder(name: str) -> str:
    """A folder of tables in which ``name`` is stored as a folder of three files."""
    _, paths = _split_table(name, 3)
    tables = tempfile.mkdtemp(prefix="pomona-stream-tables-")
    os.mkdir(os.path.join(tables, f"{name}.parquet"))
    _feed(paths, os.path.join(tables, f"{name}.parquet"))
    return tables


def test_arrivals_of_a_table_stored_as_a_folder(spark):
    found = arrivals.stream_label_arrivals(spark, _as_folder("image_files")).collect()
    assert_same_rows(found, duckdb_rows("sf0.01", arrivals.STREAM_LABEL_ARRIVALS_SQL))


def test_scaler_statistics_of_a_table_stored_as_a_folder(spark):
    found = scaler_stats.stream_scaler_statistics(spark, _as_folder("image_features")).collect()
    expected = duckdb_rows("sf0.01", scaler_stats.STREAM_SCALER_STATISTICS_SQL)
    assert_same_rows(found, expected, rel=1e-5, abs_tol=1e-7)


def test_feature_upserts_of_a_table_stored_as_a_folder(spark):
    found = upserts.stream_upsert_features(spark, _as_folder("image_features")).collect()
    assert_same_rows(found, duckdb_rows("sf0.01", maintenance.NEWEST_VALID_FEATURES_SQL))
