"""Writers: legacy list layout, single CSV part with header, snapshot versions, batch-size independence."""

from __future__ import annotations

import glob
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pomona import sinks
from pomona.operators.backbone import GridProjectionBackbone, broadcast_model, featurize_images
from tests.imagegen import png_bytes


def _frame(spark):
    rows = [(f"p{i}", f"L{i % 3}" if i % 4 else None, [float(i), float(-i), 0.5]) for i in range(10)]
    return spark.createDataFrame(rows, "path string, label string, pca_features array<float>")


def test_legacy_list_layout(spark):
    out = tempfile.mkdtemp(prefix="pomona-sink-")
    before = spark.conf.get("spark.sql.parquet.writeLegacyFormat")
    sinks.write_reduced(_frame(spark), f"{out}/legacy", legacy=True)
    sinks.write_reduced(_frame(spark), f"{out}/standard", legacy=False)
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == before
    legacy = pq.ParquetFile(glob.glob(f"{out}/legacy/*.parquet")[0]).schema
    standard = pq.ParquetFile(glob.glob(f"{out}/standard/*.parquet")[0]).schema
    assert "bag" in str(legacy) and "bag" not in str(standard)
    back = spark.read.parquet(f"{out}/legacy").orderBy("path").collect()
    assert [list(r.pca_features) for r in back] == [list(r.pca_features) for r in _frame(spark).orderBy("path").collect()]


def test_single_csv_with_header_round_trip(spark):
    out = tempfile.mkdtemp(prefix="pomona-csv-")
    wide = sinks.wide_components(_frame(spark).repartition(4), 3)
    for _ in range(2):
        sinks.write_single_csv(wide, f"{out}/csv")
    parts = glob.glob(f"{out}/csv/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert fh.readline().strip() == "label,f_0,f_1,f_2"
    back = sinks.read_csv_export(spark, f"{out}/csv", 3).collect()
    assert sorted((r.label or "", r.f_0) for r in back) == sorted((r.label or "", r.f_0) for r in wide.collect())


def test_snapshot_versions(spark):
    table = sinks.SnapshotTable(spark, tempfile.mkdtemp(prefix="pomona-snap-"))
    assert table.version() is None
    table.commit(_frame(spark))
    table.commit(_frame(spark).filter(F.col("label").isNotNull()))
    assert table.version() == 2
    assert table.read().count() == 7


def test_features_do_not_depend_on_batch_size(spark):
    rng = np.random.default_rng(4)
    rows = [(f"i{i}", "x", bytearray(png_bytes(rng.integers(0, 256, (20 + i, 17, 3), dtype=np.uint8)))) for i in range(9)]
    df = spark.createDataFrame(rows, "path string, label string, content binary")
    model = broadcast_model(spark, GridProjectionBackbone(grid_proj=rng.normal(size=(48, 16)), input_size=32))
    a = {r.path: r.features for r in featurize_images(df, model, model_batch=1).collect()}
    b = {r.path: r.features for r in featurize_images(df.repartition(3), model, model_batch=4).collect()}
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k]) for k in a)


def test_bucketed_merge_rewrites_only_touched_buckets(spark):
    table = sinks.BucketedTable(spark, tempfile.mkdtemp(prefix="pomona-buckets-"), key="path", buckets=8)
    rows = spark.createDataFrame([(f"p{i:03d}", i) for i in range(200)], "path string, v int")

    def keep_max(df):
        return df.groupBy("path").agg(F.max("v").alias("v"))

    table.merge(rows, keep_max)
    before = table._paths()
    batch = spark.createDataFrame([("p007", 1000), ("new", 5)], "path string, v int")
    table.merge(batch, keep_max, batch_id=0)
    after = table._paths()
    touched = {r[0] for r in batch.select(table.bucket_of()).collect()}
    changed = {p.rsplit("=", 1)[1] for p in set(after) - set(before)}
    assert changed == {str(b) for b in touched}
    assert len(after) == len(before) + (1 if len(after) > len(before) else 0)
    got = {r.path: r.v for r in table.read().collect()}
    assert len(got) == 201 and got["p007"] == 1000 and got["new"] == 5
    assert table.merge(batch, keep_max, batch_id=0) is False


def test_csv_in_several_parts(spark):
    out = tempfile.mkdtemp(prefix="pomona-csv-parts-")
    wide = sinks.wide_components(_frame(spark), 3)
    sinks.write_single_csv(wide, f"{out}/csv", parts=3)
    parts = [p for p in glob.glob(f"{out}/csv/part-*.csv") if open(p).read().strip()]
    assert len(parts) == 3
    assert sinks.read_csv_export(spark, f"{out}/csv", 3).count() == 10
