"""Physical plans: pushed filters, pruned columns, no Python in the reduction, one inference pass."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pomona.operators.backbone import broadcast_model, featurize_images, load_grid_backbone
from pomona.operators.reduce import fit_reduction
from pomona.plans import inventory
from pomona.session import scoped_conf
from pomona.sources.features import latest_valid_features
from pomona.sources.store import listed_files
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metadata_jobs_never_read_content(spark):
    folder = data_dir("sf0.01")
    for job in (inventory.scan_image_files, inventory.file_inventory, inventory.label_distribution,
                inventory.skipped_files_report, inventory.count_distinct_labels):
        plan = _plan(job(spark, folder))
        assert "content" not in plan, job.__name__


def test_split_prefix_reaches_the_scan(spark):
    files = spark.read.parquet(os.path.join(data_dir("sf0.01"), "image_files.parquet"))
    plan = _plan(listed_files(files, split="Test"))
    assert "StringStartsWith(path," in plan and "/Test/" in plan


def test_reduction_runs_in_the_jvm(spark):
    feats = spark.read.parquet(os.path.join(data_dir("sf0.01"), "image_features.parquet"))
    valid = latest_valid_features(feats)
    red = fit_reduction(valid, 5)
    plan = _plan(red.scores(valid, keep_scaled=True))
    assert not any(node in plan for node in PYTHON_NODES)


def test_one_inference_pass(spark):
    folder = data_dir("sf0.01")
    files = spark.read.parquet(os.path.join(folder, "image_files.parquet"))
    model = broadcast_model(spark, load_grid_backbone(spark.read.parquet(os.path.join(folder, "model_weights.parquet"))))
    staged = featurize_images(listed_files(files, with_content=True), model, keep_failures=True)
    assert _plan(staged).count("MapInArrow") == 1
    out = tempfile.mkdtemp(prefix="pomona-plan-")
    staged.write.parquet(f"{out}/staged")
    back = spark.read.parquet(f"{out}/staged")
    assert "MapInArrow" not in _plan(back.filter(F.col("reason").isNull()))


def test_leakage_scans_each_split_by_prefix(spark):
    plan = _plan(inventory.train_test_leakage(spark, data_dir("sf0.01")))
    assert "StringStartsWith(path,s3a://img-lake-q7/fruit-dataset/fruit-images/Test/)" in plan
    assert "StringStartsWith(path,s3a://img-lake-q7/fruit-dataset/fruit-images/Training/)" in plan


def test_reconciliation_joins_on_the_aggregation_partitioning(spark):
    df = inventory.listing_reconciliation(spark, data_dir("sf0.01"))
    executed = _plan(df)
    assert executed.count("Exchange hashpartitioning") <= 2


def test_image_bytes_move_once_at_most(spark):
    files = spark.read.parquet(os.path.join(data_dir("sf0.01"), "image_files.parquet"))

    def moves(df) -> int:
        details = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        return sum("Exchange" in part.split("\n")[0] and "content#" in part for part in details.split("\n\n"))

    assert moves(listed_files(files, with_content=True)) == 0
    assert moves(listed_files(files, with_content=True, partitions=7)) == 1
    with scoped_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert moves(listed_files(files, with_content=True)) == 1
        assert moves(listed_files(files, with_content=True, partitions=7)) == 1
