"""Continuous merges into feature tables keyed by image path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import file_name, matches_glob
from pomona.layout import DEFAULT_IMAGE_ROOT, FEATURE_DIM, IMAGE_GLOB, TRAINING
from pomona.operators.backbone import broadcast_model, featurize_images, load_grid_backbone
from pomona.plans.feature_quality import invalid_feature_rows
from pomona.session import work_dir
from pomona.sinks import BucketedTable, write_parquet
from pomona.sources.features import FEATURE_COLUMNS, newest_valid_per_path, valid_rows
from pomona.sources.store import current_versions, under_root, under_split, with_label
from pomona.sources.tables import read_table
from pomona.streaming.common import run_available, table_stream


def run_feature_upserts(
    spark: SparkSession, source_folder: str, out_dir: str, name_glob: str = "image_features*.parquet",
    dim: int = FEATURE_DIM, max_files_per_trigger: int | None = None, buckets: int = 64,
) -> BucketedTable:
    """Merge arriving feature rows into a path-keyed table; invalid rows go to quarantine.

    Each micro-batch appends its invalid rows (with reason) to
    ``out_dir/quarantine`` and rewrites the table buckets its valid rows
    touch: per path the valid row with the latest ``extracted_at`` (ties:
    larger model tag). A replayed batch is recognised by its id and skipped.
    """
    schema = spark.read.parquet(f"{source_folder}/{name_glob}").schema
    stream = table_stream(spark, source_folder, name_glob, schema, max_files_per_trigger)
    table = BucketedTable(spark, f"{out_dir}/table", key="path", buckets=buckets)
    quarantine = f"{out_dir}/quarantine"

    def newest(rows: DataFrame) -> DataFrame:
        return newest_valid_per_path(rows, dim)

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = table.committed_batch()
        if done is not None and batch_id <= done:
            return
        bad = invalid_feature_rows(batch, dim)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        table.merge(valid_rows(batch.select(*FEATURE_COLUMNS), dim), newest, batch_id)

    run_available(stream, f"{out_dir}/checkpoint", merge)
    return table


def stream_upsert_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path-keyed feature table after streaming every stored feature row."""
    out = work_dir(spark, "stream_upsert_features")
    return run_feature_upserts(spark, tables_dir, out, name_glob="image_features.parquet").read()


def run_new_image_extraction(
    spark: SparkSession,
    source_folder: str,
    weights: DataFrame,
    out_dir: str,
    name_glob: str = "image_files*.parquet",
    root: str = DEFAULT_IMAGE_ROOT,
    split: str = TRAINING,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> BucketedTable:
    """Featurise arriving image files, keeping one row per path for its newest version.

    The table keeps every path's newest version seen, with ``features`` null
    and a ``reason`` when that version does not decode; a version older than
    the one recorded is ignored, and a version already recorded is not
    featurised again. Only the table buckets a batch touches are read and
    rewritten. Readers use :func:`current_features`.
    """
    schema = spark.read.parquet(f"{source_folder}/{name_glob}").schema
    stream = table_stream(spark, source_folder, name_glob, schema, max_files_per_trigger)
    # Empty files stay in: one that replaces an image must also replace its features.
    rule = under_root(root) & under_split(root, split) & matches_glob(file_name(F.col("path")), IMAGE_GLOB)
    listed = stream.filter(rule)
    table = BucketedTable(spark, f"{out_dir}/table", key="path", buckets=buckets)
    model = broadcast_model(spark, load_grid_backbone(weights))
    cols = ["path", "label", "features", "modification_time", "reason"]

    def latest(rows: DataFrame) -> DataFrame:
        picked = rows.groupBy("path").agg(
            F.max_by(F.struct(*cols[1:]), F.col("modification_time")).alias("_r")
        )
        return picked.select("path", *[f"_r.{c}" for c in cols[1:]])

    def extract(batch: DataFrame, batch_id: int) -> None:
        done = table.committed_batch()
        if done is not None and batch_id <= done:
            return
        newest = current_versions(batch, ("length", "content"))
        touched = [r[0] for r in newest.select(table.bucket_of()).distinct().collect()]
        current = table.read(touched)
        if current is not None:
            seen = current.select("path", F.col("modification_time").alias("_seen"))
            newest = newest.join(seen, "path", "left").filter(
                F.col("_seen").isNull() | (F.col("modification_time") > F.col("_seen"))
            )
        fresh = featurize_images(
            with_label(newest), model, passthrough=("path", "label", "modification_time"), keep_failures=True
        )
        staged = f"{out_dir}/_batches/{batch_id}"
        write_parquet(fresh, staged)
        table.merge(spark.read.parquet(staged).select(*cols), latest, batch_id)

    run_available(listed, f"{out_dir}/checkpoint", extract)
    return table


def current_features(table: BucketedTable) -> DataFrame:
    """Rows whose newest version decoded: ``path, label, features, modification_time``."""
    rows = table.read()
    if rows is None:
        return table.spark.createDataFrame([], "path string, label string, features array<float>, modification_time timestamp")
    return rows.filter(F.col("features").isNotNull()).select(
        "path", "label", "features", "modification_time"
    )


def stream_extract_new_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows after streaming the stored files table through extraction."""
    out = work_dir(spark, "stream_extract_new_images")
    weights = read_table(spark, tables_dir, "model_weights")
    table = run_new_image_extraction(spark, tables_dir, weights, out, name_glob="image_files.parquet")
    return current_features(table)
