"""Score new feature vectors as they arrive, with a scaler and axes that were fitted once.

The reduced table grows without a refit, so old and new scores can be compared.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.layout import FEATURE_DIM, N_COMPONENTS
from pomona.operators.reduce import Reduction, fit_reduction
from pomona.plans.feature_quality import invalid_feature_rows
from pomona.session import work_dir
from pomona.sinks import BucketedTable
from pomona.sources.features import latest_valid_features, newest_valid_per_path
from pomona.sources.tables import read_table
from pomona.streaming.common import run_available, table_stream

# Vectors extracted from here on arrive as a stream.
DEFAULT_SINCE = "2026-06-01T00:00:00Z"
# Axes with a smaller share of the strongest axis's variance are noise.
LEAST_VARIANCE = 1e-9


def scored_rows(features: DataFrame, reduction: Reduction, dim: int = FEATURE_DIM) -> DataFrame:
    """The newest valid vector of each path as ``path, label, extracted_at, model_tag, pca_features``.

    Axes without variance in the fit score 0.
    """
    alive = reduction.ratios >= LEAST_VARIANCE * reduction.ratios[0]
    steady = replace(reduction, signs=np.where(alive, reduction.signs, 0.0))
    scored = steady.scores(newest_valid_per_path(features, dim))
    return scored.select("path", "label", "extracted_at", "model_tag", F.col("scores").cast("array<float>").alias("pca_features"))


def _newest_scores(rows: DataFrame) -> DataFrame:
    """One row per path: the latest vector's, of equally old ones that of the larger model tag."""
    values = ["label", "extracted_at", "model_tag", "pca_features"]
    order = F.struct("extracted_at", "model_tag", F.xxhash64("label", "pca_features"))
    newest = rows.groupBy("path").agg(F.max_by(F.struct(*values), order).alias("_r"))
    return newest.select("path", *(f"_r.{c}" for c in values))


def start_reduced_table(
    spark: SparkSession, features: DataFrame, out_dir: str, k: int = N_COMPONENTS, dim: int = FEATURE_DIM
) -> BucketedTable:
    """Fit scaler and axes on ``features``, save them in ``out_dir/model``, and score the first reduced table.

    A table that is there already stays as it is.
    """
    table = BucketedTable(spark, f"{out_dir}/table", key="path")
    if table.version() is None:
        reduction = fit_reduction(latest_valid_features(features, dim), k)
        reduction.save(f"{out_dir}/model")
        table.merge(scored_rows(features, reduction, dim), _newest_scores)
    return table


def run_feature_scoring(
    spark: SparkSession,
    source_folder: str,
    out_dir: str,
    name_glob: str = "image_features*.parquet",
    since: str | None = None,
    dim: int = FEATURE_DIM,
    max_files_per_trigger: int | None = None,
) -> BucketedTable:
    """Score the feature rows that have arrived, from ``since`` on, and merge them into the reduced table.

    The saved scaler and axes are loaded at the start and never change. Each
    batch writes its invalid rows, with the reason, to ``out_dir/quarantine``.
    The stream goes on where an earlier run stopped; a batch that was merged
    before the stop is known by its number and not merged again.
    """
    reduction = Reduction.load(spark, f"{out_dir}/model")
    table = BucketedTable(spark, f"{out_dir}/table", key="path")
    schema = spark.read.parquet(f"{source_folder}/{name_glob}").schema
    stream = table_stream(spark, source_folder, name_glob, schema, max_files_per_trigger)
    if since is not None:
        stream = stream.filter(F.col("extracted_at") >= F.lit(since).cast("timestamp"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = table.committed_batch()
        if done is not None and batch_id <= done:
            return
        invalid_feature_rows(batch, dim).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        table.merge(scored_rows(batch, reduction, dim), _newest_scores, batch_id)

    run_available(stream, f"{out_dir}/checkpoint", merge)
    return table


def stream_score_new_features(
    spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE, k: int = N_COMPONENTS, out_dir: str | None = None
) -> DataFrame:
    """The reduced table after scoring all vectors from ``since`` on with axes fitted on the earlier ones.

    Model, table and stream state are kept in ``out_dir`` (a new folder if not
    given), from which a later call goes on.
    """
    out_dir = out_dir or work_dir(spark, "stream_score_new_features")
    features = read_table(spark, tables_dir, "image_features")
    start_reduced_table(spark, features.filter(F.col("extracted_at") < F.lit(since).cast("timestamp")), out_dir, k)
    table = run_feature_scoring(spark, tables_dir, out_dir, "image_features.parquet", since)
    return table.read().select("path", "label", "extracted_at", "pca_features")
