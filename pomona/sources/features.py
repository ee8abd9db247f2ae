"""The feature table: one row per vector a feature-extraction run wrote.

Columns: ``path, label, features array<float>, extracted_at, model_tag``. A
row is *valid* when its vector has exactly the model's width and only finite
values. The reduction uses one vector per path: the valid row with the latest
``extracted_at``. Exact repeats count once; a path whose latest valid rows
disagree is left out, since no single vector can stand for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.vectors import is_valid_vector
from pomona.layout import FEATURE_DIM

FEATURE_COLUMNS = ["path", "label", "features", "extracted_at", "model_tag"]


def row_hash(*cols: str) -> F.Column:
    """64-bit content hash of a row, with null markers so nulls cannot trade places."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def row_digest(*cols: str) -> F.Column:
    """128-bit content digest of a row (two independent 64-bit hashes with null markers)."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b"))


def valid_rows(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Rows whose vector has exactly ``dim`` finite values."""
    return features.filter(is_valid_vector(F.col("features"), dim))


def latest_valid_features(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """One valid vector per path: the latest; paths whose latest rows differ are dropped.

    A single keyed aggregation: ``max_by`` picks the payload at the latest time,
    and the largest and smallest content hashes at that time tell whether the
    latest rows agree. Partial aggregation before the shuffle collapses a path
    with many rows on each map task.
    """
    v = valid_rows(features, dim).withColumn("_h", row_hash("label", "model_tag", "features"))
    agg = v.groupBy("path").agg(
        F.max_by(
            F.struct("label", "features", "extracted_at", "model_tag"),
            F.struct("extracted_at", "_h"),
        ).alias("_v"),
        F.max(F.struct("extracted_at", "_h")).alias("_hi"),
        F.max(F.struct(F.col("extracted_at"), F.bitwise_not("_h").alias("_nh"))).alias("_lo"),
    )
    agree = F.col("_hi._h") == F.bitwise_not(F.col("_lo._nh"))
    return agg.filter(agree).select(
        "path", "_v.label", "_v.features", "_v.extracted_at", "_v.model_tag"
    )


def newest_valid_per_path(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Valid row with the latest ``extracted_at`` per path; ties go to the larger model tag.

    Used when merging batches into a feature table: every path with any valid
    row keeps exactly one.
    """
    v = valid_rows(features, dim).withColumn("_h", row_hash("label", "model_tag", "features"))
    agg = v.groupBy("path").agg(
        F.max_by(
            F.struct("label", "features", "extracted_at", "model_tag"),
            F.struct("extracted_at", "model_tag", "_h"),
        ).alias("_v")
    )
    return agg.select("path", "_v.label", "_v.features", "_v.extracted_at", "_v.model_tag")
