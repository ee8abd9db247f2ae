"""Fit the reduction again on a grown feature table without making stored scores useless."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona import sinks
from pomona.functions.vectors import array_to_vector, euclidean
from pomona.layout import N_COMPONENTS
from pomona.operators.reduce import Reduction, fit_reduction
from pomona.session import work_dir
from pomona.sources.features import latest_valid_features
from pomona.sources.tables import read_table

# Vectors extracted before this time were there when the old reduction was fitted.
DEFAULT_REFIT_TIME = "2026-06-01T00:00:00Z"


def closest_rotation(pairs: DataFrame, k: int) -> np.ndarray:
    """The orthogonal matrix that brings the ``new`` scores of all rows closest to their ``old`` ones.

    It follows from the k x k matrix of products of new and old scores, which
    Spark sums up over the rows.
    """
    products = F.flatten(F.transform("new", lambda a: F.transform("old", lambda b: a * b)))
    mean = pairs.select(Summarizer.mean(array_to_vector(products)).alias("mean")).first()["mean"]
    left, _, right = np.linalg.svd(mean.toArray().reshape(k, k))
    return left @ right


def refit_aligned(old_rows: DataFrame, rows: DataFrame, out_dir: str, k: int = N_COMPONENTS) -> Reduction:
    """Fit on ``rows``, turn the axes towards those fitted on ``old_rows``, and write both reduction and report.

    ``out_dir`` gets ``reduction``, to score later images with, and
    ``movement``: how many old rows there are, and the mean and largest
    distance between their old scores and their turned new ones.
    """
    old_rows = old_rows.persist(StorageLevel.MEMORY_AND_DISK)
    before = fit_reduction(old_rows, k).without_flat_axes()
    after = fit_reduction(rows, k).without_flat_axes()
    pairs = lambda fit: fit.scores(before.scores(old_rows).withColumnRenamed("scores", "old")).withColumnRenamed("scores", "new")
    turned = after.turned(closest_rotation(pairs(after), k))
    turned.save(f"{out_dir}/reduction")
    moved = pairs(turned).select(euclidean(F.col("old"), F.col("new")).alias("distance"))
    report = moved.agg(F.count("*").alias("images"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance"))
    sinks.write_parquet(report, f"{out_dir}/movement")
    old_rows.unpersist()
    return turned


def refit_aligned_components(
    spark: SparkSession, tables_dir: str, refit_time: str = DEFAULT_REFIT_TIME, k: int = N_COMPONENTS, out_dir: str | None = None
) -> DataFrame:
    """Scores of every image by a reduction fitted on the whole feature table, comparable with older scores.

    The axes are turned towards those fitted on the vectors from before
    ``refit_time``. Distances between images stay those of the new fit.
    ``out_dir`` (by default a new folder) gets ``reduced``, the returned
    ``path, label, pca_features``, and what :func:`refit_aligned` writes.
    """
    out_dir = out_dir or work_dir(spark, "refit_aligned_components")
    features = read_table(spark, tables_dir, "image_features")
    old_rows = latest_valid_features(features.filter(F.col("extracted_at") < F.lit(refit_time).cast("timestamp")))
    rows = latest_valid_features(features).persist(StorageLevel.MEMORY_AND_DISK)
    turned = refit_aligned(old_rows, rows, out_dir, k)
    scored = turned.scores(rows).withColumn("pca_features", F.col("scores").cast("array<float>"))
    reduced = sinks.write_reduced(scored, f"{out_dir}/reduced")
    rows.unpersist()
    return spark.read.parquet(reduced)
