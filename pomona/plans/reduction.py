"""Reduction jobs: scaler, principal axes, variance and component scores."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.vectors import all_finite, array_to_vector, vector_to_array, widen
from pomona.layout import DEFAULT_IMAGE_ROOT, FEATURE_DIM, N_COMPONENTS, TEST, TRAINING
from pomona.operators.reduce import fit_reduction
from pomona.operators.reduce import reconstruction_error as residual
from pomona.plans.store_sql import VALID_ELEMENTS
from pomona.sources.store import under_split
from pomona.sources.features import latest_valid_features
from pomona.sources.tables import read_table


def embeddings_component_scores(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Principal-component scores of the shared ``embeddings`` table, in wide form.

    Rows with a null vector, a non-finite element or a width other than the
    table's most common width are left out; the rest are standardised and
    projected on ``k`` signed axes. Output: ``vec_id, label, f_0 .. f_{k-1}``.
    """
    emb = read_table(spark, tables_dir, "embeddings")
    sized = emb.filter(F.col("embedding").isNotNull()).withColumn("_n", F.size("embedding"))
    common = (
        sized.groupBy("_n").count().orderBy(F.desc("count"), F.asc("_n")).limit(1)
    )
    kept = sized.join(F.broadcast(common.select("_n")), "_n").filter(
        F.coalesce(all_finite(F.col("embedding")), F.lit(False))
    )
    red = fit_reduction(kept, k, features_col="embedding")
    scored = red.scores(kept, features_col="embedding")
    return scored.select("vec_id", "label", *widen(F.col("scores"), k))


# ---------------------------------------------------------------- image features


def valid_features(spark: SparkSession, tables_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """One valid vector per path (the latest) from the stored feature table."""
    return latest_valid_features(read_table(spark, tables_dir, "image_features"), dim)


def fit_on_valid(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS, rows: DataFrame | None = None):
    """Valid rows (persisted, so the fit and the scoring share one aggregation) and the fit."""
    valid = rows if rows is not None else valid_features(spark, tables_dir)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    return valid, fit_reduction(valid, k)


def fit_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension mean and sample deviation of the valid vectors: ``dim, mean, std``.

    One ``Summarizer`` pass (a single distributed aggregation) whose result is
    exploded into rows inside Spark.
    """
    valid = valid_features(spark, tables_dir)
    summary = valid.select(
        Summarizer.metrics("mean", "std", "count").summary(array_to_vector(F.col("features"))).alias("s")
    )
    arrays = summary.select(
        vector_to_array(F.col("s.mean")).alias("mean"),
        vector_to_array(F.col("s.std")).alias("std"),
        F.col("s.count").alias("n"),
    )
    return arrays.select(F.posexplode(F.arrays_zip("mean", "std")).alias("dim", "v"), "n").select(
        F.col("dim").cast("int"),
        F.col("v.mean").alias("mean"),
        F.when(F.col("n") > 1, F.coalesce(F.col("v.std"), F.lit(0.0))).otherwise(0.0).alias("std"),
    )


def feature_dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension over valid vectors: min, max, mean, share of zeros, constant flag."""
    valid = valid_features(spark, tables_dir)
    summary = valid.select(
        Summarizer.metrics("min", "max", "mean", "numNonZeros", "count")
        .summary(array_to_vector(F.col("features")))
        .alias("s")
    )
    arrays = summary.select(
        F.arrays_zip(
            vector_to_array(F.col("s.min")).alias("min"),
            vector_to_array(F.col("s.max")).alias("max"),
            vector_to_array(F.col("s.mean")).alias("mean"),
            vector_to_array(F.col("s.numNonZeros")).alias("nnz"),
        ).alias("z"),
        F.col("s.count").alias("n"),
    )
    per_dim = arrays.select(F.posexplode("z").alias("dim", "v"), "n")
    return per_dim.select(
        F.col("dim").cast("int"),
        F.col("v.min").alias("min"),
        F.col("v.max").alias("max"),
        F.col("v.mean").alias("mean"),
        (1.0 - F.col("v.nnz") / F.col("n")).alias("zero_share"),
        (F.col("v.min") == F.col("v.max")).alias("constant"),
    )


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid vector standardised per dimension: ``path, label, scaled``."""
    valid = valid_features(spark, tables_dir)
    vec = valid.withColumn("_vec", array_to_vector(F.col("features"))).persist()
    model = StandardScaler(inputCol="_vec", outputCol="_scaled", withMean=True, withStd=True).fit(vec)
    return model.transform(vec).select("path", "label", vector_to_array(F.col("_scaled")).alias("scaled"))


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance of the standardised valid vectors for every pair i <= j.

    For standardised data this is the Pearson correlation; constant dimensions
    give 0. The width x width matrix is computed by Spark ML's distributed
    correlation (a tree aggregation), so its size depends on the width only;
    it is turned back into rows as one array per dimension.
    """
    valid = valid_features(spark, tables_dir)
    vec = valid.select(array_to_vector(F.col("features")).alias("v"))
    matrix = Correlation.corr(vec, "v").head()[0].toArray()
    matrix = np.nan_to_num(matrix, nan=0.0)
    extent = vec.select(Summarizer.metrics("min", "max").summary(F.col("v")).alias("m")).select("m.min", "m.max").head()
    constant = extent["min"].toArray() == extent["max"].toArray()
    matrix[constant, constant] = 0.0
    rows = [(i, matrix[i, i:].tolist()) for i in range(matrix.shape[0])]
    per_dim = spark.createDataFrame(rows, "dim_i int, v array<double>")
    return per_dim.select("dim_i", F.posexplode("v").alias("off", "cov")).select(
        "dim_i", (F.col("dim_i") + F.col("off")).cast("int").alias("dim_j"), "cov"
    )


def fit_principal_axes(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Loadings of the ``k`` signed principal axes: ``component, dim, loading``."""
    valid, red = fit_on_valid(spark, tables_dir, k)
    valid.unpersist()
    return red.loadings_table(spark)


def explained_variance(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Each component's share of the total variance: ``component, ratio``."""
    valid, red = fit_on_valid(spark, tables_dir, k)
    valid.unpersist()
    return red.variance_table(spark)


def cumulative_variance(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Ratios with their running total and the kept percentage to two decimals."""
    valid, red = fit_on_valid(spark, tables_dir, k)
    valid.unpersist()
    ratios = red.variance_table(spark)
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ratios.withColumn("cumulative", F.sum("ratio").over(running)).withColumn(
        "kept_pct", F.round(F.col("cumulative") * 100.0, 2)
    )


def components_for_variance(
    spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (0.80, 0.90, 0.95)
) -> DataFrame:
    """Smallest number of components whose cumulative ratio reaches each threshold."""
    valid = valid_features(spark, tables_dir)
    red = fit_reduction(valid, FEATURE_DIM)
    cumulative = np.cumsum(red.ratios)
    rows = []
    for t in thresholds:
        k = int(np.searchsorted(cumulative, t - 1e-12)) + 1
        k = min(k, len(cumulative))
        rows.append((float(t), k, float(cumulative[k - 1])))
    return spark.createDataFrame(rows, "threshold double, k int, cumulative double")


def run_summary(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """One row: valid images, classes (null counts), widths and variance kept (percent)."""
    valid, red = fit_on_valid(spark, tables_dir, k)
    classes = valid.select("label").distinct().agg(F.count("*").alias("classes"))
    pct = round(float(np.sum(red.ratios)) * 100.0, 2)
    return classes.select(
        F.lit(red.n_rows).cast("bigint").alias("images"),
        "classes",
        F.lit(red.dim).cast("int").alias("original_dim"),
        F.lit(red.k).cast("int").alias("pca_dim"),
        F.lit(pct).cast("double").alias("variance_pct"),
    )


def component_scores(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS, keep_scaled: bool = False) -> DataFrame:
    """Valid rows with their ``k`` component scores: ``path, label, scores`` (array<double>)."""
    valid, red = fit_on_valid(spark, tables_dir, k)
    cols = ["path", "label", "scores"] + (["scaled"] if keep_scaled else [])
    return red.scores(valid, keep_scaled=keep_scaled).select(*cols)


def reduced_rows(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """The reduced table: ``path, label, pca_features`` (array<float>)."""
    return component_scores(spark, tables_dir, k).select(
        "path", "label", F.col("scores").cast("array<float>").alias("pca_features")
    )


def component_score_stats(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Mean, sample deviation, min and max of each component's scores (one Summarizer pass)."""
    scored = component_scores(spark, tables_dir, k)
    summary = scored.select(
        Summarizer.metrics("mean", "std", "min", "max").summary(array_to_vector(F.col("scores"))).alias("s")
    )
    z = summary.select(
        F.arrays_zip(
            vector_to_array(F.col("s.mean")).alias("mean"),
            vector_to_array(F.col("s.std")).alias("std"),
            vector_to_array(F.col("s.min")).alias("min"),
            vector_to_array(F.col("s.max")).alias("max"),
        ).alias("z")
    )
    return z.select(F.posexplode("z").alias("component", "v")).select(
        F.col("component").cast("int"), "v.mean", "v.std", "v.min", "v.max"
    )


def reconstruction_error(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Per valid path: squared length of the standardised row outside the span of the axes."""
    scored = component_scores(spark, tables_dir, k, keep_scaled=True)
    return scored.select("path", "label", residual(scored).alias("error"))


def reconstruction_outliers(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS, n: int = 100) -> DataFrame:
    """The ``n`` valid paths with the largest reconstruction error, ranked (ties by path)."""
    errors = reconstruction_error(spark, tables_dir, k)
    top = errors.orderBy(F.desc("error"), F.asc("path")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("error"), F.asc("path")))
    return top.select(rank.cast("int").alias("rank"), "path", "label", "error")


def label_centroids(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Per label (null is a group): image count and mean score vector."""
    scored = component_scores(spark, tables_dir, k)
    agg = scored.groupBy("label").agg(
        F.count("*").alias("images"),
        Summarizer.mean(array_to_vector(F.col("scores"))).alias("_c"),
    )
    return agg.select("label", "images", vector_to_array(F.col("_c")).alias("centroid"))


def sample_reduced_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` reduced rows with the smallest paths (a repeatable sample)."""
    return reduced_rows(spark, tables_dir).orderBy("path").limit(n)


def project_test_split(
    spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT, k: int = N_COMPONENTS
) -> DataFrame:
    """Fit scaler and axes on training rows only, then score the test rows."""
    valid = valid_features(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train = valid.filter(under_split(root, TRAINING))
    test = valid.filter(under_split(root, TEST))
    red = fit_reduction(train, k)
    return red.scores(test).select("path", "label", F.col("scores").cast("array<float>").alias("pca_features"))


# ---------------------------------------------------------------- result SQL

FIT_FEATURE_SCALER_SQL = f"""WITH {VALID_ELEMENTS}
SELECT dim::INT AS dim, avg(v) AS mean, coalesce(stddev_samp(v), 0.0) AS std FROM elements GROUP BY dim"""

FEATURE_DIMENSION_STATS_SQL = f"""WITH {VALID_ELEMENTS}
SELECT dim::INT AS dim, min(v) AS min, max(v) AS max, avg(v) AS mean,
  avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS zero_share, min(v) = max(v) AS constant
FROM elements GROUP BY dim"""


def approx_feature_quantiles(
    spark: SparkSession,
    tables_dir: str,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every dimension over valid vectors.

    Elements are exploded to ``(dim, value)`` and summarised by
    ``percentile_approx`` (a mergeable quantile sketch built per partition
    before the shuffle); every reported value is one of the data values, with
    rank error at most ``1 / accuracy`` of the row count.
    """
    valid = valid_features(spark, tables_dir)
    cells = valid.select(F.posexplode("features").alias("dim", "v"))
    q = cells.groupBy("dim").agg(F.percentile_approx("v", list(probabilities), accuracy).alias("q"))
    names = ["q50", "q90", "q99"] if len(probabilities) == 3 else [f"q{i}" for i in range(len(probabilities))]
    return q.select(
        F.col("dim").cast("int").alias("dim"),
        *[F.col("q").getItem(i).cast("float").alias(n) for i, n in enumerate(names)],
    )


def principal_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the principal angles between the column spans of two orthonormal bases."""
    return np.clip(np.linalg.svd(a.T @ b, compute_uv=False), 0.0, 1.0)


def subspace_stability(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Split-half check of the principal axes.

    The valid vectors are split in two by a hash of the path; scaler and axes
    are fitted on each half, and the cosines of the principal angles between
    the two k-dimensional subspaces are reported in decreasing order (1 means
    a direction both halves share), with each axis's own alignment
    ``|a_c . b_c|``.
    """
    valid = valid_features(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    half = F.pmod(F.xxhash64("path"), F.lit(2))
    fits = [fit_reduction(valid.filter(half == h), k) for h in (0, 1)]
    a, b = fits[0].loadings, fits[1].loadings
    cosines = principal_cosines(a, b)
    aligned = np.abs((a * b).sum(axis=0))
    valid.unpersist()
    rows = [(c, float(cosines[c]), float(aligned[c])) for c in range(k)]
    return spark.createDataFrame(rows, "component int, cosine double, axis_alignment double")
