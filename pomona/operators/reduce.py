"""Standardisation and principal components with Spark ML.

Fitting follows the classic recipe: a ``StandardScaler`` with mean and
sample deviation (a deviation of 0 scales to 0), then principal axes of the
scaled vectors. Both fits are distributed aggregations whose results are
bounded by the vector width, not by the row count: the scaler keeps two vectors
and the axes a width x width covariance. The driver decomposes it with a
symmetric solver, which takes a fraction of the time of ``PCA``'s general one,
and stores the axes as a ``PCAModel``, so that projection stays inside the JVM.

Eigenvector signs are arbitrary, so each axis is signed to make its
largest-magnitude loading positive (ties within 1e-9 go to the lowest
dimension). The sign is applied by an ``ElementwiseProduct`` stage after
``PCAModel``, keeping projection inside the JVM.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, PCAModel, StandardScaler, StandardScalerModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pomona.functions.vectors import array_to_vector, vector_to_array
from pomona.session import work_dir

SIGN_TIE = 1e-9
# An axis below this share of the strongest one's variance holds rounding noise only.
FLAT_AXIS = 1e-9


class ReductionInputError(ValueError):
    """The rows cannot be standardised and reduced (too few rows, constant data, bad k)."""


def axis_signs(loadings: np.ndarray, tie: float = SIGN_TIE) -> np.ndarray:
    """+1/-1 per column so that the largest-magnitude loading of each column is positive."""
    signs = np.ones(loadings.shape[1])
    for c in range(loadings.shape[1]):
        col = loadings[:, c]
        mags = np.abs(col)
        first = int(np.argmax(mags >= mags.max() - tie))
        if col[first] < 0:
            signs[c] = -1.0
    return signs


@dataclass
class Reduction:
    """A fitted scaler plus signed principal axes."""

    scaler: StandardScalerModel
    pca: PCAModel
    signs: np.ndarray
    ratios: np.ndarray
    n_rows: int
    input_col: str = "_vec"

    @property
    def k(self) -> int:
        return len(self.signs)

    @property
    def dim(self) -> int:
        return len(self.scaler.mean)

    @property
    def loadings(self) -> np.ndarray:
        """(dim, k) matrix of signed axes."""
        return self.pca.pc.toArray() * self.signs[None, :]

    @property
    def eigenvalues(self) -> np.ndarray:
        """Covariance eigenvalues of the kept axes: ratio times the trace."""
        return self.ratios * self.trace

    @property
    def trace(self) -> float:
        """Total variance of the standardised rows: the number of non-constant dimensions."""
        return float(np.count_nonzero(self.scaler.std.toArray() > 0))

    def model(self, scaled_col: str = "_scaled", output_col: str = "_scores") -> PipelineModel:
        """Scaler, projection and sign flip as one pipeline model."""
        self.scaler.setInputCol(self.input_col).setOutputCol(scaled_col)
        self.pca.setInputCol(scaled_col).setOutputCol("_raw_scores")
        flip = ElementwiseProduct(
            scalingVec=DenseVector(self.signs), inputCol="_raw_scores", outputCol=output_col
        )
        return PipelineModel(stages=[self.scaler, self.pca, flip])

    def scores(self, df: DataFrame, features_col: str = "features", keep_scaled: bool = False) -> DataFrame:
        """Add ``scores`` (array<double>, k values) and optionally ``scaled`` (array<double>)."""
        vec = df.withColumn(self.input_col, array_to_vector(F.col(features_col)))
        out = self.model().transform(vec)
        out = out.withColumn("scores", vector_to_array(F.col("_scores")))
        if keep_scaled:
            out = out.withColumn("scaled", vector_to_array(F.col("_scaled")))
        return out.drop(self.input_col, "_scaled", "_raw_scores", "_scores")

    def without_flat_axes(self) -> Reduction:
        """The same reduction, with scores of 0 on axes along which the fitted rows don't vary."""
        return replace(self, signs=np.where(self.ratios < FLAT_AXIS * self.ratios[0], 0.0, self.signs))

    def turned(self, rotation: np.ndarray) -> Reduction:
        """A reduction whose scores are this one's times an orthogonal k x k matrix."""
        ratios = self.ratios @ rotation**2
        axes = stored_axes(SparkSession.active(), self.loadings @ rotation, ratios)
        return replace(self, pca=axes, signs=np.ones(self.k), ratios=ratios)

    def save(self, path: str) -> None:
        """Store the fitted models below ``path``, for :meth:`load`."""
        self.scaler.save(f"{path}/scaler")
        self.pca.save(f"{path}/axes")
        row = [(self.signs.tolist(), self.ratios.tolist(), self.n_rows)]
        fit = SparkSession.active().createDataFrame(row, "signs array<double>, ratios array<double>, n_rows bigint")
        fit.write.parquet(f"{path}/fit")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Reduction:
        """A stored reduction."""
        fit = spark.read.parquet(f"{path}/fit").first()
        scaler, pca = StandardScalerModel.load(f"{path}/scaler"), PCAModel.load(f"{path}/axes")
        return cls(scaler, pca, np.array(fit.signs), np.array(fit.ratios), fit.n_rows)

    def scaler_table(self, spark: SparkSession) -> DataFrame:
        """``dim, mean, std`` per input dimension."""
        one = spark.createDataFrame(
            [(self.scaler.mean.toArray().tolist(), self.scaler.std.toArray().tolist())],
            "mean array<double>, std array<double>",
        )
        return one.select(F.posexplode(F.arrays_zip("mean", "std")).alias("dim", "s")).select(
            F.col("dim").cast("int"), F.col("s.mean").alias("mean"), F.col("s.std").alias("std")
        )

    def loadings_table(self, spark: SparkSession) -> DataFrame:
        """``component, dim, loading`` for every kept axis."""
        cols = self.loadings.T.tolist()
        one = spark.createDataFrame([(cols,)], "axes array<array<double>>")
        return (
            one.select(F.posexplode("axes").alias("component", "axis"))
            .select("component", F.posexplode("axis").alias("dim", "loading"))
            .select(F.col("component").cast("int"), F.col("dim").cast("int"), "loading")
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """``component, ratio``: each axis's share of the total variance."""
        one = spark.createDataFrame([(self.ratios.tolist(),)], "r array<double>")
        return one.select(F.posexplode("r").alias("component", "ratio")).select(
            F.col("component").cast("int"), "ratio"
        )


def stored_axes(spark: SparkSession, loadings: np.ndarray, ratios: np.ndarray) -> PCAModel:
    """A ``PCAModel`` with the given axes (width x k), loaded from a folder in Spark's format for it."""
    path = work_dir(spark, "axes")
    schema = StructType([StructField("pc", MatrixUDT()), StructField("explainedVariance", VectorUDT())])
    axes = DenseMatrix(*loadings.shape, loadings.ravel(order="F"))
    spark.createDataFrame([(axes, DenseVector(ratios))], schema).coalesce(1).write.parquet(f"{path}/data")
    about = {
        "class": "org.apache.spark.ml.feature.PCAModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"PCA_{uuid.uuid4().hex[:12]}",
        "paramMap": {"k": len(ratios)},
        "defaultParamMap": {},
    }
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return PCAModel.load(path)


def principal_axes(scaled: DataFrame, column: str, k: int, constant: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(width x k) axes of standardised vectors, strongest first, and their shares of the variance.

    ``constant`` marks the dimensions without variance.
    """
    covariance = Correlation.corr(scaled, column).head()[0].toArray()
    covariance[constant, :] = covariance[:, constant] = 0.0
    values, axes = np.linalg.eigh(covariance)
    values = np.maximum(values[::-1], 0.0)
    return axes[:, ::-1][:, :k], values[:k] / values.sum()


def fit_reduction(df: DataFrame, k: int, features_col: str = "features") -> Reduction:
    """Fit scaler and ``k`` signed principal axes on an array column.

    The input must already be valid (equal lengths, finite values). Raises
    :class:`ReductionInputError` for fewer than two rows, all-constant data or
    ``k`` above the width. An input the caller already persisted is read as
    is; otherwise the vectors are persisted for the duration of the fit.
    """
    cached = df.storageLevel.useMemory or df.storageLevel.useDisk
    vec = df.select(array_to_vector(F.col(features_col)).alias("_vec"))
    if not cached:
        vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = vec.count()
        if n < 2:
            raise ReductionInputError(f"needs at least two rows, got {n}")
        scaler = StandardScaler(inputCol="_vec", outputCol="_scaled", withMean=True, withStd=True).fit(vec)
        dim = len(scaler.mean)
        if k < 1 or k > dim:
            raise ReductionInputError(f"k={k} must lie in 1..{dim}")
        constant = scaler.std.toArray() == 0
        if constant.all():
            raise ReductionInputError("every dimension is constant")
        axes, ratios = principal_axes(scaler.transform(vec), "_scaled", k, constant)
        pca = stored_axes(df.sparkSession, axes, ratios)
        return Reduction(scaler=scaler, pca=pca, signs=axis_signs(axes), ratios=ratios, n_rows=n)
    finally:
        if not cached:
            vec.unpersist()


def reconstruction_error(scored: DataFrame) -> F.Column:
    """Squared length of ``scaled`` minus the sum of squared ``scores``."""

    def sq(acc, x):
        return acc + x * x

    total = F.aggregate("scaled", F.lit(0.0), sq)
    kept = F.aggregate("scores", F.lit(0.0), sq)
    return total - kept
