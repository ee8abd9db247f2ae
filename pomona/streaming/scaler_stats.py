"""Per-dimension mean and deviation of arriving feature vectors, for monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.vectors import is_valid_vector
from pomona.layout import FEATURE_DIM
from pomona.plans.store_sql import VALID_VECTOR
from pomona.session import work_dir
from pomona.sources.features import row_digest
from pomona.streaming.common import BatchTable, run_available, table_stream


def dimension_moments(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Streaming count, mean and sample deviation per dimension over distinct valid rows.

    Exact repeats are dropped by a compact row digest (two 64-bit hashes), so
    the deduplication state holds keys, not vectors. Elements are exploded to
    ``(dim, value)`` and aggregated with partial aggregation before the shuffle.
    """
    valid = features.filter(is_valid_vector(F.col("features"), dim)).withColumn(
        "_d", row_digest("path", "label", "features", "extracted_at", "model_tag")
    )
    distinct = valid.select("_d.a", "_d.b", "features").dropDuplicates(["a", "b"])
    cells = distinct.select(F.posexplode("features").alias("dim", "v"))
    return cells.groupBy("dim").agg(
        F.count("*").alias("n"),
        F.avg(F.col("v").cast("double")).alias("mean"),
        F.stddev_samp(F.col("v").cast("double")).alias("std"),
    )


def run_scaler_statistics(
    spark: SparkSession, source_folder: str, out_dir: str, name_glob: str = "image_features*.parquet",
    dim: int = FEATURE_DIM, max_files_per_trigger: int | None = None,
) -> BatchTable:
    """Run the moments stream over what is available; restartable from ``out_dir``."""
    schema = spark.read.parquet(f"{source_folder}/{name_glob}").schema
    stream = table_stream(spark, source_folder, name_glob, schema, max_files_per_trigger)
    table = BatchTable(spark, f"{out_dir}/table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        tidy = batch.select(
            F.col("dim").cast("int").alias("dim"),
            F.col("n").cast("bigint").alias("n"),
            "mean",
            F.when(F.col("n") > 1, F.coalesce(F.col("std"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("std"),
        )
        table.commit_batch(tidy, batch_id)

    run_available(dimension_moments(stream, dim), f"{out_dir}/checkpoint", publish, output_mode="complete")
    return table


def stream_scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension moments after streaming the stored feature table."""
    out = work_dir(spark, "stream_scaler_statistics")
    return run_scaler_statistics(spark, tables_dir, out, name_glob="image_features.parquet").read()


# ---------------------------------------------------------------- result SQL

STREAM_SCALER_STATISTICS_SQL = f"""WITH v AS (
  SELECT DISTINCT path, label, features, extracted_at, model_tag FROM image_features WHERE {VALID_VECTOR}
),
e AS (SELECT unnest(range(1280)) AS dim, unnest(features)::DOUBLE AS x FROM v)
SELECT dim::INT AS dim, count(*) AS n, avg(x) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(x) ELSE 0.0 END AS std FROM e GROUP BY dim"""
