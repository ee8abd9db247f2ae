"""Daily arrivals of image files per split and class, maintained as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import file_name, matches_glob, parent_segment
from pomona.layout import DEFAULT_IMAGE_ROOT, IMAGE_GLOB, TEST, TRAINING
from pomona.plans.feature_quality import utc_date
from pomona.plans.store_sql import ROOT, VISIBLE
from pomona.session import work_dir
from pomona.sources.store import under_root, under_split
from pomona.streaming.common import BatchTable, run_available, table_stream


def arrival_counts(files: DataFrame, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Streaming counts per (UTC day, split, label) of distinct (path, modification_time).

    Deduplication keeps one key per file version in the state store; late
    versions update the count of their own day (complete output mode).
    """
    split = F.when(under_split(root, TRAINING), F.lit(TRAINING)).when(under_split(root, TEST), F.lit(TEST))
    counted = (
        files.filter(under_root(root) & matches_glob(file_name(F.col("path")), IMAGE_GLOB) & (F.col("length") > 0))
        .withColumn("split", split)
        .filter(F.col("split").isNotNull())
        .select("path", "modification_time", "split")
        .dropDuplicates(["path", "modification_time"])
    )
    return counted.groupBy(
        utc_date(F.col("modification_time")).alias("day"), "split", parent_segment(F.col("path")).alias("label")
    ).agg(F.count("*").alias("arrivals"))


def run_label_arrivals(
    spark: SparkSession, source_folder: str, out_dir: str, name_glob: str = "image_files*.parquet",
    root: str = DEFAULT_IMAGE_ROOT, max_files_per_trigger: int | None = None,
) -> BatchTable:
    """Run the arrivals stream over what is available; restartable from ``out_dir``."""
    schema = spark.read.parquet(f"{source_folder}/{name_glob}").schema
    stream = table_stream(spark, source_folder, name_glob, schema, max_files_per_trigger)
    table = BatchTable(spark, f"{out_dir}/table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit_batch(batch, batch_id)

    run_available(arrival_counts(stream, root), f"{out_dir}/checkpoint", publish, output_mode="complete")
    return table


def stream_label_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per day, split and class after streaming the stored files table."""
    out = work_dir(spark, "stream_label_arrivals")
    return run_label_arrivals(spark, tables_dir, out, name_glob="image_files.parquet").read()


# ---------------------------------------------------------------- result SQL

STREAM_LABEL_ARRIVALS_SQL = f"""WITH v AS (
  SELECT DISTINCT path, modification_time FROM image_files
  WHERE length > 0 AND ends_with(path, '.jpg') AND {VISIBLE}
    AND (starts_with(path, '{ROOT}/Training/') OR starts_with(path, '{ROOT}/Test/'))
)
SELECT timezone('UTC', modification_time)::DATE AS day,
  CASE WHEN starts_with(path, '{ROOT}/Training/') THEN 'Training' ELSE 'Test' END AS split,
  string_split(path, '/')[-2] AS label, count(*) AS arrivals
FROM v GROUP BY 1, 2, 3"""
