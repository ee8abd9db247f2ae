"""Reading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.layout import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
