"""Shared column expressions and stored intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.session import work_dir

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for null."""
    return F.array_remove(F.split(whole_text(text), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that results never depend on a locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    Later passes then see the same rows even when an executor is lost, and
    Spark knows the table's size when it plans joins with it.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Store the rows as (``row``, ``doc``): a unique number and a struct of all columns.

    The struct keeps the caller's columns apart from an operator's own, and
    the number tells repeated rows apart.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)
