"""Model checks before weights are shipped to the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.vectors import all_finite
from pomona.sources.tables import read_table


def weight_summary(weights: DataFrame) -> DataFrame:
    """Per layer: number of dimensions, number of values and whether they agree and are finite."""
    product = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))
    n_values = F.size("values").cast("long")
    consistent = F.coalesce((product == n_values) & all_finite(F.col("values")), F.lit(False))
    return weights.select(
        "layer", F.size("shape").cast("int").alias("dims"), n_values.alias("n_values"), consistent.alias("consistent")
    )


def backbone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes and value counts of the stand-in backbone's weight arrays."""
    return weight_summary(read_table(spark, tables_dir, "model_weights"))


# ---------------------------------------------------------------- result SQL

BACKBONE_SUMMARY_SQL = """SELECT layer, len(shape)::INT AS dims, len("values")::BIGINT AS n_values,
  coalesce(list_product(shape)::BIGINT = len("values")
    AND len(list_filter("values", lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0, false) AS consistent
FROM model_weights"""
