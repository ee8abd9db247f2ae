"""Writers: feature and reduced tables, single-file CSV exports, samples and snapshots.

Every writer replaces earlier output at its location. Settings a writer
needs (such as the legacy Parquet list layout) are set only for the duration
of the write and then restored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.vectors import widen
from pomona.session import scoped_conf


def write_parquet(df: DataFrame, path: str, legacy: bool = False) -> str:
    """Replace ``path`` with ``df`` as Parquet; ``legacy`` uses the older list layout for arrays."""
    with scoped_conf(spark_of(df), **{"spark.sql.parquet.writeLegacyFormat": "true" if legacy else "false"}):
        df.write.mode("overwrite").parquet(path)
    return path


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def write_features(df: DataFrame, path: str, legacy: bool = True) -> str:
    """Write the full-width feature table ``path, label, features``."""
    return write_parquet(df.select("path", "label", "features"), path, legacy)


def write_reduced(df: DataFrame, path: str, legacy: bool = True) -> str:
    """Write the reduced table ``path, label, pca_features``."""
    return write_parquet(df.select("path", "label", "pca_features"), path, legacy)


def wide_components(reduced: DataFrame, k: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """``label`` (plus optional key columns) and ``f_0 .. f_{k-1}`` as float, in one projection."""
    return reduced.select(*keys, "label", *widen(F.col("pca_features"), k, cast="float"))


def csv_schema(k: int, keys: tuple[str, ...] = ()) -> str:
    """DDL of the wide CSV export."""
    cols = [f"{c} string" for c in keys] + ["label string"] + [f"f_{i} float" for i in range(k)]
    return ", ".join(cols)


def write_single_csv(wide: DataFrame, path: str, parts: int = 1) -> str:
    """Replace ``path`` with a folder of CSV parts, each with a header line.

    With the default single part, only the already-computed rows are merged
    into one writer task (``coalesce(1)`` over a materialised input), so no
    upstream work runs single-threaded. Very large exports should pass
    ``parts`` > 1: rows are then spread over that many writer tasks.
    """
    out = wide.coalesce(1) if parts <= 1 else wide.repartition(parts)
    writer = out.write.mode("overwrite").option("header", "true")
    # By default, Spark would strip outer spaces and so merge labels that differ in them only.
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, k: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Read a wide CSV export back with its declared schema."""
    return spark.read.schema(csv_schema(k, keys)).option("header", "true").csv(path)


def collect_sample(df: DataFrame, n: int = 5, order_by: str | None = "path") -> pd.DataFrame:
    """Bring ``n`` rows to the driver as pandas (ordered when ``order_by`` is given)."""
    if order_by:
        df = df.orderBy(order_by)
    return df.limit(n).toPandas()


def preview_rows(df: DataFrame, cols: list[str], n: int = 5, width: int = 60) -> DataFrame:
    """``n`` rows of ``cols`` cut to ``width`` characters, as a table."""
    return df.select(*[F.substring(F.col(c), 1, width).alias(f"{c}_{width}") for c in cols]).limit(n)


class SnapshotTable:
    """A table whose readers see one committed version at a time.

    Each commit writes a complete new version folder and then appends a
    one-line commit record; readers take the highest committed version, so a
    reader sees either the old or the new table, never a mix. All I/O goes
    through Spark's writers and readers.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.base}/_commits"

    def version(self) -> int | None:
        try:
            row = self.spark.read.schema("version long").json(self._log).agg(F.max("version")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row[0]

    def path(self, version: int) -> str:
        return f"{self.base}/v{version:08d}"

    def read(self) -> DataFrame:
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.base}")
        return self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame, legacy: bool = True) -> int:
        v = (self.version() or 0) + 1
        write_parquet(df, self.path(v), legacy)
        record = self.spark.createDataFrame([(v,)], "version long")
        record.coalesce(1).write.mode("append").json(self._log)
        return v


class BucketedTable:
    """A key-partitioned table where a merge rewrites only the buckets it touches.

    Rows live in ``<base>/data/v<version>/_bucket=<b>`` folders; each commit
    appends one record naming the buckets it rewrote. A reader takes, for
    every bucket, the folder of the latest commit that touched it, so merge
    cost follows the size of the batch, not of the table, and readers see one
    committed version or the next, never a mix. Single writer.
    """

    def __init__(self, spark: SparkSession, base: str, key: str = "path", buckets: int = 64):
        self.spark = spark
        self.base = base.rstrip("/")
        self.key = key
        self.buckets = buckets

    @property
    def _log(self) -> str:
        return f"{self.base}/_commits"

    def _commits(self) -> list:
        try:
            log = self.spark.read.schema(
                "version long, batch long, touched array<int>, written array<int>"
            ).json(self._log)
            return log.orderBy("version").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def version(self) -> int | None:
        commits = self._commits()
        return commits[-1].version if commits else None

    def committed_batch(self) -> int | None:
        batches = [c.batch for c in self._commits() if c.batch is not None]
        return max(batches) if batches else None

    def bucket_of(self, col: str | None = None):
        return F.pmod(F.xxhash64(F.col(col or self.key)), F.lit(self.buckets)).cast("int")

    def _paths(self, buckets: list[int] | None = None) -> list[str]:
        latest = {}
        for c in self._commits():
            written = set(c.written or [])
            for b in c.touched or []:
                latest[b] = f"{self.base}/data/v{c.version:08d}/_bucket={b}" if b in written else None
        wanted = latest if buckets is None else {b: latest.get(b) for b in buckets}
        return sorted(p for p in wanted.values() if p)

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The committed rows (of some buckets only); None when there are none."""
        paths = self._paths(buckets)
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, combine, batch_id: int | None = None, legacy: bool = False) -> bool:
        """Rewrite the buckets ``batch`` touches with ``combine(old rows + batch)``.

        Returns False when ``batch_id`` was already committed (a replayed micro-batch).
        """
        commits = self._commits()
        done = [c.batch for c in commits if c.batch is not None]
        if batch_id is not None and done and batch_id <= max(done):
            return False
        keyed = batch.withColumn("_bucket", self.bucket_of())
        touched = sorted(r[0] for r in keyed.select("_bucket").distinct().collect())
        if not touched:
            return False
        old = self.read(touched)
        rows = batch if old is None else old.unionByName(batch)
        merged = combine(rows).withColumn("_bucket", self.bucket_of())
        version = (commits[-1].version if commits else 0) + 1
        out = f"{self.base}/data/v{version:08d}"
        with scoped_conf(self.spark, **{"spark.sql.parquet.writeLegacyFormat": "true" if legacy else "false"}):
            merged.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(out)
        try:
            written = sorted(r[0] for r in self.spark.read.parquet(out).select("_bucket").distinct().collect())
        except Exception as exc:
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            written = []
        record = self.spark.createDataFrame(
            [(version, batch_id, touched, written)],
            "version long, batch long, touched array<int>, written array<int>",
        )
        record.coalesce(1).write.mode("append").json(self._log)
        return True
