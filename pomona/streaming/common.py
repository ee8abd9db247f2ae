"""Shared pieces of the streaming jobs: sources, runs and idempotent batch commits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pomona.sinks import SnapshotTable, write_parquet


def table_stream(
    spark: SparkSession, folder: str, name_glob: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the tables of ``folder`` whose names match ``name_glob``, oldest file first.

    A table is one Parquet file or a folder of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Braces make a pattern of a plain name too: a stream takes a single file only through a pattern.
    return reader.parquet(f"{folder}/{{{name_glob}}}")


class BatchTable(SnapshotTable):
    """A snapshot table whose commits remember the micro-batch that made them."""

    def committed_batch(self) -> int | None:
        try:
            row = self.spark.read.schema("version long, batch long").json(self._log).agg(F.max("batch")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row[0]

    def commit_batch(self, df: DataFrame, batch_id: int, legacy: bool = False) -> bool:
        """Commit ``df`` as the table after ``batch_id``; False when that batch was already committed."""
        done = self.committed_batch()
        if done is not None and batch_id <= done:
            return False
        v = (self.version() or 0) + 1
        write_parquet(df, self.path(v), legacy)
        record = self.spark.createDataFrame([(v, batch_id)], "version long, batch long")
        record.coalesce(1).write.mode("append").json(self._log)
        return True


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``on_batch`` and stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
