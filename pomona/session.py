"""Session helpers: scoped settings and the shared work folder.

Jobs never create machine-local temporary folders. Everything they write
(intermediate tables, checkpoints, stream state, outputs) goes below the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the shared root; ``fresh`` adds a unique run id."""
    base = "/".join([shared_root(spark), "pomona", *parts])
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


@contextlib.contextmanager
def scratch_dir(spark: SparkSession, *parts: str):
    """A new folder below the shared root that is deleted, with all it holds, at the end of the block."""
    path = work_dir(spark, *parts)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, **settings: str):
    """Set SQL settings for the duration of a block and restore them afterwards.

    Dotted keys are passed as ``**{"spark.sql.some.key": "value"}``.
    """
    previous = {}
    for key, value in settings.items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one result feeds several later passes (model fits, iterative
    refinement), so an executor lost later does not replay the whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
