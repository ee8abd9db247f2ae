"""The image store as a table of file versions.

A binary-file scan of the store gives one row per stored file version:
``path, modification_time, length, content``. The helpers here reduce that to
the current version of each path and apply the listing rules of a recursive
``binaryFile`` scan: files of length 0 and any file with a path segment (below
the root) starting with '_' or '.' are skipped, and the image listing keeps
only names matching a case-sensitive glob below one split.

Path-only rules are applied before the current version is chosen so that
they reach the Parquet scan as pushed filters; rules on the current version
(length > 0) are applied after it.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import (
    file_name,
    has_hidden_segment,
    matches_glob,
    parent_segment,
    relative_to,
)
from pomona.layout import DEFAULT_IMAGE_ROOT, IMAGE_GLOB, TRAINING

FILE_COLUMNS = ["path", "modification_time", "length", "content"]


def scan_binary_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read a folder tree of files as ``path, modificationTime, length, content`` rows.

    This is Spark's ``binaryFile`` source with recursive listing; ``glob`` is
    applied to file names while listing. Columns are renamed to the table form
    used throughout the library.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def without_scheme(location: str | Column) -> str | Column:
    """A location without its leading ``scheme:`` or ``scheme://authority``."""
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    return re.sub(pattern, "", location) if isinstance(location, str) else F.regexp_replace(location, pattern, "")


def list_image_folder(spark: SparkSession, folder: str, split: str = TRAINING, glob: str = IMAGE_GLOB) -> DataFrame:
    """The non-empty image files below ``folder/split``: ``path, label, length, content``.

    ``path`` starts below ``folder``, so that results don't depend on where
    the folder is. Files are read by Spark where they lie; ``content`` only if
    it is used. Names and folders that start with '_' or '.' are skipped.
    """
    base = without_scheme(folder.rstrip("/"))
    if not base.startswith("/"):
        raise ValueError(f"the image folder needs an absolute location, not {folder!r}")
    files = scan_binary_files(spark, f"{folder.rstrip('/')}/{split}", glob)
    relative = F.substring(without_scheme(F.col("path")), len(base) + 2, 1 << 30)
    files = files.withColumn("path", relative).filter((F.col("length") > 0) & ~has_hidden_segment(F.col("path")))
    return files.select("path", parent_segment(F.col("path")).alias("label"), "length", "content")


def under_root(root: str = DEFAULT_IMAGE_ROOT) -> Column:
    """The path lies below the root and no segment below it is hidden."""
    rel = relative_to(F.col("path"), root)
    return rel.isNotNull() & ~has_hidden_segment(rel)


def under_split(root: str, split: str) -> Column:
    """The path lies below ``root/split/`` at any depth."""
    return F.col("path").startswith(f"{root.rstrip('/')}/{split}/")


def newest_stored_rows(
    rows: DataFrame, key: str, order: tuple[str, ...], partitions: int | None = None
) -> DataFrame | None:
    """Of each ``key`` the whole row that is last by ``order``; None for rows that don't come straight from files.

    Rows are chosen by their place in the table, so that large columns take no
    part in it and are read only for the chosen rows. With ``partitions``, the
    result is dealt evenly over that many tasks, which is then the only time
    that large columns move.
    """
    try:
        placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None
    place = F.struct("_file", "_row")
    chosen = placed.groupBy(key).agg(F.max_by(place, F.struct(*order, place)).alias("_p")).select("_p._file", "_p._row")
    if partitions:
        placed, chosen = (side.repartition(partitions, "_file", "_row") for side in (placed, chosen))
    return placed.join(chosen, ["_file", "_row"]).drop("_file", "_row")


def current_versions(
    files: DataFrame, payload: tuple[str, ...] = ("length",), partitions: int | None = None
) -> DataFrame:
    """The latest version of each path (exact repeats once; equal times: larger length).

    ``payload`` names the columns carried from the chosen version besides
    ``modification_time``. One aggregation keyed by path; its partial step runs
    before the shuffle, so a path uploaded many times costs one row per map
    task, not one per upload.

    The bytes of stored files take no part in it; see :func:`newest_stored_rows`,
    also for ``partitions``.
    """
    payload = tuple(dict.fromkeys(("length", *payload)))
    if "content" in payload:
        newest = newest_stored_rows(files, "path", ("modification_time", "length"), partitions)
        if newest is not None:
            return newest.select("path", "modification_time", *payload)
    picked = files.groupBy("path").agg(
        F.max_by(
            F.struct(*payload, "modification_time"),
            F.struct("modification_time", "length"),
        ).alias("_v")
    )
    picked = picked.select("path", "_v.modification_time", *[f"_v.{c}" for c in payload])
    return picked.repartition(partitions) if partitions else picked


def with_content_md5(files: DataFrame) -> DataFrame:
    """Add ``content_md5`` (32 lowercase hex digits) so later steps need not move the bytes."""
    return files.withColumn("content_md5", F.md5(F.col("content")))


def _payload(with_content: bool, payload: tuple[str, ...]) -> tuple[str, ...]:
    return (*payload, "content") if with_content else payload


def scanned_files(
    files: DataFrame,
    root: str = DEFAULT_IMAGE_ROOT,
    with_content: bool = False,
    payload: tuple[str, ...] = ("length",),
) -> DataFrame:
    """Current, non-empty, non-hidden files below the root, with any name."""
    cur = current_versions(files.filter(under_root(root)), _payload(with_content, payload))
    return cur.filter(F.col("length") > 0)


def listed_files(
    files: DataFrame,
    root: str = DEFAULT_IMAGE_ROOT,
    split: str | None = TRAINING,
    glob: str = IMAGE_GLOB,
    with_content: bool = False,
    payload: tuple[str, ...] = ("length",),
    partitions: int | None = None,
) -> DataFrame:
    """Files an image listing returns: scanned files below a split matching the glob.

    ``split=None`` keeps every split. Adds ``label`` (the folder holding the file).
    ``partitions`` deals the files evenly over that many tasks.
    """
    rule = under_root(root) & matches_glob(file_name(F.col("path")), glob)
    if split is not None:
        rule = rule & under_split(root, split)
    cur = current_versions(files.filter(rule), _payload(with_content, payload), partitions)
    return cur.filter(F.col("length") > 0).withColumn("label", parent_segment(F.col("path")))


def split_of(root: str = DEFAULT_IMAGE_ROOT) -> Column:
    """First folder below the root; null for files directly in the root."""
    rel = relative_to(F.col("path"), root)
    parts = F.split(rel, "/", -1)
    return F.when(F.size(parts) >= 2, parts.getItem(0))


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label``: the folder holding the file, as a raw string."""
    return df.withColumn("label", parent_segment(F.col("path")))
