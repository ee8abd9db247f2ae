"""Store inventory jobs: scans, labels, listings, reconciliation and version history.

These jobs read file metadata and content hashes only; raw bytes are hashed
where they are read and never cross a shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions.paths import (
    file_name,
    folder_segments,
    has_hidden_segment,
    matches_glob,
    parent_segment,
    relative_to,
)
from pomona.functions.vectors import is_valid_vector
from pomona.layout import DEFAULT_BUCKET_URI, DEFAULT_IMAGE_ROOT, FEATURE_DIM, IMAGE_GLOB, TEST, TRAINING
from pomona.sources.store import (
    current_versions,
    listed_files,
    scanned_files,
    split_of,
    under_root,
    under_split,
    with_content_md5,
)
from pomona.plans.store_sql import CURRENT_FILES, LISTED_FILES, ROOT, SCANNED_FILES, VISIBLE
from pomona.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def scan_image_files(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Every current, non-empty, non-hidden file below the root: ``path, modification_time, length``."""
    return scanned_files(_files(spark, tables_dir), root).select("path", "modification_time", "length")


def filter_by_glob(
    spark: SparkSession, tables_dir: str, glob: str = IMAGE_GLOB, root: str = DEFAULT_IMAGE_ROOT
) -> DataFrame:
    """Scanned files whose name matches ``glob`` case-sensitively: ``path, name``."""
    scanned = scanned_files(_files(spark, tables_dir), root)
    name = file_name(F.col("path"))
    return scanned.filter(matches_glob(name, glob)).select("path", name.alias("name"))


def scan_split(
    spark: SparkSession, tables_dir: str, split: str = TEST, root: str = DEFAULT_IMAGE_ROOT
) -> DataFrame:
    """Listed image files of one split at any depth: ``path, label, length``."""
    return listed_files(_files(spark, tables_dir), root, split).select("path", "label", "length")


def label_images_from_path(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Every scanned file with its split (first folder) and label (parent folder)."""
    scanned = scanned_files(_files(spark, tables_dir), root)
    return scanned.select(
        "path", split_of(root).alias("split"), parent_segment(F.col("path")).alias("label")
    )


def file_inventory(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """File and byte counts overall (depth 0), per top folder (1) and per second-level folder (2).

    One ``rollup`` over the first two folder segments; partial aggregation runs
    before the shuffle.
    """
    scanned = scanned_files(_files(spark, tables_dir), root)
    folders = folder_segments(relative_to(F.col("path"), root))
    seg = scanned.select(
        F.get(folders, 0).alias("s1"), F.get(folders, 1).alias("s2"), "length"
    )
    rolled = seg.rollup("s1", "s2").agg(
        F.count("*").alias("n_files"),
        F.sum("length").alias("bytes"),
        F.grouping_id().alias("_g"),
    )
    depth = F.when(F.col("_g") == 3, 0).when(F.col("_g") == 1, 1).otherwise(2)
    prefix = (
        F.when(F.col("_g") == 3, F.lit(""))
        .when(F.col("_g") == 1, F.col("s1"))
        .otherwise(F.concat_ws("/", "s1", "s2"))
    )
    keep = (F.col("_g") == 3) | ((F.col("_g") == 1) & F.col("s1").isNotNull()) | (
        (F.col("_g") == 0) & F.col("s2").isNotNull()
    )
    return rolled.filter(keep).select(
        depth.cast("int").alias("depth"), prefix.alias("prefix"), "n_files", F.col("bytes").cast("bigint")
    )


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The object listing with repeated listing pages collapsed: one row per key."""
    listing = read_table(spark, tables_dir, "bucket_objects")
    return listing.groupBy("key").agg(
        F.first("size").alias("size"),
        F.first("etag").alias("etag"),
        F.first("storage_class").alias("storage_class"),
    )


def bucket_inventory_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes per top-level prefix and storage class, each key once."""
    objects = _objects(spark, tables_dir)
    top = F.substring_index(F.col("key"), "/", 1)
    return objects.groupBy(top.alias("top"), "storage_class").agg(
        F.count("*").alias("objects"), F.sum("size").alias("bytes")
    )


def listing_reconciliation(
    spark: SparkSession,
    tables_dir: str,
    root: str = DEFAULT_IMAGE_ROOT,
    bucket_uri: str = DEFAULT_BUCKET_URI,
) -> DataFrame:
    """Compare the file scan with the object listing below the root.

    Status per path: 'missing_in_listing', 'missing_in_scan', 'size_mismatch',
    'etag_mismatch' (etag differs from the MD5 of the scanned bytes).
    """
    scan = current_versions(with_content_md5(_files(spark, tables_dir)), ("length", "content_md5"))
    key_prefix = root[len(bucket_uri):].strip("/") + "/" if root.startswith(bucket_uri) else root
    objects = read_table(spark, tables_dir, "bucket_objects").filter(F.col("key").startswith(key_prefix))
    listing = objects.groupBy(F.concat(F.lit(bucket_uri), F.col("key")).alias("path")).agg(
        F.first("size").alias("size"), F.first("etag").alias("etag")
    )
    both = scan.select("path", "length", "content_md5").join(listing, "path", "full_outer")
    statuses = F.filter(
        F.array(
            F.when(F.col("size").isNull() & F.col("etag").isNull(), F.lit("missing_in_listing")),
            F.when(F.col("length").isNull(), F.lit("missing_in_scan")),
            F.when(
                F.col("length").isNotNull() & F.col("size").isNotNull() & (F.col("size") != F.col("length")),
                F.lit("size_mismatch"),
            ),
            F.when(
                F.col("length").isNotNull()
                & F.col("etag").isNotNull()
                & (F.lower(F.col("etag")) != F.col("content_md5")),
                F.lit("etag_mismatch"),
            ),
        ),
        lambda s: s.isNotNull(),
    )
    return both.select(
        "path",
        F.explode(statuses).alias("status"),
        F.col("length").alias("scan_length"),
        F.col("size").alias("listing_size"),
    )


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored path: versions, first and last time, latest length and whether bytes changed."""
    files = with_content_md5(_files(spark, tables_dir)).select(
        "path", "modification_time", "length", "content_md5"
    )
    return files.groupBy("path").agg(
        F.count_distinct("modification_time", "content_md5").alias("versions"),
        F.min("modification_time").alias("first_time"),
        F.max("modification_time").alias("last_time"),
        F.max_by("length", F.struct("modification_time", "length")).alias("latest_length"),
        (F.count_distinct("content_md5") >= 2).alias("changed"),
    )


def _listed_both_splits(spark: SparkSession, tables_dir: str, root: str, payload=("length",)) -> DataFrame:
    files = _files(spark, tables_dir)
    if "content_md5" in payload:
        files = with_content_md5(files)
    listed = listed_files(files, root, split=None, payload=payload)
    split = (
        F.when(under_split(root, TRAINING), F.lit(TRAINING)).when(under_split(root, TEST), F.lit(TEST))
    )
    return listed.withColumn("split", split).filter(F.col("split").isNotNull())


def label_distribution(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Images per (split, label) and each label's share of its split."""
    counts = _listed_both_splits(spark, tables_dir, root).groupBy("split", "label").agg(
        F.count("*").alias("images")
    )
    totals = counts.groupBy("split").agg(F.sum("images").alias("_total"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", "label", "images", (F.col("images") / F.col("_total")).alias("share")
    )


def normalize_label(label: str | None) -> str | None:
    """NFC, case-folded, trimmed, inner white-space runs made one space."""
    if label is None:
        return None
    return " ".join(unicodedata.normalize("NFC", label).casefold().split())


@F.pandas_udf(T.StringType())
def _normalize_labels(labels: pd.Series) -> pd.Series:
    return labels.map(normalize_label)


def class_arrival_drift(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """How each class's share of newly stored training images moves from week to week.

    Every upload counts, also of a path stored before. One row per label and
    week with any upload: ``week`` (its Monday, in UTC), ``label``,
    ``arrivals``, ``share`` of the week's uploads and its ``change`` since the
    week before that had any.
    """
    rule = under_root(root) & under_split(root, TRAINING) & matches_glob(file_name(F.col("path")), IMAGE_GLOB)
    listed = _files(spark, tables_dir).filter(rule & (F.col("length") > 0) & F.col("modification_time").isNotNull())
    uploads = listed.select("path", "modification_time").distinct()
    week = F.date_trunc("week", F.to_utc_timestamp("modification_time", F.current_timezone())).cast("date")
    counts = uploads.groupBy(week.alias("week"), parent_segment(F.col("path")).alias("label")).count()
    # Both lists below have one entry per calendar week at most.
    totals = counts.groupBy("week").agg(F.sum("count").alias("total"))
    calendar = totals.agg(F.collect_list(F.struct("week", "total"))).scalar()
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("by_week")
    grid = counts.groupBy("label").agg(by_week).withColumn("at", F.explode(calendar))
    arrivals = F.coalesce(F.try_element_at("by_week", F.col("at.week")), F.lit(0).cast("long"))
    shares = grid.select(F.col("at.week").alias("week"), "label", arrivals.alias("arrivals"), (arrivals / F.col("at.total")).alias("share"))
    before = F.lag("share").over(Window.partitionBy("label").orderBy("week"))
    return shares.withColumn("change", F.col("share") - before)


def label_variant_collisions(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Normalised class names held by two or more raw folder names.

    Labels are first reduced to distinct values with counts, so the Python
    normalisation runs once per class name, not once per image.
    """
    per_label = _listed_both_splits(spark, tables_dir, root).groupBy("label").agg(
        F.count("*").alias("images")
    )
    normed = per_label.withColumn("normalized", _normalize_labels(F.col("label")))
    grouped = normed.filter(F.col("normalized").isNotNull()).groupBy("normalized").agg(
        F.array_sort(F.collect_list("label")).alias("variants"),
        F.sum("images").alias("images"),
    )
    return grouped.filter(F.size("variants") >= 2)


def exact_duplicate_images(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Groups of scanned files whose current bytes are identical, keyed by MD5."""
    files = with_content_md5(_files(spark, tables_dir))
    scanned = scanned_files(files, root, payload=("length", "content_md5"))
    grouped = scanned.groupBy("content_md5").agg(
        F.count("*").alias("n_paths"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.array_sort(F.collect_set(parent_segment(F.col("path")))).alias("labels"),
    )
    return grouped.filter(F.col("n_paths") >= 2)


def duplicate_image_members(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Long form of the copy groups: one row per scanned file whose bytes another path shares.

    ``content_md5, group_size, path, label``. Every row stays small however
    large a group of copies grows; group sizes come from a keyed count joined
    back on the content hash (a skewed hash is split by adaptive execution).
    """
    files = with_content_md5(_files(spark, tables_dir))
    scanned = scanned_files(files, root, payload=("length", "content_md5")).select("path", "content_md5")
    sizes = scanned.groupBy("content_md5").agg(F.count("*").alias("group_size")).filter(F.col("group_size") >= 2)
    return scanned.join(sizes, "content_md5").select(
        "content_md5", "group_size", "path", parent_segment(F.col("path")).alias("label")
    )


def train_test_leakage(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Pairs of a listed Test file and a listed Training file with identical bytes.

    Each split is listed on its own, so its path prefix reaches the scan; the
    sides are joined on content hash and length.
    """
    files = with_content_md5(_files(spark, tables_dir))

    def side(split: str, path_name: str, label_name: str) -> DataFrame:
        listed = listed_files(files, root, split, payload=("length", "content_md5"))
        return listed.select(
            F.col("path").alias(path_name), F.col("label").alias(label_name), "content_md5", "length"
        )

    pairs = side(TEST, "test_path", "_tl").join(side(TRAINING, "training_path", "_rl"), ["content_md5", "length"])
    return pairs.select(
        "test_path", "training_path", F.coalesce(F.col("_tl") == F.col("_rl"), F.lit(False)).alias("same_label")
    )


def skipped_files_report(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Every current file the training listing leaves out, with the first reason that applies."""
    cur = current_versions(_files(spark, tables_dir))
    rel = relative_to(F.col("path"), root)
    hidden = rel.isNotNull() & has_hidden_segment(rel)
    reason = (
        F.when(hidden, "hidden")
        .when(F.col("length") == 0, "empty")
        .when(~under_split(root, TRAINING), "other_split")
        .when(~matches_glob(file_name(F.col("path")), IMAGE_GLOB), "name_filter")
    )
    return cur.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def count_distinct_labels(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Distinct labels among listed training files; a null label counts as one."""
    listed = listed_files(_files(spark, tables_dir), root, TRAINING)
    return listed.select("label").distinct().agg(F.count("*").alias("labels"))


def preview_labelled_paths(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT, n: int = 5, width: int = 60) -> DataFrame:
    """The ``n`` smallest listed training paths and labels, cut to ``width`` characters."""
    listed = listed_files(_files(spark, tables_dir), root, TRAINING)
    top = listed.orderBy("path").limit(n)
    return top.select(
        F.substring("path", 1, width).alias("path_60"), F.substring("label", 1, width).alias("label_60")
    )


def approx_distinct_images(
    spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct contents per class (HyperLogLog++ over content hashes)."""
    files = with_content_md5(_files(spark, tables_dir))
    listed = listed_files(files, root, TRAINING, payload=("length", "content_md5"))
    return listed.groupBy("label").agg(
        F.approx_count_distinct("content_md5", rsd).alias("distinct_images")
    )


def stage_row_counts(
    spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT, dim: int = FEATURE_DIM
) -> DataFrame:
    """Row counts at each stage: stored rows, listed files, feature rows, valid paths."""
    files = _files(spark, tables_dir)
    feats = read_table(spark, tables_dir, "image_features")
    stored = files.agg(F.count("*").alias("n")).select(F.lit("stored_rows").alias("stage"), "n")
    listed = listed_files(files, root, TRAINING).agg(F.count("*").alias("n")).select(
        F.lit("listed_files").alias("stage"), "n"
    )
    rows = feats.agg(F.count("*").alias("n")).select(F.lit("feature_rows").alias("stage"), "n")
    valid = (
        feats.filter(is_valid_vector(F.col("features"), dim))
        .agg(F.count_distinct("path").alias("n"))
        .select(F.lit("valid_paths").alias("stage"), "n")
    )
    return stored.unionByName(listed).unionByName(rows).unionByName(valid)


def url_parent_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-last '/'-separated element of each page URL, the rule that labels images."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", parent_segment(F.col("url")).alias("segment"))


# ---------------------------------------------------------------- result SQL

SCAN_IMAGE_FILES_SQL = f"""WITH {SCANNED_FILES}
SELECT path, timezone('UTC', modification_time) AS modification_time, length FROM scanned_files"""

FILTER_BY_GLOB_SQL = f"""WITH {SCANNED_FILES}
SELECT path, string_split(path, '/')[-1] AS name FROM scanned_files
WHERE string_split(path, '/')[-1] GLOB '*.jpg'"""

SCAN_SPLIT_SQL = f"""WITH {LISTED_FILES}
SELECT path, label, length FROM listed_files WHERE split = 'Test'"""

LABEL_IMAGES_FROM_PATH_SQL = f"""WITH {SCANNED_FILES}
SELECT path,
  CASE WHEN len(string_split(substr(path, {len(ROOT) + 2}), '/')) >= 2
       THEN string_split(substr(path, {len(ROOT) + 2}), '/')[1] END AS split,
  string_split(path, '/')[-2] AS label
FROM scanned_files"""

FILE_INVENTORY_SQL = f"""WITH {SCANNED_FILES},
segs AS (
  SELECT length, string_split(substr(path, {len(ROOT) + 2}), '/') AS parts FROM scanned_files
),
f AS (
  SELECT length,
    CASE WHEN len(parts) >= 2 THEN parts[1] END AS s1,
    CASE WHEN len(parts) >= 3 THEN parts[2] END AS s2
  FROM segs
)
SELECT 0 AS depth, '' AS prefix, count(*) AS n_files, sum(length)::BIGINT AS bytes FROM f
UNION ALL
SELECT 1, s1, count(*), sum(length)::BIGINT FROM f WHERE s1 IS NOT NULL GROUP BY s1
UNION ALL
SELECT 2, s1 || '/' || s2, count(*), sum(length)::BIGINT FROM f WHERE s2 IS NOT NULL GROUP BY s1, s2"""

BUCKET_INVENTORY_BY_PREFIX_SQL = """WITH objects AS (SELECT DISTINCT key, size, storage_class FROM bucket_objects)
SELECT split_part(key, '/', 1) AS top, storage_class, count(*) AS objects, sum(size)::BIGINT AS bytes
FROM objects GROUP BY 1, 2"""

LISTING_RECONCILIATION_SQL = f"""WITH {CURRENT_FILES},
scan AS (SELECT path, length, md5(content) AS md5 FROM current_files),
listing AS (
  SELECT DISTINCT 's3a://img-lake-q7/' || key AS path, size, lower(etag) AS etag FROM bucket_objects
  WHERE starts_with(key, 'fruit-dataset/fruit-images/')
),
j AS (SELECT coalesce(s.path, l.path) AS path, s.length, s.md5, l.size, l.etag
      FROM scan s FULL OUTER JOIN listing l ON s.path = l.path)
SELECT path, 'missing_in_listing' AS status, length AS scan_length, size AS listing_size FROM j WHERE size IS NULL
UNION ALL SELECT path, 'missing_in_scan', length, size FROM j WHERE length IS NULL
UNION ALL SELECT path, 'size_mismatch', length, size FROM j WHERE length IS NOT NULL AND size IS NOT NULL AND length <> size
UNION ALL SELECT path, 'etag_mismatch', length, size FROM j WHERE length IS NOT NULL AND etag IS NOT NULL AND etag <> md5"""

FILE_VERSION_HISTORY_SQL = """WITH v AS (SELECT DISTINCT path, modification_time, length, md5(content) AS m FROM image_files)
SELECT path,
  count(DISTINCT (modification_time, m)) AS versions,
  timezone('UTC', min(modification_time)) AS first_time,
  timezone('UTC', max(modification_time)) AS last_time,
  arg_max(length, (modification_time, length)) AS latest_length,
  count(DISTINCT m) >= 2 AS changed
FROM v GROUP BY path"""

LABEL_DISTRIBUTION_SQL = f"""WITH {LISTED_FILES},
c AS (SELECT split, label, count(*) AS images FROM listed_files WHERE split IS NOT NULL GROUP BY split, label)
SELECT split, label, images, images / sum(images) OVER (PARTITION BY split) AS share FROM c"""

EXACT_DUPLICATE_IMAGES_SQL = f"""WITH {SCANNED_FILES}
SELECT md5(content) AS content_md5, count(*) AS n_paths,
  list_sort(list(path)) AS paths, list_sort(list(DISTINCT string_split(path, '/')[-2])) AS labels
FROM scanned_files GROUP BY 1 HAVING count(*) >= 2"""

DUPLICATE_IMAGE_MEMBERS_SQL = f"""WITH {SCANNED_FILES},
hashed AS (SELECT path, md5(content) AS content_md5 FROM scanned_files),
sizes AS (SELECT content_md5, count(*) AS group_size FROM hashed GROUP BY 1 HAVING count(*) >= 2)
SELECT h.content_md5, s.group_size, h.path, string_split(h.path, '/')[-2] AS label
FROM hashed h JOIN sizes s ON h.content_md5 = s.content_md5"""

TRAIN_TEST_LEAKAGE_SQL = f"""WITH {LISTED_FILES}
SELECT t.path AS test_path, r.path AS training_path, t.label = r.label AS same_label
FROM listed_files t JOIN listed_files r ON t.content = r.content
WHERE t.split = 'Test' AND r.split = 'Training'"""

SKIPPED_FILES_REPORT_SQL = f"""WITH {CURRENT_FILES}
SELECT path, CASE
  WHEN starts_with(path, '{ROOT}/') AND NOT ({VISIBLE}) THEN 'hidden'
  WHEN length = 0 THEN 'empty'
  WHEN NOT starts_with(path, '{ROOT}/Training/') THEN 'other_split'
  WHEN NOT ends_with(path, '.jpg') THEN 'name_filter' END AS reason
FROM current_files
WHERE NOT (length > 0 AND {VISIBLE} AND starts_with(path, '{ROOT}/Training/') AND ends_with(path, '.jpg'))"""

COUNT_DISTINCT_LABELS_SQL = f"""WITH {LISTED_FILES}
SELECT count(*) AS labels FROM (SELECT DISTINCT label FROM listed_files WHERE split = 'Training')"""

PREVIEW_LABELLED_PATHS_SQL = f"""WITH {LISTED_FILES}
SELECT substr(path, 1, 60) AS path_60, substr(label, 1, 60) AS label_60 FROM listed_files
WHERE split = 'Training' ORDER BY path LIMIT 5"""

STAGE_ROW_COUNTS_SQL = f"""WITH {LISTED_FILES}
SELECT 'stored_rows' AS stage, (SELECT count(*) FROM image_files) AS n
UNION ALL SELECT 'listed_files', (SELECT count(*) FROM listed_files WHERE split = 'Training')
UNION ALL SELECT 'feature_rows', (SELECT count(*) FROM image_features)
UNION ALL SELECT 'valid_paths', (SELECT count(DISTINCT path) FROM image_features
  WHERE len(features) = 1280 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"""

URL_PARENT_SEGMENT_SQL = """SELECT page_id,
  CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS segment FROM pages"""

CLASS_ARRIVAL_DRIFT_SQL = f"""WITH uploads AS (
  SELECT DISTINCT path, modification_time FROM image_files
  WHERE length > 0 AND {VISIBLE} AND starts_with(path, '{ROOT}/Training/') AND ends_with(path, '.jpg')
),
dated AS (
  SELECT date_trunc('week', timezone('UTC', modification_time))::DATE AS week, string_split(path, '/')[-2] AS label FROM uploads
),
grid AS (
  SELECT w.week, l.label, count(d.week) AS arrivals
  FROM (SELECT DISTINCT week FROM dated) w CROSS JOIN (SELECT DISTINCT label FROM dated) l
  LEFT JOIN dated d ON d.week = w.week AND d.label = l.label GROUP BY ALL
),
shares AS (SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY week) AS share FROM grid)
SELECT *, share - lag(share) OVER (PARTITION BY label ORDER BY week) AS change FROM shares"""
