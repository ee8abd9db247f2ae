"""Feature-table maintenance: merging new vectors and resuming interrupted extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.vectors import is_valid_vector
from pomona.layout import DEFAULT_IMAGE_ROOT, FEATURE_DIM, NEW_MODEL_TAG, TEST, TRAINING
from pomona.operators.backbone import broadcast_model, featurize_images, load_grid_backbone
from pomona.plans.store_sql import LISTED_FILES, VALID_VECTOR
from pomona.session import scratch_dir, work_dir
from pomona.sinks import BucketedTable, SnapshotTable, write_parquet
from pomona.sources.features import FEATURE_COLUMNS, newest_valid_per_path, valid_rows
from pomona.sources.store import listed_files, under_split
from pomona.sources.tables import read_table

# Boundary between the stored table and the incoming batch in the merge job.
DEFAULT_SPLIT_TIME = "2026-06-01T00:00:00Z"


def merge_feature_rows(stored: DataFrame, batch: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Stored table plus a batch: per path the newest valid row; invalid rows never replace.

    Paths the batch does not touch keep their stored row unchanged. Ties on
    time go to the larger model tag.
    """
    cols = FEATURE_COLUMNS
    return newest_valid_per_path(stored.select(*cols).unionByName(batch.select(*cols)), dim)


def upsert_feature_table(
    spark: SparkSession, tables_dir: str, split_time: str = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Split the stored vectors at ``split_time`` into table and batch, merge, and read the result.

    The table is a :class:`BucketedTable`: the merge rewrites only the buckets
    the batch touches and commits them at once, so readers see the table
    before or after the merge, never a mix.
    """
    feats = read_table(spark, tables_dir, "image_features")
    boundary = F.lit(split_time).cast("timestamp")
    stored = feats.filter(F.col("extracted_at") < boundary)
    batch = feats.filter(~(F.col("extracted_at") < boundary))
    table = BucketedTable(spark, work_dir(spark, "upsert_feature_table"), key="path")
    newest = newest_valid_per_path
    table.merge(valid_rows(stored.select(*FEATURE_COLUMNS)), newest)
    table.merge(valid_rows(batch.select(*FEATURE_COLUMNS)), newest)
    return table.read()


def extraction_todo(
    files: DataFrame, features: DataFrame, root: str = DEFAULT_IMAGE_ROOT, split: str = TRAINING, dim: int = FEATURE_DIM
) -> DataFrame:
    """Listed files without a valid vector at least as new as the file: ``path, label, reason``.

    'missing': no feature row; 'invalid': rows but none valid; 'stale': valid
    rows, all older than the file's current version.
    """
    listed = listed_files(files, root, split)
    per_path = features.groupBy("path").agg(
        F.count("*").alias("_rows"),
        F.max(F.when(is_valid_vector(F.col("features"), dim), F.col("extracted_at"))).alias("_latest_valid"),
    )
    joined = listed.join(per_path, "path", "left")
    reason = (
        F.when(F.col("_rows").isNull(), "missing")
        .when(F.col("_latest_valid").isNull(), "invalid")
        .when(F.col("_latest_valid") < F.col("modification_time"), "stale")
    )
    return joined.select("path", "label", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _newest_unless_failed(rows: DataFrame) -> DataFrame:
    """The newest valid row per path; a row without a vector marks a failure that ends all older ones."""
    failed = F.max(F.when(F.col("features").isNull(), F.col("extracted_at"))).over(Window.partitionBy("path"))
    rows = rows.withColumn("_failed", failed)
    return newest_valid_per_path(rows.where("_failed is null or extracted_at > _failed"))


def resume_extraction(
    spark: SparkSession,
    files: DataFrame,
    table: BucketedTable,
    todo: DataFrame,
    weights: DataFrame,
    root: str = DEFAULT_IMAGE_ROOT,
    split: str = TRAINING,
    model_tag: str = "backbone-a1",
) -> None:
    """Featurise only the files in ``todo`` and merge them into the feature ``table``.

    New vectors replace their paths' stale and invalid rows, so the table ends
    as if the run had never stopped. Files that can't be decoded lose older vectors.
    """
    listed = listed_files(files, root, split, with_content=True)
    listed = listed.join(todo.select("path"), "path", "left_semi")
    # A few images can hold many bytes: spread them before inference.
    listed = listed.repartition(spark.sparkContext.defaultParallelism)
    model = broadcast_model(spark, load_grid_backbone(weights))
    new_rows = featurize_images(listed, model, passthrough=("path", "label", "modification_time"), keep_failures=True)
    # A file can be dated ahead of this clock; its vector is never older than the file.
    extracted_at = F.greatest(F.current_timestamp(), F.col("modification_time")).alias("extracted_at")
    new_rows = new_rows.select(*FEATURE_COLUMNS[:3], extracted_at, F.lit(model_tag).alias("model_tag"))
    staged = work_dir(spark, "resume_extraction")
    new_rows.write.parquet(staged)
    table.merge(spark.read.parquet(staged), _newest_unless_failed)


def resume_feature_extraction(
    spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT, table_path: str | None = None
) -> DataFrame:
    """Finish an interrupted extraction; returns the training images that still needed features, with why.

    The finished table is a :class:`BucketedTable` at ``table_path`` (by
    default a new folder): the newest valid stored row of each path, and new
    rows for the returned images. A table that is there already is taken up
    where it stands.
    """
    files = read_table(spark, tables_dir, "image_files")
    table = BucketedTable(spark, table_path or work_dir(spark, "resume_feature_extraction"), key="path")
    features = table.read()
    if features is None:
        features = read_table(spark, tables_dir, "image_features")
        table.merge(valid_rows(features.select(*FEATURE_COLUMNS)), newest_valid_per_path)
    # The list is stored, since the merge changes what it is made from.
    listed = work_dir(spark, "extraction_todo")
    extraction_todo(files, features, root).write.parquet(listed)
    todo = spark.read.parquet(listed)
    resume_extraction(spark, files, table, todo, read_table(spark, tables_dir, "model_weights"), root)
    return todo


def refresh_features(
    spark: SparkSession,
    files: DataFrame,
    stored: DataFrame,
    weights: DataFrame,
    out_dir: str,
    root: str = DEFAULT_IMAGE_ROOT,
    model_tag: str = NEW_MODEL_TAG,
) -> DataFrame:
    """Bring a feature table in line with the images of all splits; see :func:`refresh_feature_table`.

    Only images without a vector that holds are decoded and embedded.
    """
    in_splits = under_split(root, TRAINING) | under_split(root, TEST)
    files = files.filter(in_splits)
    images = listed_files(files, root, split=None).select("path", "modification_time", F.col("label").alias("folder"))
    holding = valid_rows(stored.filter(F.col("model_tag") == model_tag)).join(images, "path")
    holding = holding.filter(F.col("extracted_at") >= F.col("modification_time"))
    kept = holding.groupBy("path").agg(F.max_by(F.struct("folder", "features", "extracted_at"), "extracted_at").alias("row"))
    kept = kept.select("path", F.col("row.folder").alias("label"), "row.features", "row.extracted_at", F.lit("kept").alias("origin"))
    with scratch_dir(spark, "refresh_features") as staging:
        kept = spark.read.parquet(write_parquet(kept, f"{staging}/kept"))
        waiting = listed_files(files, root, split=None, with_content=True).join(kept.select("path"), "path", "left_anti")
        # A few images can hold many bytes: spread them before inference.
        waiting = waiting.repartition(spark.sparkContext.defaultParallelism * 4)
        model = broadcast_model(spark, load_grid_backbone(weights))
        done = featurize_images(waiting, model, passthrough=("path", "label", "modification_time"), keep_failures=True)
        done = spark.read.parquet(write_parquet(done, f"{staging}/new"))
        write_parquet(done.filter("reason is not null").select("path", "label", "reason"), f"{out_dir}/quarantine")
        # A file can be dated ahead of this clock; its vector is never older than the file.
        extracted_at = F.greatest(F.current_timestamp(), F.col("modification_time")).alias("extracted_at")
        new = done.filter("reason is null").select("path", "label", "features", extracted_at, F.lit("new").alias("origin"))
        table = SnapshotTable(spark, f"{out_dir}/table")
        table.commit(kept.unionByName(new).withColumn("model_tag", F.lit(model_tag)))
    refreshed = table.read()
    dropped = stored.select("path").distinct().join(refreshed.select("path"), "path", "left_anti").select(F.lit("dropped").alias("origin"))
    counts = refreshed.select("origin").unionByName(dropped).groupBy("origin").agg(F.count("*").alias("images"))
    write_parquet(counts, f"{out_dir}/report")
    return refreshed


def refresh_feature_table(
    spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT, out_dir: str | None = None
) -> DataFrame:
    """The feature table that matches the stored images: ``path, label, features, origin``.

    A vector holds if it is valid, comes from the current backbone and is at
    least as new as its image. Such vectors are kept, all others are computed
    again, and those of removed images are dropped. ``out_dir`` (by default a
    new folder) gets the ``table`` (a :class:`SnapshotTable`), ``quarantine``
    with the images that don't decode, and ``report`` with the number of
    vectors kept, computed and dropped. A table that is there already is
    refreshed in place of the stored one.
    """
    out_dir = out_dir or work_dir(spark, "refresh_feature_table")
    table = SnapshotTable(spark, f"{out_dir}/table")
    stored = read_table(spark, tables_dir, "image_features") if table.version() is None else table.read()
    files, weights = read_table(spark, tables_dir, "image_files"), read_table(spark, tables_dir, "model_weights")
    return refresh_features(spark, files, stored, weights, out_dir, root).select("path", "label", "features", "origin")


# ---------------------------------------------------------------- result SQL

RESUME_FEATURE_EXTRACTION_SQL = f"""WITH {LISTED_FILES},
per_path AS (
  SELECT path, count(*) AS n, max(extracted_at) FILTER (WHERE {VALID_VECTOR}) AS latest_valid
  FROM image_features GROUP BY path
)
SELECT l.path, l.label, CASE WHEN p.n IS NULL THEN 'missing'
                             WHEN p.latest_valid IS NULL THEN 'invalid'
                             ELSE 'stale' END AS reason
FROM listed_files l LEFT JOIN per_path p ON l.path = p.path
WHERE l.split = 'Training' AND (p.n IS NULL OR p.latest_valid IS NULL OR p.latest_valid < l.modification_time)"""

NEWEST_VALID_FEATURES_SQL = f"""WITH v AS (
  SELECT DISTINCT path, label, features, extracted_at, model_tag FROM image_features WHERE {VALID_VECTOR}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, model_tag DESC) AS rn FROM v
)
SELECT path, label, features, timezone('UTC', extracted_at) AS extracted_at, model_tag FROM ranked WHERE rn = 1"""
