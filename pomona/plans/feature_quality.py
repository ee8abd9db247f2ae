"""Feature-table checks: validity, repeats, widths, drift and backbone agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.paths import file_name, matches_glob
from pomona.functions.vectors import all_finite, dot, is_valid_vector, squared_norm
from pomona.layout import DEFAULT_IMAGE_ROOT, FEATURE_DIM, IMAGE_GLOB, NEW_MODEL_TAG, OLD_MODEL_TAG, TEST, TRAINING
from pomona.plans.store_sql import ROOT, SCANNED_FILES, VALID_VECTOR, VISIBLE
from pomona.session import work_dir
from pomona.sources.features import FEATURE_COLUMNS, row_digest, row_hash, valid_rows
from pomona.sources.store import scanned_files, under_root, under_split
from pomona.sources.tables import read_table


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_features")


def invalid_feature_rows(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Rows that cannot enter the reduction, with the first failing reason."""
    n = F.when(F.col("features").isNotNull(), F.size("features"))
    reason = (
        F.when(F.col("features").isNull(), "null_features")
        .when(F.size("features") != dim, "wrong_length")
        .when(~all_finite(F.col("features")), "non_finite")
    )
    return features.select(
        "path", "extracted_at", "model_tag", n.cast("int").alias("n_values"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def validate_feature_rows(spark: SparkSession, tables_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Write every failing feature row to a quarantine table and return it."""
    out = work_dir(spark, "quarantine", "feature_rows")
    invalid_feature_rows(_features(spark, tables_dir), dim).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repeated_feature_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths with two or more feature rows, separating exact repeats from re-extractions."""
    feats = _features(spark, tables_dir).select(
        "path",
        "extracted_at",
        row_digest(*FEATURE_COLUMNS).alias("_row"),
        row_digest("features").alias("_vec"),
    )
    agg = feats.groupBy("path").agg(
        F.count("*").alias("rows"),
        F.count_distinct("_row").alias("distinct_rows"),
        F.count_distinct("_vec").alias("distinct_vectors"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return agg.filter(F.col("rows") >= 2)


def feature_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, paths and non-finite rows per (model tag, vector length)."""
    feats = _features(spark, tables_dir)
    n = F.when(F.col("features").isNotNull(), F.size("features")).cast("int")
    bad = F.coalesce(~all_finite(F.col("features")), F.lit(False))
    return feats.groupBy("model_tag", n.alias("n_values")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("path").alias("paths"),
        F.sum(bad.cast("long")).alias("non_finite_rows"),
    )


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def extraction_backlog_by_day(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """How many stored images had a current vector at the end of each UTC day, and how many still waited.

    An image waits from the day of an upload until the day of the first valid
    vector that is at least as new. Uploads and vectors are first reduced to
    one row per image and day, so that an image with very many of them takes
    no more than one row a day. Each such row then changes the daily totals.
    Emptied images don't count.
    """
    split = F.lit(False)
    for name in (TRAINING, TEST):
        split |= under_split(root, name)
    is_image = under_root(root) & split & matches_glob(file_name(F.col("path")), IMAGE_GLOB)
    version = F.struct(F.col("modification_time").alias("time"), F.col("length").alias("length"))
    uploads = read_table(spark, tables_dir, "image_files").filter(is_image & F.col("modification_time").isNotNull())
    uploads = uploads.select("path", utc_date(F.col("modification_time")).alias("day"), version.alias("version"))
    vectors = valid_rows(_features(spark, tables_dir).filter(is_image & F.col("extracted_at").isNotNull()))
    vectors = vectors.select("path", utc_date(F.col("extracted_at")).alias("day"), "extracted_at")
    daily = uploads.unionByName(vectors, allowMissingColumns=True).groupBy("path", "day")
    daily = daily.agg(F.max("version").alias("version"), F.max("extracted_at").alias("extracted_at"))

    whole = Window.partitionBy("path")
    later = whole.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    next_day = lambda column: F.min(F.when(F.col(column).isNotNull(), F.col("day"))).over(later)
    states = daily.select(
        "day",
        "version",
        F.count("version").over(whole).alias("uploads"),
        next_day("version").alias("replaced"),
        F.when(F.col("extracted_at") >= F.col("version.time"), F.col("day")).otherwise(next_day("extracted_at")).alias("done"),
    ).filter("uploads > 0")
    counted = F.col("version.length") > 0
    done = counted & (F.col("done") < F.coalesce("replaced", F.date_add("done", 1)))
    change = lambda day, images, finished: F.struct(day.alias("day"), F.lit(images).alias("images"), F.lit(finished).alias("done"))
    changes = F.array(
        change(F.col("day"), 0, 0),
        F.when(counted, change(F.col("day"), 1, 0)),
        F.when(counted & F.col("replaced").isNotNull(), change(F.col("replaced"), -1, 0)),
        F.when(done, change(F.col("done"), 0, 1)),
        F.when(done & F.col("replaced").isNotNull(), change(F.col("replaced"), 0, -1)),
    )
    by_day = states.select(F.inline(F.array_compact(changes))).groupBy("day").agg(F.sum("images").alias("images"), F.sum("done").alias("done"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select("day", F.sum("images").over(so_far).alias("images"), F.sum("done").over(so_far).alias("done"))
    return totals.withColumn("backlog", F.col("images") - F.col("done"))


def feature_drift_by_week(spark: SparkSession, tables_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Weekly rows, mean vector length and zero share per backbone version.

    Per-row metrics are computed first, so deduplicating exact repeats moves
    three numbers per row instead of the vector.
    """
    feats = _features(spark, tables_dir).filter(is_valid_vector(F.col("features"), dim))
    per_row = feats.select(
        "path",
        "label",
        "extracted_at",
        "model_tag",
        row_digest("features").alias("_vec"),
        F.sqrt(squared_norm(F.col("features"))).alias("_norm"),
        F.size(F.filter("features", lambda x: x == 0)).alias("_zeros"),
    ).dropDuplicates(["path", "label", "extracted_at", "model_tag", "_vec"])
    week = F.date_trunc("week", F.to_utc_timestamp(F.col("extracted_at"), F.current_timezone()))
    return per_row.groupBy(F.to_date(week).alias("week"), "model_tag").agg(
        F.count("*").alias("rows"),
        F.avg("_norm").alias("mean_norm"),
        (F.sum("_zeros") / (F.count("*") * F.lit(dim))).alias("zero_share"),
    )


def model_tag_agreement(
    spark: SparkSession,
    tables_dir: str,
    old_tag: str = OLD_MODEL_TAG,
    new_tag: str = NEW_MODEL_TAG,
    dim: int = FEATURE_DIM,
) -> DataFrame:
    """Cosine and largest element difference between two backbones' latest vectors per path.

    One aggregation keyed by path picks each tag's latest vector with
    ``max_by``; the largest and smallest row hashes at that time reveal ties
    between different rows, which make the path ambiguous and skip it.
    """
    feats = _features(spark, tables_dir).filter(is_valid_vector(F.col("features"), dim))
    feats = feats.filter(F.col("model_tag").isin(old_tag, new_tag)).withColumn(
        "_h", row_hash("label", "features")
    )
    aggs = []
    for i, tag in enumerate((old_tag, new_tag)):
        mine = F.col("model_tag") == tag
        order = F.when(mine, F.struct("extracted_at", "_h"))
        aggs += [
            F.max_by("features", order).alias(f"_v{i}"),
            F.max(order).alias(f"_hi{i}"),
            F.max(F.when(mine, F.struct(F.col("extracted_at"), F.bitwise_not("_h").alias("_nh")))).alias(f"_lo{i}"),
        ]
    agg = feats.groupBy("path").agg(*aggs)
    unique = F.lit(True)
    for i in range(2):
        unique = unique & (F.col(f"_hi{i}._h") == F.bitwise_not(F.col(f"_lo{i}._nh")))
    both = agg.filter(F.col("_v0").isNotNull() & F.col("_v1").isNotNull() & unique)
    n0 = F.sqrt(squared_norm(F.col("_v0")))
    n1 = F.sqrt(squared_norm(F.col("_v1")))
    cosine = F.when((n0 > 0) & (n1 > 0), dot(F.col("_v0"), F.col("_v1")) / (n0 * n1))
    diff = F.array_max(F.zip_with("_v0", "_v1", lambda a, b: F.abs(a.cast("double") - b.cast("double"))))
    return both.select("path", cosine.alias("cosine"), diff.alias("max_abs_diff"))


def orphan_feature_rows(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Feature rows whose path is not a current stored file, grouped by path.

    Paths are compared exactly (case and Unicode form included) with an
    anti-join on the scanned file paths.
    """
    feats = _features(spark, tables_dir).groupBy("path").agg(
        F.count("*").alias("rows"), F.max("extracted_at").alias("latest_extracted_at")
    )
    stored = scanned_files(read_table(spark, tables_dir, "image_files"), root).select("path")
    return feats.join(stored, "path", "left_anti")


# ---------------------------------------------------------------- result SQL

VALIDATE_FEATURE_ROWS_SQL = """SELECT path, timezone('UTC', extracted_at) AS extracted_at, model_tag,
  len(features)::INT AS n_values,
  CASE WHEN features IS NULL THEN 'null_features'
       WHEN len(features) <> 1280 THEN 'wrong_length'
       ELSE 'non_finite' END AS reason
FROM image_features
WHERE features IS NULL OR len(features) <> 1280
   OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0"""

REPEATED_FEATURE_PATHS_SQL = """SELECT path, count(*) AS rows,
  count(DISTINCT (label, features, extracted_at, model_tag)) AS distinct_rows,
  count(DISTINCT [features]) AS distinct_vectors,
  timezone('UTC', min(extracted_at)) AS first_extracted_at,
  timezone('UTC', max(extracted_at)) AS last_extracted_at
FROM image_features GROUP BY path HAVING count(*) >= 2"""

FEATURE_WIDTH_PROFILE_SQL = """SELECT model_tag, len(features)::INT AS n_values, count(*) AS rows,
  count(DISTINCT path) AS paths,
  count(*) FILTER (WHERE len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0) AS non_finite_rows
FROM image_features GROUP BY 1, 2"""

FEATURE_DRIFT_BY_WEEK_SQL = f"""WITH v AS (
  SELECT DISTINCT path, label, features, extracted_at, model_tag FROM image_features WHERE {VALID_VECTOR}
)
SELECT date_trunc('week', timezone('UTC', extracted_at))::DATE AS week, model_tag, count(*) AS rows,
  avg(sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE)))) AS mean_norm,
  sum(len(list_filter(features, lambda x: x = 0))) / (count(*) * 1280.0) AS zero_share
FROM v GROUP BY 1, 2"""

MODEL_TAG_AGREEMENT_SQL = f"""WITH v AS (
  SELECT DISTINCT path, label, features, extracted_at, model_tag FROM image_features
  WHERE {VALID_VECTOR} AND model_tag IN ('backbone-a0', 'backbone-a1')
),
top AS (
  SELECT * FROM (SELECT *, max(extracted_at) OVER (PARTITION BY path, model_tag) AS mx FROM v) WHERE extracted_at = mx
),
per_tag AS (
  SELECT path, model_tag, count(*) AS n, any_value(features) AS f FROM top GROUP BY path, model_tag
),
ok AS (
  SELECT path FROM per_tag GROUP BY path HAVING count(*) = 2 AND max(n) = 1
),
pairs AS (
  SELECT o.path, a.f AS fa, b.f AS fb FROM ok o
  JOIN per_tag a ON a.path = o.path AND a.model_tag = 'backbone-a0'
  JOIN per_tag b ON b.path = o.path AND b.model_tag = 'backbone-a1'
)
SELECT path,
  CASE WHEN list_sum(list_transform(fa, lambda x: x::DOUBLE * x)) > 0 AND list_sum(list_transform(fb, lambda x: x::DOUBLE * x)) > 0
       THEN list_sum(list_transform(list_zip(fa, fb), lambda p: p[1]::DOUBLE * p[2]::DOUBLE))
            / (sqrt(list_sum(list_transform(fa, lambda x: x::DOUBLE * x))) * sqrt(list_sum(list_transform(fb, lambda x: x::DOUBLE * x))))
  END AS cosine,
  list_max(list_transform(list_zip(fa, fb), lambda p: abs(p[1]::DOUBLE - p[2]::DOUBLE))) AS max_abs_diff
FROM pairs"""

ORPHAN_FEATURE_ROWS_SQL = f"""WITH {SCANNED_FILES}
SELECT path, count(*) AS rows, timezone('UTC', max(extracted_at)) AS latest_extracted_at
FROM image_features WHERE path NOT IN (SELECT path FROM scanned_files) GROUP BY path"""

EXTRACTION_BACKLOG_BY_DAY_SQL = f"""WITH versions AS (
  SELECT path, modification_time AS time, length FROM image_files
  WHERE {VISIBLE} AND ends_with(path, '.jpg') AND (starts_with(path, '{ROOT}/Training/') OR starts_with(path, '{ROOT}/Test/'))
),
vectors AS (
  SELECT path, extracted_at AS time FROM image_features WHERE {VALID_VECTOR} AND path IN (SELECT path FROM versions)
),
days AS (
  SELECT timezone('UTC', time)::DATE AS day FROM versions UNION SELECT timezone('UTC', time)::DATE FROM vectors
),
current AS (
  SELECT day, path, max(row(time, length)) AS version
  FROM days JOIN versions ON timezone('UTC', time)::DATE <= day GROUP BY day, path
),
states AS (
  SELECT c.day, c.path, bool_or(coalesce(v.time >= c.version[1], false)) AS done
  FROM current c LEFT JOIN vectors v ON v.path = c.path AND timezone('UTC', v.time)::DATE <= c.day
  WHERE c.version[2] > 0 GROUP BY c.day, c.path
)
SELECT day, count(path) AS images, count(*) FILTER (WHERE done) AS done, count(path) FILTER (WHERE NOT done) AS backlog
FROM days LEFT JOIN states USING (day) GROUP BY day"""
