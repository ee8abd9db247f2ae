"""SQL fragments describing the store listing rules, for result statements in DuckDB.

The result statements restate what a job returns in plain SQL over the input
tables (registered as views under their names). They are used by the tests
to check the Spark jobs; they are not part of the jobs.
"""

# Image root of the stored files and the two splits.
ROOT = "s3a://img-lake-q7/fruit-dataset/fruit-images"

# Current version of every stored path: latest modification time, then larger length.
CURRENT_FILES = """
current_files AS (
  SELECT path, modification_time, length, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM image_files) WHERE rn = 1
)"""

# Path below the root with no hidden segment ('_' or '.') after the root.
VISIBLE = (
    f"starts_with(path, '{ROOT}/') AND len(list_filter(string_split(substr(path, {len(ROOT) + 2}), '/'), "
    "lambda s: starts_with(s, '_') OR starts_with(s, '.'))) = 0"
)

# Scanned files: current, non-empty, visible.
SCANNED_FILES = f"""{CURRENT_FILES},
scanned_files AS (SELECT * FROM current_files WHERE length > 0 AND {VISIBLE})"""

# Listed training and test images.
LISTED_FILES = f"""{SCANNED_FILES},
listed_files AS (
  SELECT *, string_split(path, '/')[-2] AS label,
         CASE WHEN starts_with(path, '{ROOT}/Training/') THEN 'Training'
              WHEN starts_with(path, '{ROOT}/Test/') THEN 'Test' END AS split
  FROM scanned_files WHERE ends_with(path, '.jpg')
    AND (starts_with(path, '{ROOT}/Training/') OR starts_with(path, '{ROOT}/Test/'))
)"""

# A feature row is valid with exactly 1280 finite values.
VALID_VECTOR = "len(features) = 1280 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0"

# One valid vector per path: the latest; paths whose latest distinct rows differ are dropped.
VALID_LATEST = f"""
valid_rows AS (
  SELECT DISTINCT path, label, features, extracted_at, model_tag FROM image_features WHERE {VALID_VECTOR}
),
valid_top AS (
  SELECT * FROM (SELECT *, max(extracted_at) OVER (PARTITION BY path) AS mx FROM valid_rows) WHERE extracted_at = mx
),
valid_latest AS (
  SELECT path, any_value(label) AS label, any_value(features) AS features,
         any_value(extracted_at) AS extracted_at, any_value(model_tag) AS model_tag
  FROM valid_top GROUP BY path HAVING count(*) = 1
)"""

# Element-wise view of the valid latest vectors: one row per (path, dim).
VALID_ELEMENTS = f"""{VALID_LATEST},
elements AS (
  SELECT path, unnest(range(1280)) AS dim, unnest(features)::DOUBLE AS v FROM valid_latest
)"""
