"""Extraction and reduction runs that write their outputs.

``extract_image_features`` lists images, quarantines undecodable files and
writes the feature table; ``reduce_image_features`` reloads a feature table,
quarantines invalid rows and writes the reduced table plus the scaler and
axes as tables; ``image_tree_to_components`` chains both and exports the
single CSV. Inference runs once: its output is written before anything reads
it again.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona import sinks
from pomona.layout import DEFAULT_IMAGE_ROOT, FEATURE_DIM, N_COMPONENTS, TRAINING
from pomona.operators.backbone import OnnxBackbone, broadcast_model, featurize_images, load_grid_backbone
from pomona.operators.reduce import fit_reduction
from pomona.plans.feature_quality import invalid_feature_rows
from pomona.session import scratch_dir, work_dir
from pomona.sources.features import latest_valid_features
from pomona.sources.store import list_image_folder, listed_files
from pomona.sources.tables import read_table

log = logging.getLogger(__name__)

# Listed images per inference task when sizing the rebalance before inference.
IMAGES_PER_TASK = 512
# Largest serialised model read to the driver and broadcast.
MAX_MODEL_BYTES = 512 * 1024 * 1024


@dataclass
class ExtractionRun:
    features_path: str
    quarantine_path: str
    images: int
    classes: int
    partitions: int


def listing_counts(spark: SparkSession, listed: DataFrame) -> tuple[int, int, int]:
    """Listed images, classes (null counts as one) and the inference partition count.

    Reads metadata only; the partition count gives each inference task about
    :data:`IMAGES_PER_TASK` images and never fewer tasks than the cluster has cores.
    """
    counts = listed.agg(F.count("*").alias("n"), F.count_distinct(F.struct("label")).alias("c")).first()
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(counts["n"] / IMAGES_PER_TASK))
    return counts["n"], counts["c"], partitions


def partition_profile(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Images and bytes per inference partition, dealt as extraction deals them."""
    files = read_table(spark, tables_dir, "image_files")
    _, _, partitions = listing_counts(spark, listed_files(files, root, TRAINING))
    spread = listed_files(files, root, TRAINING, with_content=True, partitions=partitions)
    return spread.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count("*").alias("images"), F.sum("length").alias("bytes")
    )


def write_extraction(
    spark: SparkSession,
    listed: DataFrame,
    counts: tuple[int, int, int],
    backbone,
    out_dir: str,
    features_path: str | None = None,
) -> ExtractionRun:
    """Featurise ``path, label, content`` and write ``features``, ``quarantine`` and ``report`` under ``out_dir``.

    ``features_path`` puts the feature table elsewhere. ``counts`` are those
    of :func:`listing_counts`, and ``listed`` is already dealt over the
    partitions. Inference runs once: both tables are split from its staged
    output, which is deleted afterwards. The one-row report holds the listed
    images, classes, inference partitions, feature rows and quarantined files.
    """
    images, classes, partitions = counts
    log.info("listed %d images in %d classes; inference over %d partitions", images, classes, partitions)
    staged = featurize_images(listed, broadcast_model(spark, backbone), passthrough=("path", "label"), keep_failures=True)
    with scratch_dir(spark, "staged_features") as staging:
        sinks.write_parquet(staged, staging)
        done = spark.read.parquet(staging)
        features_path = sinks.write_features(done.filter(F.col("reason").isNull()), features_path or f"{out_dir}/features")
        quarantine_path = sinks.write_parquet(
            done.filter(F.col("reason").isNotNull()).select("path", "label", "reason"), f"{out_dir}/quarantine"
        )
        written = done.agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("feature_rows"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
        )
        report = written.select(
            F.lit(images).cast("bigint").alias("images"),
            F.lit(classes).cast("bigint").alias("classes"),
            F.lit(partitions).cast("int").alias("partitions"),
            "feature_rows",
            "quarantined",
        )
        sinks.write_parquet(report, f"{out_dir}/report")
    return ExtractionRun(features_path, quarantine_path, images, classes, partitions)


def extract_features(
    spark: SparkSession,
    files: DataFrame,
    backbone,
    out_dir: str,
    root: str = DEFAULT_IMAGE_ROOT,
    split: str = TRAINING,
    features_path: str | None = None,
) -> ExtractionRun:
    """Featurise the listed images of a table of file versions; see :func:`write_extraction`."""
    counts = listing_counts(spark, listed_files(files, root, split))
    listed = listed_files(files, root, split, with_content=True, partitions=counts[2])
    return write_extraction(spark, listed, counts, backbone, out_dir, features_path)


def extract_image_features(spark: SparkSession, tables_dir: str, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Feature table of the listed training images: ``path, label, features``."""
    run = extract_features(
        spark,
        read_table(spark, tables_dir, "image_files"),
        load_grid_backbone(read_table(spark, tables_dir, "model_weights")),
        work_dir(spark, "extract_image_features"),
        root,
    )
    return spark.read.parquet(run.features_path)


def load_onnx_backbone(spark: SparkSession, model_path: str, output: str, input_size: int = 224) -> OnnxBackbone:
    """Read a serialised ONNX model with Spark (one file, size-checked) into a backbone."""
    meta = spark.read.format("binaryFile").load(model_path).select("path", "length")
    rows = meta.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one model file at {model_path}, found {len(rows)}")
    if rows[0].length > MAX_MODEL_BYTES:
        raise ValueError(f"model file of {rows[0].length} bytes exceeds {MAX_MODEL_BYTES}")
    content = spark.read.format("binaryFile").load(model_path).select("content").first()["content"]
    return OnnxBackbone(bytes(content), output=output, input_size=input_size)


def extract_mobilenet_features(
    spark: SparkSession,
    tables_dir: str,
    model_path: str,
    output: str = "features",
    root: str = DEFAULT_IMAGE_ROOT,
) -> DataFrame:
    """Feature table from a user-supplied ONNX backbone (for example MobileNetV2 cut before its classifier).

    ``output`` names the pooled-feature output of the model; inputs are
    224 x 224 RGB images scaled to -1..1 in NHWC order.
    """
    run = extract_features(
        spark,
        read_table(spark, tables_dir, "image_files"),
        load_onnx_backbone(spark, model_path, output),
        work_dir(spark, "extract_mobilenet_features"),
        root,
    )
    return spark.read.parquet(run.features_path)


@dataclass
class ReductionRun:
    reduced_path: str
    quarantine_path: str
    scaler_path: str
    axes_path: str
    images: int
    classes: int
    dim: int
    k: int
    variance_pct: float


def reduce_features(
    spark: SparkSession,
    features: DataFrame,
    out_dir: str,
    k: int = N_COMPONENTS,
    dim: int = FEATURE_DIM,
    reduced_path: str | None = None,
) -> ReductionRun:
    """Validate, fit and write ``reduced``, ``quarantine``, ``scaler`` and ``axes`` under ``out_dir``.

    ``reduced_path`` puts the reduced table elsewhere.
    """
    quarantine = sinks.write_parquet(invalid_feature_rows(features, dim), f"{out_dir}/quarantine")
    valid = latest_valid_features(features, dim).persist(StorageLevel.MEMORY_AND_DISK)
    red = fit_reduction(valid, k)
    scored = red.scores(valid).select(
        "path", "label", F.col("scores").cast("array<float>").alias("pca_features")
    )
    reduced = sinks.write_reduced(scored, reduced_path or f"{out_dir}/reduced")
    scaler = sinks.write_parquet(red.scaler_table(spark), f"{out_dir}/scaler")
    axes = sinks.write_parquet(red.loadings_table(spark), f"{out_dir}/axes")
    valid.unpersist()
    back = spark.read.parquet(reduced)
    stats = back.agg(F.count("*").alias("n"), F.count_distinct(F.struct("label")).alias("c")).first()
    pct = round(float(red.ratios.sum()) * 100.0, 2)
    return ReductionRun(reduced, quarantine, scaler, axes, stats["n"], stats["c"], red.dim, red.k, pct)


def reduce_image_features(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Reduced table of the stored feature vectors: ``path, label, pca_features``."""
    out = work_dir(spark, "reduce_image_features")
    run = reduce_features(spark, read_table(spark, tables_dir, "image_features"), out, k)
    return spark.read.parquet(run.reduced_path)


def export_csv(spark: SparkSession, reduced_path: str, csv_path: str, k: int, parts: int = 1) -> str:
    """Widen the stored reduced table and write it as CSV with a header (one part by default)."""
    wide = sinks.wide_components(spark.read.parquet(reduced_path), k)
    return sinks.write_single_csv(wide, csv_path, parts)


def export_components_csv(spark: SparkSession, tables_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """One wide CSV of the component scores (label, f_0 .. f_49), read back."""
    out = work_dir(spark, "export_components_csv")
    run = reduce_features(spark, read_table(spark, tables_dir, "image_features"), out, k)
    path = export_csv(spark, run.reduced_path, f"{out}/csv", k)
    return sinks.read_csv_export(spark, path, k)


SUMMARY = (
    "images bigint, classes bigint, original_dim int, pca_dim int, variance_pct double, "
    "features_path string, reduced_path string, csv_path string"
)


def components_from_features(
    spark: SparkSession,
    extraction: ExtractionRun,
    out_dir: str,
    k: int = N_COMPONENTS,
    reduced_path: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Reduce a written feature table, export the scores and return the one-row summary of the run."""
    stored = spark.read.parquet(extraction.features_path)
    features = stored.withColumn("extracted_at", F.current_timestamp()).withColumn("model_tag", F.lit("run"))
    dim = stored.select(F.size("features")).first()
    reduction = reduce_features(spark, features, f"{out_dir}/reduce", k, dim[0] if dim else FEATURE_DIM, reduced_path)
    csv_path = export_csv(spark, reduction.reduced_path, csv_path or f"{out_dir}/csv", k)
    row = (
        reduction.images, extraction.classes, reduction.dim, reduction.k, reduction.variance_pct,
        extraction.features_path, reduction.reduced_path, csv_path,
    )
    return spark.createDataFrame([row], SUMMARY)


def image_tree_to_components(
    spark: SparkSession,
    tables_dir: str,
    root: str = DEFAULT_IMAGE_ROOT,
    k: int = N_COMPONENTS,
    features_path: str | None = None,
    reduced_path: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """The whole flow from stored images to feature table, reduced table and CSV; returns the summary.

    The three tables replace what is at the given locations; those not given
    go to new folders below the shared work folder.
    """
    out = work_dir(spark, "image_tree_to_components")
    extraction = extract_features(
        spark,
        read_table(spark, tables_dir, "image_files"),
        load_grid_backbone(read_table(spark, tables_dir, "model_weights")),
        f"{out}/extract",
        root,
        features_path=features_path,
    )
    return components_from_features(spark, extraction, out, k, reduced_path, csv_path)


def image_folder_to_components(
    spark: SparkSession,
    images_dir: str,
    backbone,
    features_path: str,
    reduced_path: str,
    csv_path: str,
    split: str = TRAINING,
    k: int = N_COMPONENTS,
) -> DataFrame:
    """The whole flow from a folder of images to feature table, reduced table and CSV; returns the summary.

    Reads the ``.jpg`` files below ``images_dir/split``, each in the folder of
    its class. Paths in the tables start below ``images_dir``. The three
    outputs replace what is at their locations and have a row per image that
    decodes; the others are listed in a quarantine table beside the features,
    at ``features_path`` with ``_quarantine`` added.
    """
    counts = listing_counts(spark, list_image_folder(spark, images_dir, split))
    listed = list_image_folder(spark, images_dir, split).repartition(counts[2])
    with scratch_dir(spark, "image_folder") as out:
        extraction = write_extraction(spark, listed, counts, backbone, out, features_path)
        quarantined = spark.read.parquet(extraction.quarantine_path)
        sinks.write_parquet(quarantined, f"{features_path.rstrip('/')}_quarantine")
        return components_from_features(spark, extraction, out, k, reduced_path, csv_path)
