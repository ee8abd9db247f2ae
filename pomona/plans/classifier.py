"""Recognise images by their component scores with a classifier that is trained once and stored."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona import sinks
from pomona.functions.vectors import array_to_vector, vector_to_array
from pomona.layout import DEFAULT_IMAGE_ROOT, N_COMPONENTS, TEST, TRAINING
from pomona.operators.reduce import Reduction, fit_reduction
from pomona.plans.reduction import valid_features
from pomona.session import scratch_dir, work_dir
from pomona.sources.store import under_split

# Weight of the sum of squared weights beside the mean log-loss.
WEIGHT_PENALTY = 0.05


def fit_classes(scored: DataFrame, penalty: float = WEIGHT_PENALTY, tolerance: float = 1e-9) -> PipelineModel:
    """A multinomial logistic regression on ``label, scores`` that adds ``predicted``, the most probable label.

    Training ends when steps improve the loss by less than ``tolerance`` of it.
    """
    classes = StringIndexer(inputCol="label", outputCol="class").fit(scored)
    # Spark halves the penalty of the squared weights.
    learner = LogisticRegression(
        featuresCol="scores", labelCol="class", family="multinomial",
        regParam=2 * penalty, standardization=False, maxIter=1000, tol=tolerance,
    )
    model = learner.fit(classes.transform(scored))
    return PipelineModel([model, IndexToString(inputCol="prediction", outputCol="predicted", labels=classes.labels)])


def fit_label_classifier(train: DataFrame, model_dir: str, k: int = N_COMPONENTS, penalty: float = WEIGHT_PENALTY) -> None:
    """Fit scaler, axes and a multinomial logistic regression on ``label, features`` and store them in ``model_dir``.

    Rows without a label count for scaler and axes only. Classes are the
    distinct labels as they are written.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    reduction = fit_reduction(train, k)
    reduction.save(f"{model_dir}/reduction")
    scored = reduction.scores(train.filter(F.col("label").isNotNull()))
    with scratch_dir(train.sparkSession, "scored_images") as staging:
        # Every training step would carry the plan behind the scores, axes included, so they are stored first.
        scored = train.sparkSession.read.parquet(sinks.write_parquet(scored.select("label", "scores"), staging))
        scored = scored.withColumn("scores", array_to_vector(F.col("scores")))
        fit_classes(scored, penalty).save(f"{model_dir}/classifier")
    train.unpersist()


def recognised(spark: SparkSession, features: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted``, the most probable class of a stored classifier, and its ``probability``."""
    scored = Reduction.load(spark, f"{model_dir}/reduction").scores(features)
    scored = scored.withColumn("scores", array_to_vector(F.col("scores")))
    found = PipelineModel.load(f"{model_dir}/classifier").transform(scored)
    found = found.withColumn("probability", F.array_max(vector_to_array(F.col("probability"))))
    return found.drop("scores", "rawPrediction", "prediction")


def train_label_classifier(
    spark: SparkSession,
    tables_dir: str,
    root: str = DEFAULT_IMAGE_ROOT,
    k: int = N_COMPONENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Learn the classes of the training images, then recognise every test image: ``path, label, predicted, ...``.

    The model is stored in ``model_dir`` (a new folder if not given), next to
    ``confusion``, the number of test images by label and predicted label.
    """
    model_dir = model_dir or work_dir(spark, "train_label_classifier")
    valid = valid_features(spark, tables_dir)
    fit_label_classifier(valid.filter(under_split(root, TRAINING)), model_dir, k)
    found = recognised(spark, valid.filter(under_split(root, TEST)), model_dir)
    correct = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).alias("correct")
    tested = sinks.write_parquet(found.select("path", "label", "predicted", "probability", correct), f"{model_dir}/tested")
    tested = spark.read.parquet(tested)
    sinks.write_parquet(tested.groupBy("label", "predicted").agg(F.count("*").alias("images")), f"{model_dir}/confusion")
    return tested


def cross_validate_components(
    spark: SparkSession,
    tables_dir: str,
    root: str = DEFAULT_IMAGE_ROOT,
    components: tuple[int, ...] = (10, 20, 50, 100),
    folds: int = 3,
) -> DataFrame:
    """How many training images are recognised with different numbers of components: ``components, images, correct, accuracy``.

    Images are dealt into folds by a digest of their path. Scaler, axes and
    classifier learn from all folds but one and then recognise the images of
    that one, so no image takes part in its own prediction. The axes of a fold
    are fitted once; smaller numbers of components take the strongest of them.
    """
    fold = F.conv(F.substring(F.md5("path"), 1, 8), 16, 10).cast("long") % folds
    rows = valid_features(spark, tables_dir).filter(under_split(root, TRAINING) & F.col("label").isNotNull())
    rows = rows.select("label", "features", fold.alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    images, correct = rows.count(), dict.fromkeys(components, 0)
    for held_out in range(folds):
        reduction = fit_reduction(rows.filter(F.col("fold") != held_out), max(components)).without_flat_axes()
        with scratch_dir(spark, "scored_images") as staging:
            scored = reduction.scores(rows).select("label", "fold", "scores")
            scored = spark.read.parquet(sinks.write_parquet(scored, staging))

            def recognise(k: int) -> int:
                leading = scored.withColumn("scores", array_to_vector(F.slice("scores", 1, k)))
                model = fit_classes(leading.filter(F.col("fold") != held_out), tolerance=1e-6)
                found = model.transform(leading.filter(F.col("fold") == held_out))
                return found.filter(F.col("predicted") == F.col("label")).count()

            # Training is many short jobs in a row, so the classifiers of a fold are trained side by side.
            with ThreadPool(len(components)) as pool:
                for k, found in zip(components, pool.map(inheritable_thread_target(spark)(recognise), components)):
                    correct[k] += found
    rows.unpersist()
    result = [(k, images, n, n / images if images else None) for k, n in correct.items()]
    return spark.createDataFrame(result, "components int, images bigint, correct bigint, accuracy double")
