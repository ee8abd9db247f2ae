"""The corpus operators applied to the tables of a folder, one job each.

Every job takes ``(spark, tables_dir)`` and returns one row per document, page
or packed piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm import exact, language, maxent, mixing, packing, passages, quality, simhash, token_shards, warc, whitening, wrappers
from pomona.session import work_dir
from pomona.sources.tables import read_table


def _held_out(folds: int) -> Column:
    """A fixed fold of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.copy_groups(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read back the type, size and digest of each record."""
    path = work_dir(spark, "llm", "archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).withColumnRenamed("page", "page_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed(read_table(spark, tables_dir, "documents"), with_ids=False)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, in training order."""
    return mixing.mixture_report(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _held_out(4))
    model = language.fit_languages(docs.where("not held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model, F.col("text"))
    return found.drop("text")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    return simhash.near_copy_groups(read_table(spark, tables_dir, "documents"))


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and read each back through the shards' indexes."""
    path = work_dir(spark, "llm", "token-shards")
    token_shards.write_token_shards(read_table(spark, tables_dir, "documents"), path)
    return token_shards.read_token_shards(spark, path).withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it and its host pass the rules."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, read with the wrapper of its host."""
    return wrappers.extract_main_text(read_table(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from all documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", _held_out(7).alias("held_out"), "text")
    texts = maxent.encoded(docs)
    model, counts = maxent.train(texts.where("not doc.held_out"))
    return maxent.score(texts, model, counts).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's scores on the four strongest principal components, scaled to variance one.

    ``deviation`` is null where it doesn't fit 64 bits.
    """
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is passages that occur elsewhere, and a digest of the rest."""
    found = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
