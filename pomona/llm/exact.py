"""Exact deduplication by deterministic block naming.

The normalised text is cut into blocks of a fixed number of bytes. Distinct
blocks are sorted and numbered; then the names of adjacent blocks are paired,
the distinct pairs sorted and numbered in turn, and so on, until each document
is left with one integer. Two documents end with the same integer on the same
level exactly when their texts are equal.

Blocks travel as 64-bit keys. Before a key is used, one pass over all distinct
blocks proves that no two of them share it; if two did, all keys are drawn
again with another seed. Names are therefore free of collisions, while block
contents cross the network once at most, after map-side deduplication.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.texts import SPACES, numbered, stored, whole_text

BLOCK_BYTES = 16_384


def block_key(block: Column, seed: int) -> Column:
    """A 64-bit key of a block's bytes."""
    return F.xxhash64(F.lit(seed), block)


def _blocks(text: Column, block_bytes: int) -> Column:
    """The UTF-8 bytes of the text in blocks; an empty text has one empty block."""
    data = F.encode(text, "UTF-8")
    last = F.greatest(F.ceil(F.octet_length(text) / block_bytes), F.lit(1)) - 1
    return F.transform(
        F.sequence(F.lit(0), last.cast("int")),
        lambda i: data.substr(i * block_bytes + 1, F.lit(block_bytes)),
    )


def _keys_are_unique(texts: DataFrame, seed: int, block_bytes: int, key) -> bool:
    blocks = texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
    distinct = blocks.select(key(F.col("block"), seed).alias("key"), "block").distinct()
    return distinct.groupBy("key").count().where("count > 1").isEmpty()


def _named(parts: DataFrame, level: int) -> DataFrame:
    """Replace each pair (``left``, ``right``) by the integer of its place among the sorted distinct pairs."""
    pairs = parts.select("left", "right").distinct().orderBy("left", "right")
    names = stored(pairs.withColumn("name", F.monotonically_increasing_id()), f"block-names-{level}")
    matched = parts.join(names, ["left", "right"])
    return stored(matched.select("row", "place", "parts", "name"), f"named-parts-{level}")


def _identities(rows: DataFrame) -> DataFrame:
    """(``row``, ``level``, ``name``) from each row's block keys."""
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 0
    parts = rows.select("row", F.size("keys").alias("parts"), F.posexplode("keys").alias("place", "left"))
    parts = parts.withColumn("right", F.lit(-1).cast("long"))
    finished = None
    for level in count():
        named = _named(parts, level)
        done = named.where("parts = 1").select("row", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionByName(done)
        if longest <= 1:
            return finished
        longest = (longest + 1) // 2
        is_left = F.col("place") % 2 == 0
        parts = (
            named.where("parts > 1")
            .groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(
                F.ceil(F.first("parts") / 2).cast("int").alias("parts"),
                F.max(F.when(is_left, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~is_left, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )


def _grouped(texts: DataFrame, block_bytes: int, key) -> DataFrame:
    """``texts`` has ``row``, ``id`` and the raw ``text``."""
    texts = texts.withColumn("text", F.regexp_replace(whole_text(F.col("text")), SPACES, " "))
    for seed in count():
        if _keys_are_unique(texts, seed, block_bytes, key):
            break
    keys = F.transform(_blocks(F.col("text"), block_bytes), lambda block: key(block, seed))
    rows = stored(texts.select("row", "id", F.sha2("text", 256).alias("text_sha256"), keys.alias("keys")), "block-keys")
    members = rows.drop("keys").join(_identities(rows), "row")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    groups = members.groupBy("level", "name").agg(first.alias("keep"), F.count("*").alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        "row",
        F.col("id"),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, key=block_key
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; null counts as empty. Returns the id,
    ``keep_id`` (the smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Among rows that repeat an id, one
    is kept; a null id stays only where the whole group has none. An empty
    table gives an empty result.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    return _grouped(texts, block_bytes, key).drop("row").withColumnRenamed("id", id_col)


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that stay, with all their columns: one for each distinct text."""
    rows = numbered(docs, "exact-input")
    texts = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    dropped = stored(_grouped(texts, block_bytes, block_key).where("not kept").select("row"), "exact-copies")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
