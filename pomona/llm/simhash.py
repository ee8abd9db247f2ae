"""Near-duplicate detection with SimHash fingerprints and a binary trie self-join.

Fingerprints within a few differing bits are found by walking pairs of trie
nodes together: the bits in which two nodes differ add up on the way down, and
a pair is dropped as soon as the sum exceeds the allowed distance.

The trie is cut into subtrees that tasks can walk independently. Two
fingerprints that differ in at most ``d`` bits agree on ``m - d`` of ``m``
bit blocks, so for each choice of ``m - d`` blocks all fingerprints that agree
on them form one subtree, in which those blocks can't add to the distance. The
number of blocks follows the number of fingerprints and so keeps subtrees
small; a subtree that is large all the same is walked in pairs of parts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pomona.llm.components import component_roots
from pomona.llm.texts import lower_ascii, numbered, split_words, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
PART_ROWS = 20_000
TASK_ROWS = 100_000
SUBTREE_ROWS = 64
SLICE = 1 << 16


@F.arrow_udf(LongType())
def majority_bits(hashes: pa.Array) -> pa.Array:
    """The 64 bits that are set in over half of each row's hashes; zero for no hashes."""
    offsets = hashes.offsets.to_numpy()
    values = hashes.values.to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8).reshape(-1, 8)
    out = np.zeros((len(hashes), 8), np.uint8)
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        counts = np.zeros(64, np.int64)
        for at in range(start, end, SLICE):
            counts += np.unpackbits(values[at : min(at + SLICE, end)], axis=1).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(counts * 2 > end - start)
    return pa.array(out.view(">i8").ravel().astype(np.int64))


def fingerprints(docs: DataFrame, text: Column, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (as a signed integer): SimHash over the XXH64 of word shingles, repeats included."""
    docs = docs.withColumn("words", split_words(lower_ascii(text)))
    last = F.greatest(F.size("words") - shingle_words, F.lit(0))
    shingle = lambda i: F.xxhash64(F.array_join(F.slice("words", i + 1, shingle_words), " "))
    hashes = F.when(F.size("words") > 0, F.transform(F.sequence(F.lit(0), last), shingle))
    hashes = F.coalesce(hashes, F.array().cast("array<bigint>"))
    return docs.withColumn("fingerprint", majority_bits(hashes)).drop("words")


def _block_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks, as signed integers, of every choice of blocks on which near fingerprints agree."""
    blocks = max_bits + 1
    while True:
        edges = [round(64 * k / blocks) for k in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        bits = 64 * (blocks - max_bits) // blocks
        if count <= SUBTREE_ROWS << bits or blocks >= 2 * max_bits:
            break
        blocks += 1
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def walk_pairs(subtrees: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of ``prints`` in a common subtree that differ in at most ``max_bits`` bits.

    Both arrays are sorted by subtree, then by fingerprint, so that every trie
    node is a range of rows. A work item is an array of node pairs on one
    level; pairs of small nodes are compared leaf by leaf.
    """
    starts = np.flatnonzero(np.r_[True, subtrees[1:] != subtrees[:-1]])
    ends = np.r_[starts[1:], len(prints)]
    some = ends - starts > 1
    work = [(63, np.stack([starts[some], ends[some], starts[some], ends[some], np.zeros(some.sum(), np.int64)]))]
    found = []
    ones = {}
    while work:
        bit, pairs = work.pop()
        if pairs.shape[1] > SLICE:
            work += [(bit, pairs[:, :SLICE]), (bit, pairs[:, SLICE:])]
            continue
        a0, a1, b0, b1, differing = pairs
        small = (a1 - a0) * (b1 - b0) <= 64
        if small.any() or bit < 0:
            small |= bit < 0
            wide = (b1 - b0)[small]
            sizes = (a1 - a0)[small] * wide
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            wide = np.repeat(wide, sizes)
            left = np.repeat(a0[small], sizes) + within // wide
            right = np.repeat(b0[small], sizes) + within % wide
            near = (left < right) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits)
            found.append((left[near], right[near]))
            pairs = pairs[:, ~small]
            a0, a1, b0, b1, differing = pairs
        if not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        am, bm = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        same = a0 == b0
        children = np.concatenate(
            [
                np.stack([a0, am, b0, bm, differing]),
                np.stack([am, a1, bm, b1, differing]),
                np.stack([a0, am, bm, b1, differing + 1]),
                np.stack([am, a1, b0, bm, differing + 1])[:, ~same],
            ],
            axis=1,
        )
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        work.append((bit - 1, children[:, alive]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in zip(*found)) or (np.zeros(0, np.int64),) * 2


def _least_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the least item that the given pairs connect it to."""
    least = np.arange(count)
    while True:
        lower = np.minimum(least[left], least[right])
        after = least.copy()
        np.minimum.at(after, left, lower)
        np.minimum.at(after, right, lower)
        np.minimum.at(after, least[left], lower)
        np.minimum.at(after, least[right], lower)
        after = after[after]
        if (after == least).all():
            return least
        least = after


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the fingerprints which chains of near pairs connect.

    ``distinct`` holds each ``fingerprint`` once. A task reports its pairs as
    one link per fingerprint at most, so dense groups stay small.
    """
    masks = _block_masks(distinct.count(), max_bits)
    subtrees = F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("node")) for k, mask in enumerate(masks))))
    rows = distinct.select("fingerprint", subtrees.alias("subtree")).select("fingerprint", "subtree.*")
    sizes = rows.groupBy("mask", "node").count().where("count > 1")
    large = stored(sizes.where(F.col("count") > PART_ROWS).select("mask", "node", F.ceil(F.col("count") / PART_ROWS).alias("parts")), "large-subtrees")
    rows = rows.join(large, ["mask", "node"], "left")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda j: j != part)
    meetings = F.transform(others, lambda j: F.least(j, part) * F.col("parts") + F.greatest(j, part))
    rows = rows.withColumn("meeting", F.explode(F.coalesce(meetings, F.array(F.lit(-1).cast("long")))))
    rows = rows.withColumn("subtree", F.xxhash64("mask", "node", "meeting"))
    tasks = max(1, distinct.count() * len(masks) // TASK_ROWS)

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(fingerprint=group.fingerprint.to_numpy().view(np.uint64)).sort_values(["subtree", "fingerprint"])
        prints = group.fingerprint.to_numpy()
        least = _least_linked(len(prints), *walk_pairs(group.subtree.to_numpy(), prints, max_bits))
        linked = np.flatnonzero(least != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[least[linked]].view(np.int64)})

    rows = rows.select("fingerprint", "subtree", F.pmod("subtree", F.lit(tasks)).alias("task"))
    return rows.groupBy("task").applyInPandas(walk, "a bigint, b bigint")


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """Add ``first`` (no_id, id, row), the first document of the group, to (``row``, ``id``, ``fingerprint``)."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    distinct = stored(rows.groupBy("fingerprint").agg(first), "fingerprints")
    roots = component_roots(stored(fingerprint_links(distinct.select("fingerprint"), max_bits), "fingerprint-links"))
    nodes = distinct.join(roots, distinct.fingerprint == roots.node, "left")
    nodes = stored(nodes.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    groups = nodes.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(nodes.select("fingerprint", "root").join(groups, "root"), "fingerprint")


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its ``fingerprint`` in hex and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that a chain of
    links reaches. Texts of fewer words than a shingle hash as a whole. Null
    and wordless texts have fingerprint zero and are linked like any other.
    ``component_id`` is null only where no document of the group has an id.
    """
    slim = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(fingerprints(slim, F.col("text"), shingle_words).drop("text"), "document-fingerprints")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _grouped(rows, max_bits).select(
        F.col("id").alias(id_col), digits.alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns."""
    rows = numbered(docs, "near-input")
    slim = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    prints = stored(fingerprints(slim, F.col("text"), shingle_words).drop("text"), "document-fingerprints")
    dropped = stored(_grouped(prints, max_bits).where("row <> first.row").select("row"), "near-copies")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
