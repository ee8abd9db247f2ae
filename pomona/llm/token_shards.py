"""Token ids of a corpus in binary shards, with a minimal perfect hash index for keyed access.

A shard is one row of a Parquet table: the raw ids of consecutive documents as
one binary payload, where each document ends in it, and an index. The index
sends each of the shard's ``n`` document keys to a slot of its own among ``n``
slots. A slot names the document's entry and holds a fingerprint of its key,
by which absent keys are recognised. Documents are in ascending order of their
keys across shards, so a shard's first and last key tell Spark which shards a
search can skip.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.llm.tokens import ENCODED_ROWS, share_tokenizer, task_encoder

END_ID = 0
SHARD_TOKENS = 4_000_000
NO_KEY = np.iinfo(np.int64).min

SHARDS = (
    "part int, shard int, first_key long, last_key long, tokens long, id_bytes int, payload binary, "
    "keys array<long>, ends array<long>, seeds array<int>, entries array<int>, fingerprints array<long>"
)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(keys: np.ndarray) -> np.ndarray:
    return _mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _slots(hashes: np.ndarray, seeds: np.ndarray, count: int) -> np.ndarray:
    return (_mix(hashes + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(count)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds by bucket and the slot of each key, for distinct ``keys``.

    Buckets of two keys on average take, largest first, a seed that sends all
    their keys to free slots. All buckets of a size try the same seed at once;
    of those that want the same slot, the first takes it and the others go on
    to the next seed. A bucket of one key names its slot, as a negative seed.
    """
    count = len(keys)
    hashes = _hashes(keys)
    buckets = (hashes % np.uint64(count // 2 + 1)).astype(np.int64)
    seeds, slots = np.zeros(count // 2 + 1, np.int32), np.empty(count, np.int64)
    order = np.argsort(buckets, kind="stable")
    _, starts, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    free, taker = np.ones(count, bool), np.empty(count, np.int64)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        groups, seed = order[starts[sizes == size][:, None] + np.arange(size)], 0
        while len(groups):
            seed += 1
            places = _slots(hashes[groups], np.array([seed]), count)
            fits = free[places].all(axis=1) & (np.diff(np.sort(places, axis=1), axis=1) > 0).all(axis=1)
            rows = np.flatnonzero(fits)[::-1]
            taker[places[rows]] = rows[:, None]
            rows = rows[(taker[places[rows]] == rows[:, None]).all(axis=1)]
            slots[groups[rows]], free[places[rows]] = places[rows], False
            seeds[buckets[groups[rows, 0]]] = seed
            groups = np.delete(groups, rows, axis=0)
    singles = order[starts[sizes == 1]]
    slots[singles] = np.flatnonzero(free)
    seeds[buckets[singles]] = -slots[singles] - 1
    return seeds, slots


def find_entries(keys: np.ndarray, seeds: np.ndarray, entries: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """The entry of each key, or -1 where the shard doesn't have it."""
    hashes = _hashes(keys)
    seed = seeds[(hashes % np.uint64(len(entries) // 2 + 1)).astype(np.int64)].astype(np.int64)
    slot = np.where(seed < 0, -seed - 1, _slots(hashes, np.maximum(seed, 0), len(entries)))
    return np.where(fingerprints[slot] == _mix(hashes).view(np.int64), entries[slot], -1)


def _shard(part: int, number: int, keys: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    known = np.array([NO_KEY if key is None else key for key in keys], np.int64)
    distinct, first = np.unique(known, return_index=True)
    seeds, slots = build_index(distinct)
    entries, fingerprints = np.empty(len(slots), np.int32), np.empty(len(slots), np.int64)
    entries[slots], fingerprints[slots] = first, _mix(_hashes(distinct)).view(np.int64)
    ends = np.cumsum([len(x) for x in ids])
    row = {
        "part": part, "shard": number, "first_key": keys[0], "last_key": keys[-1], "tokens": int(ends[-1]),
        "id_bytes": ids[0].itemsize, "payload": np.concatenate(ids).tobytes(),
        "keys": keys, "ends": ends, "seeds": seeds, "entries": entries, "fingerprints": fingerprints,
    }
    small, large = pa.int32(), pa.int64()
    types = [small, small, large, large, large, small, pa.binary(), pa.list_(large), pa.list_(large), pa.list_(small), pa.list_(small), pa.list_(large)]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def write_token_shards(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of the integer ids.

    Null texts are just the end id. Null ids come first. Repeated ids are all
    written, next to each other. A document longer than a shard has one alone.
    """
    model = share_tokenizer(docs.sparkSession, tokenizer)
    order = ["key", "tie"]
    slim = docs.select(F.col(f"`{id_col}`").cast("long").alias("key"), F.col(f"`{text_col}`").alias("text"))
    ordered = slim.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = task_encoder(model), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                rows = batch.slice(at, ENCODED_ROWS)
                for key, found in zip(rows["key"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                    if keys and size + len(found) >= shard_tokens:
                        yield _shard(part, number, keys, ids)
                        keys, ids, size, number = [], [], 0, number + 1
                    keys.append(key)
                    ids.append(np.append(found, encoder.dtype.type(end_id)))
                    size += len(ids[-1])
        if keys:
            yield _shard(part, number, keys, ids)

    shards = ordered.select("key", "text").mapInArrow(encode, SHARDS)
    shards.write.option("compression", "zstd").parquet(path)


def _looked_up(shards: DataFrame, wanted: np.ndarray | None, with_ids: bool) -> DataFrame:
    names = ["key", "in_shard", "n_tokens", "ids_crc32", "part", "shard", *["ids"] * with_ids]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k] for name in batch.schema.names}
                keys, ends, seeds, entries, prints = (
                    row[name].values.to_numpy(zero_copy_only=False) if name != "keys" else np.array([NO_KEY if x is None else x for x in row[name].as_py()], np.int64)
                    for name in ("keys", "ends", "seeds", "entries", "fingerprints")
                )
                found = find_entries(np.unique(keys) if wanted is None else wanted, seeds, entries, prints)
                payload = np.frombuffer(row["payload"].as_buffer(), f"<u{row['id_bytes'].as_py()}")
                columns = [[] for _ in names]
                for entry in found[found >= 0]:
                    same = entry
                    while same < len(keys) and keys[same] == keys[entry]:
                        start = int(ends[same - 1]) if same else 0
                        ids = payload[start : ends[same]].astype("<u4")
                        key = None if keys[same] == NO_KEY else int(keys[same])
                        values = (key, start, len(ids), zlib.crc32(ids), row["part"].as_py(), row["shard"].as_py(), ids)
                        for column, value in zip(columns, values):
                            column.append(value)
                        same += 1
                types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "key long, in_shard long, n_tokens long, ids_crc32 long, part int, shard int" + ", ids array<int>" * with_ids
    return shards.mapInArrow(read, schema)


def fetch_documents(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """Token ``ids`` of a few documents by key; only shards whose key range has one of them are read."""
    shards, wanted = spark.read.parquet(path), np.unique(np.array(keys, np.int64))
    near = F.lit(False)
    for key in wanted.tolist():
        near |= F.col("last_key").isNotNull() & F.coalesce(F.col("first_key") <= key, F.lit(True)) & (F.col("last_key") >= key)
    return _looked_up(shards.where(near), wanted, True).select("key", "ids")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards, read through their indexes.

    Columns: ``key``, ``start`` (the number of ids before the document in the
    whole corpus), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian
    32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    sums = shards.groupBy("part", "shard").agg(F.sum("tokens").alias("tokens"))
    parts = sums.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("before_part"))
    sums = sums.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("before_shard"))
    found = _looked_up(shards, None, False).join(sums.join(parts, "part"), ["part", "shard"])
    start = F.col("before_part") + F.col("before_shard") + F.col("in_shard")
    return found.select("key", start.alias("start"), "n_tokens", "ids_crc32")
