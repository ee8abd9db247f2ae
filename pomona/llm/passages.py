"""Remove byte passages that occur more than once in a collection of texts.

Equal passages are found in a sorted order of suffixes that grows column by
column: each round puts one more byte in front of every text, sorts the texts
by it, keeps the order of those with the same byte, and updates how long a
prefix each text shares with the one before it. Passages of the wanted length
that occur twice are those where the shared prefix is long enough.

Whole documents would need a round per byte of the longest one. So texts are
cut first: each passage belongs to the rarest-looking short string in it, its
anchor, which equal passages have in common. Only stretches around anchors
that occur elsewhere are lined up at the anchor and sorted together, a few
hundred rounds for any text. Stretches that are the same as a whole are
counted, not sorted. Where too many different ones share an anchor for one
task, they are divided into ever narrower ones, down to single passages, which
Spark counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from pomona.llm.texts import stored, whole_text

MATCH_BYTES = 400
#: Different stretches with one anchor that are sorted together; more are divided instead.
TOGETHER = 4096
#: Stretches that a task sorts at once.
SORTED_ROWS = 16_384
#: Widths, in first bytes of passages, into which crowded stretches are divided.
NARROWER = (16, 1)
SLICE_BITS = 20
FACTOR = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of the hash factor and of its inverse modulo 2^64."""
    every = np.full(1 << SLICE_BITS, FACTOR, np.uint64)
    inverse = np.full(1 << SLICE_BITS, pow(FACTOR, -1, 1 << 64), np.uint64)
    every[0] = inverse[0] = 1
    return _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR)), np.cumprod(every), np.cumprod(inverse)


def anchors(data: np.ndarray, match_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of ``match_bytes``, the place of its anchor, and the hash of the string at each place.

    The anchor is the string of a quarter of that length with the smallest
    hash, the first of equals. It depends on the passage alone.
    """
    values, powers, inverse = _powers()
    size = match_bytes // 4
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = _mixed((sums[size:] - sums[:-size]) * inverse[: len(data) - size + 1])
    places = np.arange(len(hashes), dtype=np.uint64)
    low_bits = np.uint64((1 << SLICE_BITS) - 1)
    least, width, wanted = (hashes & ~low_bits) | places, 1, match_bytes - size + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if wanted > width:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    return (least & low_bits).astype(np.int64), hashes


def _binary_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a binary column and where each value starts, with the end last."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


STRETCHES = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())])


def _stretches(match_bytes: int):
    """Cut texts into stretches of passages with a common anchor: those that start from ``low`` to ``high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            data, ends = _binary_parts(batch.column(1))
            for begin in range(0, len(data) - match_bytes + 1, (1 << SLICE_BITS) - match_bytes + 1):
                part = data[begin : begin + (1 << SLICE_BITS)]
                at, hashes = anchors(part, match_bytes)
                starts = np.arange(begin, begin + len(at))
                text = np.searchsorted(ends, starts, side="right") - 1
                inside = starts + match_bytes <= ends[text + 1]
                new = np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]
                first = np.flatnonzero(new)
                last = np.r_[first[1:], len(at)] - 1
                first, last = first[inside[first]], last[inside[first]]
                content = b"".join(blake2b(part[a : b + match_bytes], digest_size=8).digest() for a, b in zip(first, last))
                shift, place = begin - ends[text[first]], at[first]
                columns = [rows[text[first]], place + shift, first + shift, last + shift, hashes[place].view(np.int64), np.frombuffer(content, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, STRETCHES.types)], schema=STRETCHES)

    return run


def repeated_starts(groups: np.ndarray, columns: np.ndarray, match_bytes: int, last_start: int) -> np.ndarray:
    """Where passages start that another text of the same group has in the same columns.

    ``columns`` has a row per column and a text in each column of it, with 0
    where a text has no byte and the byte plus one elsewhere. Texts of a group
    stand side by side. Returns flags for columns 0 to ``last_start``.
    """
    count = len(groups)
    order, shared = np.arange(count), np.zeros(count + 1, np.int32)
    found = np.zeros((last_start + 1, count), bool)
    base = groups.astype(np.int64) * 257
    for column in range(len(columns) - 1, -1, -1):
        keys = base + columns[column][order]
        if (keys[1:] >= keys[:-1]).all():
            common = shared[1:-1]
        else:
            moved = np.argsort(keys, kind="stable")
            order, keys = order[moved], keys[moved]
            # Texts that had others between them share no more than the least of all between.
            before, after = moved[:-1], moved[1:]
            common = shared[after]
            apart = np.flatnonzero((keys[1:] == keys[:-1]) & (after > before + 1))
            if len(apart):
                ranges = np.stack([before[apart] + 1, after[apart] + 1], axis=1).ravel()
                common[apart] = np.minimum.reduceat(shared, ranges)[::2]
        same = (keys[1:] == keys[:-1]) & (keys[1:] != base[1:])
        shared[1:-1] = np.where(same, common + 1, 0)
        if column <= last_start:
            long = shared >= match_bytes
            found[column, order[long[:-1] | long[1:]]] = True
    return found


SPANS = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _sorted_together(match_bytes: int):
    """Spans of repeated passages in stretches (``anchor``, ``row``, ``at``, ``low``, ``data``) that come sorted by anchor."""
    lead = match_bytes - match_bytes // 4

    def solved(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor, rows, at, low = (batch.column(k).to_numpy() for k in range(4))
        data, ends = _binary_parts(batch.column(4))
        lengths = np.diff(ends)
        columns = np.zeros((lead + match_bytes, len(rows)), np.uint16)
        text = np.repeat(np.arange(len(rows)), lengths)
        columns[np.arange(len(data)) - (ends[:-1] + at - low - lead)[text], text] = data.astype(np.uint16) + 1
        groups = np.cumsum(np.r_[False, anchor[1:] != anchor[:-1]])
        found = repeated_starts(groups, columns, match_bytes, lead).T
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        text, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1 + match_bytes
        shift = at[text] - lead
        return pa.RecordBatch.from_arrays([pa.array(rows[text]), pa.array(start + shift, pa.int32()), pa.array(end + shift, pa.int32())], schema=SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < SORTED_ROWS:
                continue
            joined = pa.concat_batches(waiting)
            anchor = joined.column(0).to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield solved(joined.slice(0, whole))
            waiting = [joined.slice(whole)]
        if waiting:
            yield solved(pa.concat_batches(waiting))

    return run


NARROW = pa.schema([("piece", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())])


def _narrower(match_bytes: int, width: int):
    """Divide stretches (``piece``, ``at``, ``low``, ``high``, ``data``) at fixed distances from their anchors.

    The new anchor is all that the passages of a part have in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece, at, low, high, data in zip(*(column.to_pylist() for column in batch.columns)):
                for part in range((at - high) // width, (at - low) // width + 1):
                    top = at - part * width
                    first, last = max(low, top - width + 1), min(high, top)
                    common = data[top - low : top - width + 1 + match_bytes - low]
                    digest = blake2b(common, digest_size=8, salt=part.to_bytes(8, "little")).digest()
                    whole = blake2b(data[first - low : last + match_bytes - low], digest_size=8).digest()
                    found.append((piece, first, last, digest, whole))
            columns = list(zip(*found)) or [()] * 5
            numbers = [*columns[:3], *(np.frombuffer(b"".join(c), np.int64) for c in columns[3:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(numbers, NARROW.types)], schema=NARROW)

    return run


def _span(match_bytes: int) -> list[Column]:
    return [F.col("row"), F.col("low").alias("start"), (F.col("high") + match_bytes).alias("end")]


def _crowded_spans(crowded: DataFrame, match_bytes: int) -> DataFrame:
    """Spans of repeated passages in the stretches of crowded anchors, found by counting ever narrower ones."""
    todo, spans = crowded, []
    for width in NARROWER:
        parts = todo.select("piece", "at", "low", "high", "data").mapInArrow(
            _narrower(match_bytes, width), "piece bigint, low int, high int, anchor bigint, content bigint"
        )
        parts = stored(parts.join(todo.select("piece", "row", "copies", "at"), "piece"), "narrow-stretches")
        kinds = stored(parts.groupBy("anchor", "content").agg(F.sum("copies").alias("total")), "narrow-kinds")
        mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
        judged = parts.join(kinds, ["anchor", "content"])
        spans.append(judged.where("total > 1").select(*_span(match_bytes)))
        if width > 1:
            # Parts that are known to repeat stay, since others may share some of their passages.
            left = parts.join(mixed, "anchor", "left_semi").select("piece", F.col("low").alias("from"), F.col("high").alias("to"))
            todo = todo.join(left, "piece").select(
                F.monotonically_increasing_id().alias("piece"), "row", "copies", "at", F.col("from").alias("low"), F.col("to").alias("high"),
                F.expr(f"substring(data, from - low + 1, to - from + {match_bytes})").alias("data"),
            )
            todo = stored(todo, "narrow-texts")
    return spans[0].unionByName(spans[1])


def repeated_spans(texts: DataFrame, match_bytes: int = MATCH_BYTES, together: int = TOGETHER) -> DataFrame:
    """Spans (``row``, ``start``, ``end``), also overlapping ones, of all passages that start in more than one place.

    ``texts`` is a stored table of ``row``, a unique number, and ``data``.
    """
    pieces = stored(texts.select("row", "data").mapInArrow(_stretches(match_bytes), "row bigint, at int, low int, high int, anchor bigint, content bigint"), "stretches")
    sample = F.min(F.struct("row", "at", "low", "high")).alias("sample")
    kinds = stored(pieces.groupBy("anchor", "content").agg(F.count("*").alias("copies"), sample), "stretch-kinds")
    copied = pieces.join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    samples = kinds.join(mixed, "anchor").select("anchor", "copies", "kinds", "sample.*")
    data = F.expr(f"substring(data, low + 1, high - low + {match_bytes})").alias("data")
    fragments = texts.select("row", "data").join(samples, "row").select("anchor", "copies", "kinds", "row", "at", "low", "high", data)
    fragments = stored(fragments.withColumn("piece", F.monotonically_increasing_id()), "stretch-texts")
    few = fragments.where(F.col("kinds") <= together).select("anchor", "row", "at", "low", "data")
    few = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_together(match_bytes), "row bigint, start int, end int")
    spans = copied.select(*_span(match_bytes)).unionByName(few)
    crowded = fragments.where(F.col("kinds") > together)
    return spans if crowded.isEmpty() else spans.unionByName(_crowded_spans(crowded, match_bytes))


SPAN_TYPE = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


@F.arrow_udf(StructType([StructField("removed", SPAN_TYPE), StructField("kept", BinaryType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The maximal spans that the given ones cover, and the bytes outside them."""
    found = []
    for k, given in enumerate(spans.to_pylist()):
        text = texts[k].as_py()
        removed: list[dict] = []
        for span in sorted(given or (), key=lambda s: s["start"]):
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(dict(span))
        edges = [0, *(edge for span in removed for edge in (span["start"], span["end"])), len(text)]
        found.append({"removed": removed, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(found, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", match_bytes: int = MATCH_BYTES, together: int = TOGETHER
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, the ``removed`` spans of its UTF-8 bytes, and those ``kept``.

    A byte goes if a passage of ``match_bytes`` covers it that also starts
    anywhere else in the collection, the same document and overlapping places
    included. All copies go. Null counts as an empty text; texts shorter than
    a passage stay whole. An empty table gives an empty result.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
        F.encode(whole_text(F.col(f"`{text_col}`")), "UTF-8").alias("data"),
    )
    texts = stored(texts, "passage-texts")
    spans = repeated_spans(texts, match_bytes, together)
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = texts.join(stored(spans, "repeated-spans"), "row", "left").withColumn("cut", _without("data", "spans"))
    return rows.select(F.col("id").alias(id_col), F.octet_length("data").cast("long").alias("n_bytes"), "cut.removed", "cut.kept")
