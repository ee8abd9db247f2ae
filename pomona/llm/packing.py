"""Pack tokenised documents into training sequences that all have the same mixture of sources.

Each source is a queue of tokens. Every window (one training sequence) gives
each queue a quantum, its share of the window, and serves whole tokens; what
is left of a quantum is the queue's deficit and carries over to the next
window. The places that whole quanta leave open go to the queues with the
largest deficits.

A queue's total after ``k`` windows is ``k`` quanta, rounded down or up by
that rule, so any task can work out the deficits at any window without
replaying the windows before it. Sources whose quantum is less than one token
share a queue, which bounds the number of queues by the window's length.

Documents in a given order, such as a curriculum, are packed in stretches of
that order. Each has the mixture of its own documents, and the window in which
a stretch ends is filled by the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.llm.texts import stored
from pomona.llm.tokens import ENCODED_ROWS, share_tokenizer, task_encoder

WINDOW_TOKENS = 2048
END_ID = 1
SLICE_ROWS = 1000
#: Stretches into which documents in a given order are divided.
STRETCHES = 64


class Allocation:
    """How many tokens each queue has given after any number of windows.

    ``start`` tokens were packed before; they may fill a part of the first window.
    """

    def __init__(self, totals: list[int], window: int, start: int = 0):
        self.window = window
        self.total = sum(totals)
        self.first, self.filled = divmod(start, window)
        self.windows = -(-(self.filled + self.total) // window)
        # Python integers where products could pass 64 bits.
        kind = np.int64 if (self.windows + 1) * window * max(totals, default=1) < 1 << 62 else object
        self.totals = np.array(totals, kind)
        self.kind = kind

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens given by each queue (columns) before each of ``windows`` (rows)."""
        given = np.clip(windows * self.window - self.filled, 0, self.total).astype(self.kind)
        demand = given[:, None] * self.totals[None, :]
        whole, deficit = demand // self.total, demand % self.total
        spare = given - whole.sum(axis=1)
        order = np.argsort(-deficit, axis=1, kind="stable")
        place = np.empty(order.shape, np.int64)
        np.put_along_axis(place, order, np.broadcast_to(np.arange(order.shape[1]), order.shape), axis=1)
        return (whole + (place < spare[:, None])).astype(np.int64)

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sequences, offsets in them and lengths of the pieces of a run of a queue's tokens, in order, some at a time."""
        step = max(1, (1 << 20) // len(self.totals))
        own = int(self.totals[queue])
        near = lambda tokens: (tokens * self.total // own + self.filled) // self.window
        window = max(0, near(start) - 1)
        end = start + length
        while start < end:
            last = min(self.windows, window + step, near(end) + 2)
            served = self.served(np.arange(window, last + 1))
            taken = np.diff(served, axis=0)
            before = taken[:, :queue].sum(axis=1)
            if window == 0:
                before[0] += self.filled
            first, after = served[:-1, queue], served[1:, queue]
            cuts = np.flatnonzero((after > start) & (first < end))
            if len(cuts):
                ends = np.minimum(after[cuts], end)
                starts = np.append(start, ends[:-1])
                yield self.first + window + cuts, before[cuts] - first[cuts] + starts, ends - starts
                start = int(ends[-1])
            window = last


def _tokenised(docs: DataFrame, id_col: str, text_col: str, source_col: str, tokenizer: str | None, end_id: int, in_file_order: bool) -> DataFrame:
    """Ids of every document with its place among the tokens of the same source in its ``part``; parts sort in queue order."""
    model = share_tokenizer(docs.sparkSession, tokenizer)
    source = F.col(f"`{source_col}`")
    part = F.lpad(F.spark_partition_id().cast("string"), 10, "0")
    if in_file_order:
        # Spark deals files out by size. Writers number them, and longer names have the higher numbers.
        name, block = F.col("_metadata.file_name"), F.col("_metadata.file_block_start")
        part = F.concat(F.lpad(F.length(name).cast("string"), 4, "0"), name, F.lpad(block.cast("string"), 20, "0"), part)
    slim = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string"))).alias("source"),
        part.alias("part"),
        F.col(f"`{text_col}`").alias("text"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = task_encoder(model), {}
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                rows = batch.slice(at, ENCODED_ROWS)
                ids = [np.append(x, encoder.dtype.type(end_id)) for x in encoder.encode(rows["text"].to_pylist())]
                starts = []
                for queue, x in zip(zip(rows["source"].to_pylist(), rows["part"].to_pylist()), ids):
                    starts.append(seen.get(queue, 0))
                    seen[queue] = starts[-1] + len(x)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["source"], rows["part"], pa.array(starts, pa.int64()),
                     pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["id", "source", "part", "start", "tokens", "ids"],
                )

    schema = "id long, source string, part string, start long, tokens long, ids binary"
    return stored(slim.mapInArrow(encode, schema), "document-tokens")


def _queues(tokens: DataFrame, window: int, stretches: int) -> tuple[DataFrame, dict[int, Allocation]]:
    """Each part's first place in its queue by source and stretch, and how each stretch is dealt out."""
    sums = tokens.groupBy("source", "part").agg(F.sum("tokens").alias("tokens"))
    # These windows run over one row per part and source.
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.groupBy("part").agg(F.sum("tokens").alias("all")).withColumn("before", F.coalesce(F.sum("all").over(so_far), F.lit(0)))
    share = F.col("before") / F.sum("all").over(Window.partitionBy())
    sums = sums.join(parts.select("part", F.floor(share * stretches).cast("int").alias("stretch")), "part")
    sources = sums.groupBy("stretch", "source").agg(F.sum("tokens").alias("own"))
    sources = sources.withColumn("total", F.sum("own").over(Window.partitionBy("stretch")))
    # The smallest sources share a queue until it has a quantum of one token.
    smaller = F.sum("own").over(Window.partitionBy("stretch").orderBy("own", "source").rowsBetween(Window.unboundedPreceding, -1))
    shares = F.least(F.col("own"), F.coalesce(smaller, F.lit(0))) * window < F.col("total")
    sources = sources.select("stretch", "source", F.when(shares, "").otherwise(F.col("source")).alias("name"))
    earlier = Window.partitionBy("stretch", "name").orderBy("source", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        sums.join(sources, ["stretch", "source"]).select(
            "stretch", "source", "part", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"),
            (F.dense_rank().over(Window.partitionBy("stretch").orderBy("name")) - 1).alias("queue"),
        ),
        "queue-places",
    )
    # One row per stretch and queue: at most one queue for each token of a window, and one for the small sources.
    totals = places.groupBy("stretch", "queue").agg(F.sum("tokens").alias("tokens")).orderBy("stretch", "queue").collect()
    dealt, start = {}, 0
    for stretch, group in groupby(totals, key=lambda r: r.stretch):
        dealt[stretch] = Allocation([r.tokens for r in group], window, start)
        start += dealt[stretch].total
    return places.select("stretch", "source", "part", "queue", "first"), dealt


def packed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokenizer: str | None = None,
    end_id: int = END_ID,
    window: int = WINDOW_TOKENS,
    with_ids: bool = True,
    in_file_order: bool = False,
) -> DataFrame:
    """Pieces of documents with their place in a training sequence, one row per piece.

    A document is the ids of its whole text and then ``end_id``; a null text
    is just that id. Columns: the id, ``start`` and ``length`` of the piece in
    its document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, unless
    ``with_ids`` is false, the token ``ids`` themselves. All sequences but the
    last are full. Repeated rows are packed as often as they occur; documents
    without a source form a source of their own. With ``in_file_order``,
    ``docs`` is read from files, and documents are packed in the order in which
    they were written: each source's exactly, and the mixture of sources in
    :data:`STRETCHES` steps.
    """
    tokens = _tokenised(docs, id_col, text_col, source_col, tokenizer, end_id, in_file_order)
    places, dealt = _queues(tokens, window, STRETCHES if in_file_order else 1)
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                columns = [[] for _ in names]
                for row in batch.slice(at, SLICE_ROWS).to_pylist():
                    size, start = row["tokens"], 0
                    ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // size}").astype("<u4")
                    for sequences, offsets, lengths in dealt[row["stretch"]].pieces(row["queue"], row["first"] + row["start"], size):
                        ends = (start + np.cumsum(lengths)).tolist()
                        starts = [start, *ends[:-1]]
                        parts, count = [ids[a:b] for a, b in zip(starts, ends)], len(ends)
                        values = (
                            [row["id"]] * count, starts, lengths.tolist(), [size] * count,
                            sequences.tolist(), offsets.tolist(), map(zlib.crc32, parts), parts,
                        )
                        for column, value in zip(columns, values):
                            column.extend(value)
                        start = ends[-1]
                types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in names)
    placed = tokens.join(places, ["source", "part"]).select("id", "start", "tokens", "ids", "stretch", "queue", "first")
    return placed.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
