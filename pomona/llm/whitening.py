"""Whitening of embedding vectors from an exact, bit-sliced scatter matrix.

Vectors are rounded to integers on a fixed grid. In a block of vectors, each
dimension is shifted to start at zero and cut into bit planes, and each plane
is packed across rows into 64-bit words. The product sum of two dimensions is
then a weighted count of the bits that two planes have in common: exact,
whatever the order in which Spark adds up blocks. Sums are centred while they
are still integers, so the covariance loses no digits before it is decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.functions.vectors import all_finite
from pomona.llm.texts import stored

#: Grid steps per unit.
GRID = 256
#: Vectors whose bit planes are held in memory together.
BLOCK_ROWS = 16_384
EXACT = pa.decimal128(38, 0)


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """Each entry as the integer number of grid steps at or below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * float(grid)).cast("long"))


def _bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """(``bits`` x dimensions, words): bit b of every row's value, packed; and a last plane of ones for the rows."""
    rows, width = values.shape
    bytes_wide = -(-rows // 64) * 8
    planes = np.zeros((bits * width + 1, bytes_wide), np.uint8)
    used = -(-rows // 8)
    for b in range(bits):
        ones = ((values >> np.uint64(b)) & np.uint64(1)).astype(bool)
        planes[b * width : (b + 1) * width, :used] = np.packbits(ones.T, axis=1)
    planes[-1, :used] = np.packbits(np.ones(rows, bool))
    return planes.view(np.uint64)


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of an integer matrix, as Python integers.

    Entry (i + 1, j + 1) sums the products of dimensions i and j, row and
    column 0 hold the sums of each dimension, and (0, 0) the number of rows.
    """
    rows, width = x.shape
    low = x.min(axis=0)
    # Modulo 2^64, the difference is right even where it doesn't fit a signed integer.
    shifted = x.view(np.uint64) - low.view(np.uint64)
    bits = int(shifted.max()).bit_length()
    planes = _bit_planes(shifted, bits)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for k in range(len(planes)):
        common[k, k:] = np.bitwise_count(planes[k:] & planes[k]).sum(axis=1, dtype=np.int64)
    common = np.maximum(common, common.T)
    small = 2 * bits + rows.bit_length() < 62
    weights = np.array([1 << b for b in range(bits)], np.int64 if small else object)
    pairs = common[:-1, :-1].reshape(bits, width, bits, width)
    if small:
        products = np.einsum("a,aibj,b->ij", weights, pairs, weights).astype(object)
    else:
        products = sum(weights[a] * weights[b] * pairs[a, :, b].astype(object) for a in range(bits) for b in range(bits))
    sums = (weights[:, None] * common[:-1, -1].reshape(bits, width)).sum(axis=0).astype(object)
    low = low.astype(object)
    total = np.zeros((width + 1, width + 1), object)
    total[0, 0] = rows
    total[0, 1:] = total[1:, 0] = sums + rows * low
    total[1:, 1:] = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return total


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as a matrix."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("vectors differ in length")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scatter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, waiting, held = None, [], 0

    def add(total, blocks):
        found = scatter(np.ascontiguousarray(np.concatenate(blocks)))
        if total is not None and total.shape != found.shape:
            raise ValueError("vectors differ in length")
        return found if total is None else total + found

    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            waiting.append(_matrix(batch.column(0).slice(start, BLOCK_ROWS)))
            held += len(waiting[-1])
            if held >= BLOCK_ROWS:
                total, waiting, held = add(total, waiting), [], 0
    if held:
        total = add(total, waiting)
    if total is not None:
        i, j = np.triu_indices(len(total))
        values = pa.array(total[i, j].tolist(), EXACT)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])


@dataclass
class Whitening:
    """Principal directions of integer vectors, strongest first, scaled to variance one."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the distinct rows of the single column of ``vectors``; None if there are none.

    Tasks add up to one (width + 1) x (width + 1) matrix, all that reaches the driver.
    Directions without variance are left out.
    """
    distinct = stored(vectors.distinct(), "distinct-vectors")
    sums = distinct.mapInArrow(_scatter_rows, "i int, j int, value decimal(38,0)")
    found = sums.groupBy("i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")).collect()
    if not found:
        return None
    total = np.zeros((max(r.i for r in found) + 1,) * 2, object)
    for r in found:
        total[r.i, r.j] = total[r.j, r.i] = int(r.value)
    n, s = total[0, 0], total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(s, s)) / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    keep = min(components, int((values > values[0] * len(values) * np.finfo(float).eps).sum())) if values[0] > 0 else 0
    scaled = directions[:, :keep] / np.sqrt(values[:keep])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(keep)).max() if keep else 0.0
    return Whitening(n, s.tolist(), scaled, values[:keep] / np.trace(covariance), float(error))


def _projection(model: Whitening):
    n, sums, directions = model.rows, np.array(model.sums, object), model.directions
    centre = (sums / n).astype(float)
    all_sums = int((sums * sums).sum())
    largest_sum = max(abs(v) for v in model.sums)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        top = max(abs(int(x.min())), abs(int(x.max()))) if x.size else 0
        exact = x if len(sums) * top * max(top, largest_sum) < 1 << 62 else x.astype(object)
        squares = (exact * exact).sum(axis=1).tolist()
        mixed = (exact @ sums.astype(exact.dtype)).tolist()
        deviation = [n * n * a - 2 * n * b + all_sums for a, b in zip(squares, mixed)]
        scores = (x - centre) @ directions
        offsets = np.arange(len(x) + 1, dtype=np.int32) * directions.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation, EXACT), lists], ["deviation", "whitened"])

    return project


def whiten(
    table: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding", grid: int = GRID
) -> DataFrame:
    """One row per vector and principal component: the vector's score, scaled to variance one.

    Rows without a vector, with an empty one, or with an entry that is null or
    not finite give no rows; vectors of different lengths are an error. The
    model counts every distinct vector (on the grid) once. Returns the id,
    ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (exact sum
    of squares of n times the vector less all vectors' sum), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the scores' covariance is from the identity).
    Components without variance are left out, so equal vectors give no rows.
    """
    vector = F.col(f"`{vector_col}`")
    usable = table.where((F.size(vector) > 0) & all_finite(vector))
    rows = usable.select(F.col(f"`{id_col}`").alias("id"), on_grid(vector, grid).alias("x"))
    model = fit_whitening(rows.select("x"), components)
    if model is None or not len(model.explained):
        rows, model = rows.limit(0), Whitening(1, [0], np.zeros((1, 1)), np.zeros(1), 0.0)
    scored = rows.select("id", _projection(model)("x").alias("s"))
    scored = scored.select("id", "s.deviation", F.posexplode("s.whitened").alias("place", "whitened"))
    return scored.select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*(F.lit(float(e)) for e in model.explained)), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
