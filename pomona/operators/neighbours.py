"""Similarity search over score vectors without comparing every pair.

Candidates are grouped into *cells*: k-means clusters of the candidate
vectors, with oversized clusters split by a hash of the row id so that no cell
holds more than about twice the target size. Each cell keeps a bounding box
and a ball (centre, radius), which give a lower bound on the distance from any
query to any member. A query only visits cells whose bound can still beat what
it has found, so exact k-nearest-neighbour search and radius joins compare a
query with a few cells instead of with every candidate.

Cell statistics are bounded by the number of cells (capped by ``max_cells``),
not by the number of rows; they are the only thing broadcast. Cells are packed
into blocks. A query moves once to each block with a cell it visits, where many
queries and members are compared by one matrix product. In many dimensions the
bounds rule out few cells; then the comparisons are quadratic, but the rows
that move are not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions.vectors import array_to_vector, vector_to_array

# Bound slack: cells whose lower bound exceeds the search radius by less than
# this are still visited, so rounding never drops a true neighbour.
BOUND_SLACK = 1e-9
# Approximate search visits cells that could hold a candidate nearer than this
# share of the k-th distance found first.
BOUND_SHARE = 0.9
# Queries whose bounds are evaluated together inside one task.
QUERY_CHUNK = 64
# Members that a block of cells holds, about, and queries compared with a block in one group.
BLOCK_ROWS = 16_384
SLICE_ROWS = 32_768
# Queries in one matrix product with the members of a cell.
PRODUCT_ROWS = 2_048
# Rounding error of squared distances from a matrix product, as a share of the squared lengths.
PRODUCT_SLACK = 1e-12
# Sampled candidates per cell when fitting cell centres.
CENTRE_SAMPLE_PER_CELL = 64


@dataclass
class CellIndex:
    """Candidate rows grouped into cells, with per-cell bounds as NumPy arrays."""

    members: DataFrame  # block, cell (its place in the arrays), cid, cvec
    cell_ids: np.ndarray
    block: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    size: np.ndarray

    def unpersist(self) -> None:
        self.members.unpersist()


def _stack(arrow_list: pa.Array) -> np.ndarray:
    flat = arrow_list.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    n = len(arrow_list)
    return flat.reshape(n, -1) if n else np.zeros((0, 0))


def smallest_ids_per_vector(rows: DataFrame, keep: int, salts: int = 256) -> DataFrame:
    """Rows ``cid, cvec`` reduced to the ``keep`` smallest ids of every distinct vector.

    Exact copies tie on distance, and ties go to the smallest id, so no search
    ever needs more than ``keep`` copies of one vector. The top ids are found
    in two ranked steps: first within (vector, salt) groups, then among the
    survivors of each vector, so a vector shared by a large share of the rows
    is never ranked whole in one task.
    """
    keyed = rows.withColumn("_vk", F.struct(F.xxhash64("cvec").alias("a"), F.hash("cvec").alias("b")))
    salted = keyed.withColumn("_salt", F.pmod(F.xxhash64("cid"), F.lit(salts)))
    first = Window.partitionBy("_vk", "_salt").orderBy("cid")
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= keep)
    second = Window.partitionBy("_vk").orderBy("cid")
    top = survivors.withColumn("_r", F.row_number().over(second)).filter(F.col("_r") <= keep)
    return top.select("cid", "cvec")


def build_cells(
    candidates: DataFrame,
    id_col: str,
    vec_col: str,
    cell_size: int = 1024,
    max_cells: int = 4096,
    seed: int = 17,
    keep_copies: int | None = None,
) -> CellIndex:
    """Group candidate vectors (array<double>) into bounded cells.

    With ``keep_copies`` only that many smallest ids of each distinct vector
    are indexed (enough for k-nearest search with ties broken by id).
    """
    spark = candidates.sparkSession
    cand = candidates.select(F.col(id_col).alias("cid"), F.col(vec_col).alias("cvec"))
    if keep_copies is not None:
        cand = smallest_ids_per_vector(cand, keep_copies)
    cand = cand.persist(StorageLevel.MEMORY_AND_DISK)
    n = cand.count()
    if n == 0:
        raise ValueError("no candidate rows")
    target = max(cell_size, math.ceil(n / max_cells))
    n_clusters = max(1, min(max_cells, math.ceil(n / target)))
    if n_clusters > 1:
        # Centres only shape the cells (bounds keep every search exact), so they
        # are fitted on a sample of bounded size.
        fraction = min(1.0, CENTRE_SAMPLE_PER_CELL * n_clusters / n)
        sample = cand.sample(fraction=fraction, seed=seed) if fraction < 1.0 else cand
        model = KMeans(k=n_clusters, seed=seed, maxIter=10, featuresCol="_v").fit(
            sample.select(array_to_vector("cvec").alias("_v"))
        )
        centres = np.array(model.clusterCenters(), dtype=np.float64)
    else:
        mean = cand.select(Summarizer.mean(array_to_vector("cvec")).alias("m")).first()["m"]
        centres = mean.toArray()[None, :]
    handle = spark.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = handle.value
        cc = (c * c).sum(axis=1)
        for b in batches:
            x = _stack(b.column("cvec"))
            if len(x) == 0:
                continue
            d2 = np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ c.T + cc[None, :], 0.0)
            cell = d2.argmin(axis=1)
            dist = np.sqrt(((x - c[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [b.column("cid"), b.column("cvec"), pa.array(cell, pa.int64()), pa.array(dist, pa.float64())],
                names=["cid", "cvec", "cluster", "dcentre"],
            )

    cid_type = cand.schema["cid"].dataType.simpleString()
    assigned = cand.mapInArrow(
        assign, f"cid {cid_type}, cvec array<double>, cluster bigint, dcentre double"
    )
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("n"))
    parts = sizes.select(
        "cluster", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(target)).cast("long")).alias("parts")
    )
    split = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("cid"), F.col("parts"))).otherwise(F.lit(0))
    members = (
        assigned.join(F.broadcast(parts), "cluster")
        .withColumn("cell_id", F.col("cluster") * F.lit(1 << 20) + split)
        .repartition("cell_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    stats = (
        members.groupBy("cell_id")
        .agg(
            F.first("cluster").alias("cluster"),
            F.count("*").alias("n"),
            F.max("dcentre").alias("radius"),
            Summarizer.min(array_to_vector("cvec")).alias("lo"),
            Summarizer.max(array_to_vector("cvec")).alias("hi"),
        )
        .select("cell_id", "cluster", "n", "radius", vector_to_array("lo").alias("lo"), vector_to_array("hi").alias("hi"))
        .orderBy("cell_id")
        .collect()
    )
    cand.unpersist()
    handle.unpersist()
    size = np.array([r.n for r in stats], dtype=np.int64)
    block = (np.cumsum(size) - size) // BLOCK_ROWS
    places = spark.createDataFrame(
        [(r.cell_id, i, int(b)) for i, (r, b) in enumerate(zip(stats, block))], "cell_id bigint, cell int, block int"
    )
    return CellIndex(
        members=members.join(F.broadcast(places), "cell_id").select("block", "cell", "cid", "cvec"),
        cell_ids=np.array([r.cell_id for r in stats], dtype=np.int64),
        block=block,
        lo=np.array([r.lo for r in stats], dtype=np.float64),
        hi=np.array([r.hi for r in stats], dtype=np.float64),
        centre=centres[np.array([r.cluster for r in stats], dtype=np.int64)],
        radius=np.array([r.radius for r in stats], dtype=np.float64),
        size=size,
    )


def lower_bounds(q: np.ndarray, lo: np.ndarray, hi: np.ndarray, centre: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """(n_queries, n_cells) lower bound on the distance from each query to any cell member."""
    gap = np.maximum(np.maximum(lo[None, :, :] - q[:, None, :], q[:, None, :] - hi[None, :, :]), 0.0)
    box = np.sqrt((gap * gap).sum(axis=2))
    dc = np.sqrt(((q[:, None, :] - centre[None, :, :]) ** 2).sum(axis=2))
    ball = np.maximum(dc - radius[None, :], 0.0)
    return np.maximum(box, ball)


def _first_cells(lb: np.ndarray, size: np.ndarray, k: int) -> np.ndarray:
    """Mask of the cells each query needs, in bound order, until they hold ``k`` members."""
    order = np.argsort(lb, axis=1, kind="stable")
    before = np.cumsum(size[order], axis=1) - size[order]
    mask = np.zeros(lb.shape, dtype=bool)
    np.put_along_axis(mask, order, before < k, axis=1)
    return mask


def probe(index: CellIndex, queries: DataFrame, mode: str, k: int = 0, radius: float | None = None) -> DataFrame:
    """Emit ``(qid, qvec, reach, block, cells)``: the cells each query visits, by block.

    ``reach`` is the largest distance at which a member still matters. Modes:
    'first' visits cells in bound order until they hold ``k`` members; 'rest'
    visits the other cells whose bound does not exceed the query's ``bound``
    column; 'radius' visits every cell within ``radius``.
    """
    spark = queries.sparkSession
    arrays = spark.sparkContext.broadcast(
        (index.block, index.lo, index.hi, index.centre, index.radius, index.size)
    )
    qid_type = queries.schema["qid"].dataType.simpleString()
    far = np.inf if radius is None else radius

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lo, hi, centre, rad, size = arrays.value
        for b in batches:
            for s in range(0, b.num_rows, QUERY_CHUNK):
                part = b.slice(s, QUERY_CHUNK)
                lb = lower_bounds(_stack(part.column("qvec")), lo, hi, centre, rad)
                reach = np.full(len(lb), far)
                if mode == "radius":
                    mask = lb <= radius + BOUND_SLACK
                else:
                    mask = _first_cells(lb, size, k)
                    if mode == "rest":
                        reach = part.column("reach").to_numpy(zero_copy_only=False)
                        bound = part.column("bound").to_numpy(zero_copy_only=False)
                        mask = ~mask & (lb <= bound[:, None] + BOUND_SLACK)
                rows, cells = np.nonzero(mask)
                # Cells are numbered block by block, so a query's cells of one block stand together.
                starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(block[cells], prepend=-1))
                of = pa.array(rows[starts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("qid").take(of),
                        part.column("qvec").take(of),
                        pa.array(reach[rows[starts]], pa.float64()),
                        pa.array(block[cells[starts]], pa.int32()),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(starts, len(rows)), pa.int32()), pa.array(cells, pa.int32())
                        ),
                    ],
                    names=["qid", "qvec", "reach", "block", "cells"],
                )

    cols = ["qid", "qvec"] + (["bound", "reach"] if mode == "rest" else [])
    return queries.select(*cols).mapInArrow(
        run, f"qid {qid_type}, qvec array<double>, reach double, block int, cells array<int>"
    )


def _near_members(
    q: np.ndarray, reach: np.ndarray, c: np.ndarray, k: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query row, member row, distance) within each query's reach.

    With ``k``, members farther than a query's k-th nearest here are left out.
    One matrix product finds the pairs; their distances are then computed from
    the vectors themselves.
    """
    qq, cc = (q * q).sum(axis=1), (c * c).sum(axis=1)
    d2 = qq[:, None] + cc[None, :] - 2.0 * (q @ c.T)
    limit = (reach + BOUND_SLACK) ** 2
    if k is not None and k < len(c):
        open_rows = np.flatnonzero((d2 <= limit[:, None]).sum(axis=1) > k)
        limit[open_rows] = np.minimum(limit[open_rows], np.partition(d2[open_rows], k - 1, axis=1)[:, k - 1])
    # The product rounds differently from the difference, relative to the lengths.
    rows, members = np.nonzero(d2 <= (limit + PRODUCT_SLACK * (qq + cc.max()))[:, None])
    distance = np.sqrt(((q[rows] - c[members]) ** 2).sum(axis=1))
    return rows, members, distance


def _nearest_rows(rows: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of the pairs at most as far as their row's ``k``-th nearest, ties included."""
    order = np.lexsort((distance, rows))
    r, d = rows[order], distance[order]
    starts = np.flatnonzero(np.diff(r, prepend=-1))
    counts = np.diff(np.append(starts, len(r)))
    kth = d[starts + np.minimum(counts, k) - 1]
    return order[d <= np.repeat(kth, counts)]


def _matches(index: CellIndex, probes: DataFrame, n_queries: int, k: int | None = None) -> DataFrame:
    """``qid, cid, distance`` of the members within reach in the cells that ``probes`` visit.

    With ``k``, only about the ``k`` nearest of each query and block. Queries
    are dealt over slices and members over blocks of bounded size; each pair of
    a slice and a block is one group, compared by matrix products. So memory is
    bounded, and a row moves once per block or slice, not once per comparison.
    """
    slices = max(1, math.ceil(n_queries / SLICE_ROWS))
    left = probes.withColumn("slice", F.pmod(F.xxhash64("qid"), F.lit(slices)).cast("int"))
    right = index.members.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    qid_type = probes.schema["qid"].dataType.simpleString()
    cid_type = index.members.schema["cid"].dataType.simpleString()

    def compare(asked: pa.Table, members: pa.Table) -> pa.Table:
        asked, members = asked.combine_chunks(), members.combine_chunks().sort_by("cell")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and members.num_rows:
            q, c = _stack(asked["qvec"].combine_chunks()), _stack(members["cvec"].combine_chunks())
            reach = asked["reach"].to_numpy()
            visits = asked["cells"].combine_chunks()
            of = np.repeat(np.arange(len(q)), visits.value_lengths().to_numpy(zero_copy_only=False))
            cells = visits.flatten().to_numpy(zero_copy_only=False)
            order = np.argsort(cells, kind="stable")
            of, cells = of[order], cells[order]
            held = members["cell"].to_numpy()
            for cell in np.unique(cells):
                a, b = np.searchsorted(held, [cell, cell + 1])
                first, last = np.searchsorted(cells, [cell, cell + 1])
                for s in range(first, last, PRODUCT_ROWS):
                    some = of[s : min(s + PRODUCT_ROWS, last)]
                    rows, near, distance = _near_members(q[some], reach[some], c[a:b], k)
                    found.append((some[rows], near + a, distance))
        rows, near, distance = (np.concatenate(x) for x in zip(*found))
        if k is not None and len(rows):
            best = _nearest_rows(rows, distance, k)
            rows, near, distance = rows[best], near[best], distance[best]
        return pa.table(
            {"qid": asked["qid"].take(pa.array(rows)), "cid": members["cid"].take(pa.array(near)), "distance": distance}
        )

    return (
        left.groupBy("block", "slice")
        .cogroup(right.groupBy("block", "slice"))
        .applyInArrow(compare, f"qid {qid_type}, cid {cid_type}, distance double")
    )


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("distance", "cid")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def knn(
    queries: DataFrame,
    index: CellIndex,
    k: int,
    exact: bool = True,
    bound_share: float = BOUND_SHARE,
    exclude_self: bool = False,
) -> DataFrame:
    """``qid, rank, cid, distance`` for the ``k`` nearest candidates of each query.

    ``queries`` has ``qid`` and ``qvec``. Ranks follow distance, ties by
    ascending ``cid``. With ``exact`` the search is exhaustive in effect: a
    second round visits every cell whose lower bound does not exceed the
    query's k-th distance (with a single cell the first round already saw
    every candidate). Without it only cells are visited whose lower bound is
    below ``bound_share`` of that distance: a candidate that is missed is never
    nearer than that, however many cells there are. ``exclude_self`` drops a
    candidate equal to its query id.
    """
    want = k + 1 if exclude_self else k
    n = queries.count()

    def near(probes: DataFrame) -> DataFrame:
        found = _matches(index, probes, n, want)
        return found.filter(F.col("qid") != F.col("cid")) if exclude_self else found

    top = _top_k(near(probe(index, queries, "first", want)), k).persist(StorageLevel.MEMORY_AND_DISK)
    if len(index.cell_ids) > 1:
        found = top.groupBy("qid").agg(F.max("distance").alias("_kth"), F.count("*").alias("_n"))
        reach = F.when(F.col("_n") >= k, F.col("_kth")).otherwise(F.lit(float("inf")))
        bounded = (
            queries.join(found, "qid", "left")
            .select("qid", "qvec", reach.alias("reach"))
            .withColumn("bound", F.col("reach") * F.lit(1.0 if exact else bound_share))
        )
        rest = near(probe(index, bounded, "rest", want))
        top = _top_k(top.select("qid", "cid", "distance").unionByName(rest), k)
    return top.select("qid", F.col("rank").cast("int"), "cid", "distance")


def radius_pairs(vectors: DataFrame, index: CellIndex, radius: float) -> DataFrame:
    """``qid, cid`` pairs with ``qid < cid`` whose vectors lie within ``radius``."""
    near = _matches(index, probe(index, vectors, "radius", radius=radius), vectors.count())
    return near.filter((F.col("qid") < F.col("cid")) & (F.col("distance") <= radius + BOUND_SLACK)).select("qid", "cid")
