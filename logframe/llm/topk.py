"""Exact top-k inner products by block-at-a-time pruning.

Vectors are laid out so that alike ones stand together, then cut into shards
and, inside a shard, into blocks of consecutive rows. A block's component
maxima and minima bound any query's score in it. Each query visits the blocks
in falling order of that bound, scores a block's rows in one product, and stops
when the next bound is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from logframe.llm import texts

#: Vectors that lay out the others: a fixed number, picked by hash of their id.
PIVOTS = 256
SHARD_ROWS, BLOCK_ROWS, QUERY_GROUP = 4096, 128, 2048


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, every component x as floor(scale * x). Vectors that
    are null or hold a null or non-finite component are left out."""
    x = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda x: F.floor(x * scale)).alias("v"))


def _matrices(ids: pa.ChunkedArray, lists: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors as a matrix for each vector length."""
    ids, lists = ids.to_numpy(zero_copy_only=False), lists.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], type=lists.type)
    flat, at = lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())] if len(lists) else np.zeros(1, int)
    sizes = np.diff(at)
    for size in np.unique(sizes):
        of = np.flatnonzero(sizes == size)
        yield int(size), ids[of], flat[at[of][:, None] + np.arange(size)].astype(np.int64)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """Each query's best ``k`` ids and scores among ``vectors``, its own id left
    out; unused places hold the largest id. Equal scores go to smaller ids."""
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64)
    best = np.full((len(queries), k), none.min)
    found = np.full((len(queries), k), none.max)
    for visit in range(len(starts)):
        block = order[:, visit]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best[:, -1])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            rows = open_[block[open_] == b]
            own = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores = _product(queries[rows], vectors[own])
            names = np.broadcast_to(ids[own], scores.shape)
            itself = names == query_ids[rows][:, None]
            scores = np.concatenate([best[rows], np.where(itself, none.min, scores)], axis=1)
            names = np.concatenate([found[rows], np.where(itself, none.max, names)], axis=1)
            top = np.lexsort((names, -(scores + 1)), axis=1)[:, :k]  # +1: the least integer has no negative
            best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return found, best


def _laid_out(items: DataFrame) -> DataFrame:
    """The items with the ``shard`` that holds them, written to shared storage."""
    pivots = items.orderBy(F.xxhash64("vec_id", "v")).limit(PIVOTS).collect()
    by_size: dict[int, np.ndarray] = {}
    for size in {len(p["v"]) for p in pivots}:
        by_size[size] = np.array([p["v"] for p in pivots if len(p["v"]) == size], dtype=np.int64).reshape(-1, size)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch) if not isinstance(batch, pa.RecordBatch) else pa.Table.from_batches([batch])
            for size, at, vectors in _matrices(pa.chunked_array([pa.array(np.arange(len(batch)))]), table["v"]):
                near = _product(vectors, by_size[size]).argmax(axis=1) if size in by_size else np.zeros(len(at), int)
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(at)), batch["v"].take(pa.array(at)),
                                                  pa.array(near.astype(np.int64))], names=["vec_id", "v", "cell"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for batch in batches:
            yield batch.append_column("shard", pa.array(np.full(len(batch), shard, dtype=np.int64)))

    shards = max(1, -(-items.count() // SHARD_ROWS))
    return texts.save(items.mapInArrow(cells, "vec_id long, v array<long>, cell long")
                      .repartitionByRange(shards, "cell", "vec_id").sortWithinPartitions("cell", "vec_id")
                      .mapInArrow(number, "vec_id long, v array<long>, cell long, shard long"), "vector-shards")


def top_k(items: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's
    ``k`` largest inner products with all items but those of its own id.

    Both inputs come from :func:`integer_vectors`. Repeated items count each
    time, repeated queries once; a vector meets only vectors of its length."""
    index = _laid_out(items)
    queries = queries.distinct()
    groups = max(1, -(-queries.count() // QUERY_GROUP))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = (queries.select("vec_id", "v", F.pmod(F.xxhash64("vec_id", "v"), F.lit(groups)).cast("long").alias("part"))
             .select("*", each(shards).alias("shard")))
    held = index.select("vec_id", "v", "shard").select("*", each(groups).alias("part"))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        blocks = {size: (ids, vectors) for size, ids, vectors in _matrices(held["vec_id"], held["v"])}
        out = [np.empty((0, 4), np.int64)]
        for size, ids, vectors in _matrices(asked["vec_id"], asked["v"]):
            if size in blocks:
                found, best = search_shard(ids, vectors, *blocks[size], k)
                which = np.array([hash(v.tobytes()) for v in vectors]) if len(np.unique(ids)) < len(ids) else np.zeros(len(ids), int)
                rows = np.stack([np.repeat(ids, k), np.repeat(which, k), found.ravel(), best.ravel()], axis=1)
                out.append(rows[rows[:, 3] > np.iinfo(np.int64).min])
        return pa.table(dict(zip(("query_id", "query", "vec_id", "score"), np.concatenate(out).T)))

    found = (asked.groupBy("part", "shard").cogroup(held.groupBy("part", "shard"))
             .applyInArrow(run, "query_id long, query long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
