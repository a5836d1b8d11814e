"""Hard negatives: items of another label that score close below a positive.

Every anchor is compared with every item, in tiles of anchors and items whose
products come from Strassen's recursion on whole numbers. A tile's scores go
into small heaps, one for each anchor and score window. Heaps of the same
window merge, so items can be dealt to tasks in any way: first for the best
items of an anchor's own label, whose window is open, then for the other
labels' best items within a window below each of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from logframe.llm import texts

#: Anchors and items that meet in one task; items come in batches.
ANCHOR_ROWS, ITEM_ROWS = 4096, 1 << 16
_TILE, _LEAST, _MOST_TASKS = 512, 32, 1 << 14
_NONE, _LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's seven half-sized products.

    Odd sides are padded with zeros. All sums are of whole numbers, so the
    result is exact as long as it fits into 64 bits."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= _LEAST:
        return a @ b
    h, k, w = (-(-n // 2) for n in (rows, inner, columns))
    a = np.pad(a, ((0, 2 * h - rows), (0, 2 * k - inner)))
    b = np.pad(b, ((0, 2 * k - inner), (0, 2 * w - columns)))
    a11, a12, a21, a22 = a[:h, :k], a[:h, k:], a[h:, :k], a[h:, k:]
    b11, b12, b21, b22 = b[:k, :w], b[:k, w:], b[k:, :w], b[k:, w:]
    both = multiply(a11 + a22, b11 + b22)
    lower, right = multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    left, upper = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    out = np.empty((2 * h, 2 * w), dtype=np.int64)
    out[:h, :w] = both + left - upper + multiply(a12 - a22, b21 + b22)
    out[:h, w:] = right + upper
    out[h:, :w] = lower + left
    out[h:, w:] = both - lower + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class Heaps:
    """The ``k`` highest scores offered to each of many rows; of equal scores
    those with smaller ids."""

    def __init__(self, rows: int, k: int):
        self.k, self.scores, self.ids = k, np.full((rows, k), _NONE), np.full((rows, k), _LAST)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a line for each of ``rows`` and a column for each of
        ``ids``; the least integer stands for no offer."""
        better = ((scores >= self.scores[rows, -1:]) & (scores > _NONE)).any(axis=1)
        rows = rows[better]
        if not len(rows):
            return
        scores = np.concatenate([self.scores[rows], scores[better]], axis=1)
        least = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        line, column = np.nonzero((scores >= least) & (scores > _NONE))
        held = column < self.k
        names = np.where(held, self.ids[rows[line], np.where(held, column, 0)], ids[np.where(held, 0, column - self.k)])
        found = scores[line, column]
        order = np.lexsort((names, -found, line))
        line, names, found = line[order], names[order], found[order]
        place = np.arange(len(line)) - np.searchsorted(line, line)
        top = place < self.k
        self.scores[rows[line[top]], place[top]] = found[top]
        self.ids[rows[line[top]], place[top]] = names[top]


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each length."""
    sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, flat[starts[at][:, None] + np.arange(size)].astype(np.int64)


class _Anchors:
    """Anchors of one task and their heaps, a column of heaps for each window."""

    def __init__(self, rows: pa.RecordBatch, k: int, own_label: bool):
        self.number, self.ids, self.labels = (rows[c].to_numpy() for c in ("number", "vec_id", "label"))
        self.blocks = {m.shape[1]: (at, m) for at, m in _by_length(rows["v"])}
        windows = rows["windows"].to_pylist()
        self.low, self.high = np.ones((2, len(windows), max(map(len, windows), default=0)), dtype=np.int64)
        self.high[:] = 0  # a window that holds nothing
        for i, row in enumerate(windows):
            for j, window in enumerate(row):
                self.low[i, j], self.high[i, j] = window["low"], window["high"]
        self.heaps, self.own_label = [Heaps(len(windows), k) for _ in range(self.low.shape[1])], own_label

    def meet(self, items: pa.RecordBatch) -> None:
        ids, labels = items["vec_id"].to_numpy(), items["label"].to_numpy()
        for at, vectors in _by_length(items["v"]):
            rows, anchors = self.blocks.get(vectors.shape[1], (at[:0], vectors))
            if not self.own_label:
                self._score(rows, anchors, ids[at], labels[at], vectors)
                continue
            for label in np.intersect1d(self.labels[rows], labels[at]):
                mine, same = self.labels[rows] == label, labels[at] == label
                self._score(rows[mine], anchors[mine], ids[at][same], labels[at][same], vectors[same])

    def _score(self, rows: np.ndarray, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(rows), _TILE):
            tile = rows[start:start + _TILE]
            scores = multiply(anchors[start:start + _TILE], vectors.T)
            fit = (self.ids[tile, None] != ids) & ((self.labels[tile, None] == labels) == self.own_label)
            for j, heaps in enumerate(self.heaps):
                inside = fit & (scores >= self.low[tile, j, None]) & (scores <= self.high[tile, j, None])
                heaps.offer(tile, np.where(inside, scores, _NONE), ids)

    def found(self) -> Iterator[pa.RecordBatch]:
        for j, heaps in enumerate(self.heaps):
            row, place = np.nonzero(heaps.scores > _NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.number[row]), pa.array(np.full(len(row), j)), pa.array(heaps.ids[row, place]), pa.array(heaps.scores[row, place])],
                names=["number", "window", "vec_id", "score"])


def _best(anchors: DataFrame, items: DataFrame, k: int, own_label: bool) -> DataFrame:
    """``number`` and ``window`` of an anchor with its ``k`` best items in that
    window: ``rank``, ``vec_id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, held = None, [], None
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch["cell"].to_numpy() * 2 + batch["is_item"].to_numpy(zero_copy_only=False))) + 1
            for start, end in zip(np.r_[0, edges], np.r_[edges, batch.num_rows]):
                rows = batch.slice(start, end - start)
                if rows.num_rows and rows["cell"][0].as_py() != cell:
                    if held:
                        yield from held.found()
                    cell, waiting, held = rows["cell"][0].as_py(), [], None
                if rows.num_rows and not rows["is_item"][0].as_py():
                    waiting.append(rows)
                elif waiting:
                    held = held or _Anchors(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], k, own_label)
                    held.meet(rows)
        if held:
            yield from held.found()

    groups, shards = ((of.agg(F.max(c)).first()[0] or 0) + 1 for of, c in ((anchors, "group"), (items, "shard")))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cell = (F.col("group") * shards + F.col("shard")).alias("cell")
    windows = F.array().cast("array<struct<low:long,high:long>>").alias("windows")
    # one line for each anchor and item in every cell of their group and shard
    asked = anchors.withColumn("shard", each(shards)).select(cell, F.lit(False).alias("is_item"), "number", "vec_id", "label", "v", "windows")
    held = items.withColumn("group", each(groups)).select(cell, F.lit(True).alias("is_item"), F.lit(0).cast("long").alias("number"),
                                                          "vec_id", "label", "v", windows)
    tasks = min(groups * shards, _MOST_TASKS)
    found = (asked.union(held).repartitionById(tasks, (F.col("cell") % tasks).cast("int")).sortWithinPartitions("cell", "is_item")
             .mapInArrow(run, "number long, window long, vec_id long, score long"))
    order = Window.partitionBy("number", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, every component x as floor(scale * x).
    Rows with a null id, label or vector, or with a null or non-finite
    component, are left out."""
    x = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.transform(x, lambda x: F.floor(x * scale)).alias("v"))


def _dealt(rows: DataFrame, size: int, least: int, name: str, into: str) -> DataFrame:
    """The rows in even parts of at most ``size``, as written."""
    parts = max(least, -(-rows.count() // size))
    return texts.save(rows.repartition(parts).withColumn(into, F.spark_partition_id().cast("long")), name)


def mine(items: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of each anchor: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are the items of its label with the highest inner
    products; a positive's negatives are the highest-scoring items of other
    labels with ``low`` to ``high`` percent of its score. Equal scores go to
    smaller ids; fewer are returned where there are fewer. Both inputs come from
    :func:`labelled_vectors`. Items with an anchor's own id are left out for it.
    Repeated items count each time, repeated anchors once; a vector meets only
    vectors of its length. Without items or anchors there is no result."""
    cores = items.sparkSession.sparkContext.defaultParallelism
    items = _dealt(items.select("vec_id", "label", "v"), ITEM_ROWS, cores, "items", "shard")
    asked = _dealt(anchors.select("vec_id", "label", "v").distinct(), ANCHOR_ROWS, 1, "anchors", "group")
    asked = texts.save(asked.withColumn("number", F.monotonically_increasing_id()), "numbered-anchors")
    everything = F.array(F.struct(F.lit(_NONE + 1).alias("low"), F.lit(_LAST).alias("high")))
    best = texts.save(_best(asked.withColumn("windows", everything), items, positives, True).select(
        "number", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    hundredth = lambda n: f"({n} - pmod({n}, 100L)) div 100"  # rounded down
    below = F.struct("window", F.expr("-(" + hundredth(f"(positive_score * {-low}L)") + ")").alias("low"),
                     F.expr(hundredth(f"(positive_score * {high}L)")).alias("high"))
    windows = best.groupBy("number").agg(F.sort_array(F.collect_list(below)).alias("windows")).withColumn(
        "windows", F.transform("windows", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))))
    found = _best(asked.join(windows, "number"), items, negatives, False)
    return (found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(best, ["number", "window"])
            .join(asked.select("number", F.col("vec_id").alias("anchor_id")), "number")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
