"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark text when tiles, long common word runs that don't
overlap, cover most of that text, in whatever order they come. Windows of words
with equal Karp-Rabin hashes are the seeds, and find the benchmark texts worth
tiling. Then the longest common run of words that is still free is marked again
and again, in both texts.

The benchmark is taken in blocks of bounded size. Each block is sent to all
tasks and compared with every document, so no document is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logframe.llm import texts

_WORD = re.compile(r"\w+")
_FACTOR = 0x9E3779B97F4A7C15
#: Characters of benchmark text that tasks hold at a time.
BLOCK_CHARS = 4_000_000


def words(text: str | None) -> list[str]:
    """Lower-case words; punctuation and spacing don't count."""
    return _WORD.findall((text or "").lower())


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` word numbers."""
    if len(ids) < size:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(ids) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_FACTOR) + ids[i:i + len(total)].astype(np.uint64)
    return total


def _sums(ids: np.ndarray, powers: np.ndarray) -> np.ndarray:
    return np.r_[np.uint64(0), np.cumsum(ids.astype(np.uint64) * powers[:len(ids)], dtype=np.uint64)]


def tiles(item: np.ndarray, doc: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts given as word numbers: (start in the item,
    start in the document, length), the longest common run that is still free
    first; of equal ones the first in the item, then in the document.

    Runs of any length are compared by Karp-Rabin hashes taken from running
    sums, and the longest is found by halving, so memory grows with the two
    texts and not with their product. A word numbered 0 matches nothing."""
    top = max(len(item), len(doc)) + 1
    powers = np.cumprod(np.r_[np.uint64(1), np.full(top, _FACTOR, dtype=np.uint64)], dtype=np.uint64)
    used = item == 0, doc == 0
    sums = _sums(item, powers), _sums(doc, powers)

    def runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Starts and hashes of the free runs of a length in both texts."""
        out = []
        for total, taken in zip(sums, used):
            taken = np.r_[0, np.cumsum(taken)]
            at = np.flatnonzero(taken[length:] == taken[:len(taken) - length])
            out.append((at, (total[at + length] - total[at]) * powers[top - at]))
        return out

    marked, longest = [], min(len(item), len(doc))
    while longest >= size:
        low, high = size - 1, longest  # a common run of length low exists, if low >= size
        while low < high:
            middle = (low + high + 1) // 2
            (_, a), (_, b) = runs(middle)
            low, high = (middle, high) if np.isin(a, b).any() else (low, middle - 1)
        if low < size:
            break
        (item_at, a), (doc_at, b) = runs(low)
        both = np.isin(b, a)
        places: dict[int, list[int]] = {}
        for j, h in zip(doc_at[both][::-1].tolist(), b[both][::-1].tolist()):
            places.setdefault(h, []).append(j)
        for i, h in zip(item_at.tolist(), a.tolist()):
            while h in places and places[h] and not used[0][i:i + low].any():
                j = places[h].pop()
                if not used[1][j:j + low].any() and (item[i:i + low] == doc[j:j + low]).all():
                    marked.append((i, j, low))
                    used[0][i:i + low] = used[1][j:j + low] = True
        longest = low - 1
    return marked


class Block:
    """Benchmark texts with an index of their seeds."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.items = [i for i, _ in items]
        split = [words(t) for _, t in items]
        self.size, self.lengths = size, np.array([len(w) for w in split])
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for ws in split for w in ws), 1)}
        self.words = [np.array([self.numbers[w] for w in ws], dtype=np.int64) for ws in split]
        hashes = [window_hashes(ids, size) for ids in self.words]
        item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)]).astype(np.int64)
        flat = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        self.seeds, self.item, self.at = flat[order], item[order], at[order]

    def leaks(self, text: str | None, coverage: float) -> list[tuple[int, int, int]]:
        """(item, words covered, words of the item) for every leaked item."""
        get = self.numbers.get
        ids = np.array([get(w, 0) for w in words(text)], dtype=np.int64)
        known = np.cumsum(np.r_[0, ids > 0])
        full = np.flatnonzero(known[self.size:] - known[:-self.size] == self.size) if len(ids) >= self.size else ids[:0]
        if not len(full):
            return []
        # each different hash meets the index once, however often either text repeats it
        hashes, which = np.unique(window_hashes(ids, self.size)[full], return_inverse=True)
        low, high = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, side="right")
        n = high - low
        seed = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        item, item_at, hash_of = self.item[seed], self.at[seed], np.repeat(np.arange(len(hashes)), n)
        order = np.argsort(item, kind="stable")
        item, item_at, hash_of = item[order], item_at[order], hash_of[order]
        starts = np.flatnonzero(np.r_[True, item[1:] != item[:-1]]) if len(item) else item
        out = []
        for a, b in zip(starts, np.r_[starts[1:], len(item)]):
            length = self.lengths[item[a]]
            if self._reach(item_at[a:b], length).sum() < coverage * length:  # no tiling covers more than all seeds together
                continue
            shared = np.zeros(len(hashes), dtype=bool)
            shared[hash_of[a:b]] = True
            at = np.flatnonzero(self._reach(full[shared[which]], len(ids)))
            near = np.zeros(len(at) + (np.diff(at) > 1).sum(), dtype=np.int64)  # a zero parts what doesn't touch
            near[np.arange(len(at)) + np.r_[0, np.cumsum(np.diff(at) > 1)]] = ids[at]
            covered = sum(t[2] for t in tiles(self.words[item[a]], near, self.size))
            if covered >= coverage * length:
                out.append((self.items[item[a]], covered, int(length)))
        return out

    def _reach(self, at: np.ndarray, length: int) -> np.ndarray:
        """The words that lie in windows starting ``at`` these places."""
        edges = np.zeros(length + 1, dtype=np.int64)
        edges[at] += 1
        edges[at + self.size] -= 1
        return np.cumsum(edges)[:-1] > 0


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``covered`` and ``n_words`` (of the item) for every
    document and benchmark text that it leaks.

    Null texts are empty. Benchmark texts of fewer than ``size`` words can't be
    told from chance and never match. Repeated rows are reported each time."""
    kept = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (kept.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for number in range(blocks):
        rows = kept.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Block([tuple(r) for r in rows], size))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [(doc, *leak) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                       for leak in shared.value.leaks(text, coverage)]
                columns = list(zip(*out)) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "covered", "n_words"])

        part = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(run, "doc_id long, item_id long, covered long, n_words long"))
        found = part if found is None else found.union(part)
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, coverage: float = 0.8) -> DataFrame:
    """The documents that leak no benchmark text."""
    leaked = texts.save(leaks(docs, benchmark, size, coverage).select("doc_id").distinct(), "leaks")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")
