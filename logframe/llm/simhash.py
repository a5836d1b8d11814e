"""Near-duplicate detection by SimHash and the general pigeonhole principle.

Fingerprints of 64 bits are cut into partitions of correlated bits. A budget of
``distance + 1`` is dealt out over the partitions: with ``u`` units a partition
is searched for values at most ``u - 1`` bits apart, with none it is left out.
Two fingerprints within the distance always agree that closely in at least one
partition. Dynamic programming deals the units so that the estimated number of
candidates is smallest. Candidates that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from logframe.llm import graph, texts

BITS, WIDTH = 64, 16
#: Buckets with more fingerprints than this are searched outwards from one
#: member at a time, which gives their groups without listing every pair.
_SMALL_BUCKET = 32


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = texts.ascii_words(texts.lower_ascii(text))
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [" ".join(words)]
    else:
        grams = map(" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fp long")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_partitions(fps: DataFrame) -> list[list[int]]:
    """Bit numbers in groups of WIDTH, each gathered greedily around the bit
    that correlates most with those not yet dealt; from all fingerprints."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS))
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy()).astype(np.float32)
            total[:BITS] += bits.T @ bits
            total[BITS] += 1.0 * len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "n"])

    cells = fps.select("fp").mapInArrow(moments, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS + 1) * BITS)
    for cell in cells:
        both[cell["cell"]] = cell["n"]
    both = both.reshape(BITS + 1, BITS)
    n = max(both[BITS, 0], 1.0)
    mean = np.diag(both[:BITS]) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(both[:BITS] / n - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = list(range(BITS)), []
    while free:
        group = [max(free, key=lambda b: (related[b, free].sum(), -b))]
        free.remove(group[0])
        while len(group) < WIDTH:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _parts(values: np.ndarray, partitions: list[list[int]]) -> np.ndarray:
    """Each fingerprint's value in each partition."""
    bits = _bits(values)
    packed = (np.packbits(bits[:, p], axis=1, bitorder="little") for p in partitions)
    return np.stack([np.ascontiguousarray(p).view("<u2").ravel() for p in packed], axis=1)


def allocate(fps: DataFrame, partitions: list[list[int]], distance: int) -> list[int]:
    """The threshold of each partition (-1: not searched) with the fewest
    estimated candidates, from the counts of all partition values."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(partitions), 1 << WIDTH), dtype=np.int64)
        for batch in batches:
            for i, column in enumerate(_parts(batch["fp"].to_numpy(), partitions).T):
                seen[i] += np.bincount(column, minlength=1 << WIDTH)
        flat = seen.ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["slot", "n"])

    rows = (fps.select("fp").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
            .toPandas())  # at most 2**WIDTH rows a partition
    table = np.zeros(len(partitions) << WIDTH)
    table[rows["slot"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    cost = np.zeros((len(partitions), distance + 2))
    for i, counts in enumerate(table.reshape(len(partitions), -1)):
        near = counts.copy()
        for units in range(1, distance + 2):
            cost[i, units] = counts @ near
            near = near + sum(near[np.arange(1 << WIDTH) ^ (1 << b)] for b in range(WIDTH))
    best = {0: (0.0, [])}
    for i in range(len(partitions)):
        best = {total: min((best[total - u][0] + cost[i, u], best[total - u][1] + [u - 1])
                           for u in range(total + 1) if total - u in best)
                for total in range(distance + 2)}
    return best[distance + 1][1]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of bits in which signed fingerprints differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _links_in_bucket(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the members of a large bucket into the same groups as
    all its close pairs would: each found member is asked once for those left."""
    left, links = np.unique(values), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _apart(left, one) <= distance
            links += [(one, other) for other in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def links(fps: DataFrame, partitions: list[list[int]], thresholds: list[int], distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints at most ``distance`` bits apart, enough
    of them to connect every group that all such pairs connect."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # two values T bits apart meet when each side changes up to half of them
        for batch in batches:
            values = batch["fp"].to_numpy()
            parts = _parts(values, partitions).astype(np.int64)
            for i, threshold in enumerate(thresholds):
                if threshold < 0:
                    continue
                flips = {0}
                for _ in range((threshold + 1) // 2):
                    flips |= {f ^ (1 << b) for f in flips for b in range(WIDTH)}
                for flip in sorted(flips):
                    yield pa.RecordBatch.from_arrays([pa.array((i << WIDTH) | (parts[:, i] ^ flip)), pa.array(values)],
                                                     names=["bucket", "fp"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)

        def close(keys, values):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
            sizes = np.diff(np.r_[starts, len(keys)])
            a, b = [], []
            small = np.repeat(sizes <= _SMALL_BUCKET, sizes)
            at, step = np.flatnonzero(small), 1
            while len(at):
                at = at[at + step < len(keys)]
                at = at[keys[at] == keys[at + step]]
                hit = at[_apart(values[at], values[at + step]) <= distance]
                a.append(values[hit])
                b.append(values[hit + step])
                step += 1
            for start, size in zip(starts[sizes > _SMALL_BUCKET], sizes[sizes > _SMALL_BUCKET]):
                found = np.array(_links_in_bucket(values[start:start + size], distance), dtype=np.int64).reshape(-1, 2)
                a.append(found[:, 0])
                b.append(found[:, 1])
            a, b = np.concatenate([np.empty(0, np.int64), *a]), np.concatenate([np.empty(0, np.int64), *b])
            apart = a != b
            return pa.RecordBatch.from_arrays([pa.array(a[apart]), pa.array(b[apart])], names=["a", "b"])

        for batch in batches:
            keys = np.r_[keys, batch["bucket"].to_numpy()]
            values = np.r_[values, batch["fp"].to_numpy()]
            if len(keys) >= 1 << 18:  # the last bucket may go on in the next batch
                cut = np.searchsorted(keys, keys[-1])
                yield close(keys[:cut], values[:cut])
                keys, values = keys[cut:], values[cut:]
        yield close(keys, values)

    return (fps.select("fp").mapInArrow(probe, "bucket long, fp long").repartition("bucket")
            .sortWithinPartitions("bucket").mapInArrow(verify, "a long, b long"))


def groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row: the smallest
    ``doc_id`` that a chain of fingerprints, each at most ``distance`` bits from
    the next, leads to.

    A null text counts as empty, and texts without words share fingerprint 0,
    which links like any other. Repeated rows stay, other columns are ignored; a
    row without ``doc_id`` takes part, but never names a component unless no
    member has an id."""
    marked = texts.save(fingerprints(docs, shingle), "fingerprints")
    fps = texts.save(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    partitions = correlated_partitions(fps)
    found = links(fps, partitions, allocate(fps, partitions, distance), distance)
    roots = graph.components(found)
    rooted = fps.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group: the one that names it. Rows without a
    ``doc_id`` can't be told apart and stay, as do rows repeated under one id."""
    copies = groups(docs, shingle, distance).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
