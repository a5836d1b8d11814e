"""Mixing sources to target weights by whole copies of their documents.

A source that is to give 1.4 times its words takes each document once and a
second time with probability 0.4. These fractions are settled in pairs: words
move at random from one document's copy to the other's until one of the two is
taken whole or not at all, so a source's words stay what they were and every
document keeps its chance. Blocks of documents settle their pairs in parallel;
each leaves one open copy at most, and these form the blocks of the next round,
until a source has one open copy left. That copy is cut where the target ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from logframe.llm import ranks, texts

#: Documents whose copies are settled together.
BLOCK_ROWS = 1024


def word_count(text):
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target``, the words each source gives.

    Sources in order (null last) have the weights in turn, and share the size
    of all documents by them. A target stops at ``most`` times its source's
    size; what is left over goes to the others by weight, until none is above."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = ranks.numbered(sizes.withColumn("last", F.col("source").isNull()), [], ["last", "source"])
    share = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = texts.save(numbered.select("source", "source_size", share.alias("weight")), "sources")
    limit, level, full = F.col("source_size") * most, 0.0, -1
    while True:  # each turn fills one source more at least
        above = F.col("weight") * F.lit(level) >= limit
        now = sources.agg(F.count_if(above).alias("full"), F.sum(F.when(above, limit).otherwise(0)).alias("given"),
                          F.sum("source_size").alias("all"), F.sum(F.when(above, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if now["full"] == full or not now["weight"]:
            break
        full, level = now["full"], (now["all"] - now["given"]) / now["weight"]
    return sources.select("source", "source_size", F.least(F.col("weight") * F.lit(level), limit.cast("double")).alias("target"))


def settle(sizes: np.ndarray, parts: np.ndarray, chance: np.random.Generator) -> int:
    """Settle open copies, of which ``parts`` words are taken, in place; returns
    the position of the one that stays open, or -1. The sum of ``parts`` stays."""
    left, open_ = parts.tolist(), -1
    whole, draws = sizes.tolist(), chance.random(len(parts)).tolist()
    for i, part in enumerate(left):
        if not 0 < part < whole[i]:
            continue
        if open_ < 0:
            open_ = i
            continue
        to_new = min(left[open_], whole[i] - part)
        to_old = min(part, whole[open_] - left[open_])
        # the larger step is the rarer one: neither document gains by it
        if draws[i] * (to_new + to_old) < to_old:
            emptied = to_new == left[open_]
            left[i], left[open_] = (part + to_new, 0.0) if emptied else (float(whole[i]), left[open_] - to_new)
        else:
            emptied = to_old == part
            left[i], left[open_] = (0.0, left[open_] + to_old) if emptied else (part - to_old, float(whole[open_]))
        if not 0 < left[open_] < whole[open_]:
            open_ = i if 0 < left[i] < whole[i] else -1
    parts[:] = left
    return open_


def _settled(rows: DataFrame, seed: int, turn: int) -> DataFrame:
    """One round: ``part`` settled within every block, but for one open copy."""
    names = rows.columns

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        source, block = table["source"][0].as_py(), table["block"][0].as_py()
        parts = table["part"].to_numpy().copy()
        chance = np.random.default_rng([seed, turn, block, zlib.crc32(repr(source).encode())])
        open_ = settle(table["size"].to_numpy(), parts, chance)
        table = table.set_column(names.index("part"), "part", pa.array(parts))
        return table.set_column(names.index("open"), "open", pa.array(np.arange(len(parts)) == open_))

    return rows.groupBy("source", "block").applyInArrow(run, rows.schema)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target`` (both of its source)
    and ``taken``, the words that the mix takes of it, copies counted.

    ``docs`` has ``doc_id``, ``source`` and ``size``; all other columns are
    carried along, and those with the names of new ones replaced. Null is a
    source like any other, the last one. Repeated rows are documents of their
    own; one without words takes none. Runs with the same seed agree."""
    new = ["source_size", "target", "taken"]
    docs = docs.drop(*new)
    others = [c for c in docs.columns if c not in ("doc_id", "source", "size")]
    rows = ranks.numbered(docs.select("doc_id", "source", F.col("size").cast("long").alias("size"),
                                      F.struct(*others or [F.lit(0).alias("none")]).alias("others")), ["source"], ["doc_id", "size"])
    targets = source_targets(rows, weights, most).withColumnRenamed("source", "of")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["of"])).select(
        "doc_id", "source", "size", "others", "source_size", "target", "rank", "members", F.floor(times).alias("copies"),
        F.floor(F.col("rank") / BLOCK_ROWS).alias("block"), ((times - F.floor(times)) * F.col("size")).alias("part"), F.lit(True).alias("open"))
    done, turn, largest = [], 0, None
    while largest is None or largest > 1:
        rows = texts.save(_settled(rows, seed, turn), "settled-copies")
        if largest is None:
            largest = rows.agg(F.max("members")).first()[0] or 0
        done.append(rows.where("not open"))
        largest, turn = -(-largest // BLOCK_ROWS), turn + 1
        rows = rows.where("open").withColumns({"rank": F.col("block"), "block": F.floor(F.col("block") / BLOCK_ROWS)})
    for part in done:
        rows = rows.union(part)
    taken = F.col("copies") * F.col("size") + F.round("part").cast("long")
    return rows.withColumn("taken", taken).select(
        *(F.col("others")[c].alias(c) if c in others else c for c in docs.columns), *new)


def copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row of ``mixed`` for every copy taken, with its ``copy``
    (from 1). Of a copy that is taken in part, ``text`` holds the first words."""
    rows = mixed.drop("copy", "words").where("taken > 0")
    last = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), last))).withColumn(
        "words", F.least(F.col("taken") - (F.col("copy") - 1) * F.col("size"), "size"))
    at = rows.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [texts.first_words(t, n) for t, n in zip(batch["text"].to_pylist(), batch["words"].to_pylist())]
            yield batch.set_column(at, batch.schema.field(at), pa.array(short, type=batch.schema.field(at).type))

    short = rows.where("words < size").mapInArrow(cut, T.StructType(rows.schema.fields))
    return rows.where("words = size").union(short).drop("words")
