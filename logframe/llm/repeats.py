"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus fits no machine, so equal strings are first
brought together. Every window of the minimum length has an anchor: the short
substring with the smallest hash. A window is keyed by the text around its
anchor that it shares with all windows of nearly the same offset. Keys that
occur once hold no repeat. A key whose surroundings are equal everywhere is one
repeated string. The distinct surroundings of each other key are searched with
a Burrows-Wheeler transform (:mod:`logframe.llm.suffixes`), with the key's hash in
place of the middle that all of them share, and what is found is carried back to
every place where they occur. Where a key has more of them
than one search should hold, their windows are keyed anew by nearer offsets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from logframe.llm import suffixes, texts

#: Anchor offsets of one class, about: fewer mean more keys, each with fewer surroundings.
_STEP = 74
#: How many times more there are for keys with too many surroundings for one search.
_FINER = 8
#: Windows of one text that are handled at a time, and bytes of one search.
_CHUNK, _BLOCK_BYTES = 1 << 21, 1 << 20
#: Searches of one task, about.
_TASK_BLOCKS = 4
#: Digits of a key's hash.
_HASH_DIGITS = 16
_MIX, _SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def _anchor_width(length: int) -> int:
    """A power of two, far below the window's length."""
    return min(32, 1 << max(0, (length // 4).bit_length() - 1))


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and the first and last window start of each anchor."""
    width = _anchor_width(length)
    h, factor, span = data.astype(np.uint64) + np.uint64(1), _MIX, 1
    while span < width:
        h = h[:-span] * np.uint64(factor) + h[span:]
        factor, span = factor * factor % 2**64, span * 2
    h ^= h >> np.uint64(29)
    h *= _SPREAD
    h ^= h >> np.uint64(32)
    # the position in the low bits: of equal hashes the last one is smallest
    low = np.uint64(0xFFFFFF)
    key = (h & ~low) | (low - np.arange(len(h), dtype=np.uint64))
    reach, windows = length - width + 1, len(data) - length + 1
    rows = np.pad(key, (0, -len(key) % reach), constant_values=2**64 - 1).reshape(-1, reach)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(rows, axis=1).ravel()
    least = np.minimum(after[:windows], before[reach - 1:reach - 1 + windows])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return (low - (least[first] & low)).astype(np.int64), first, np.r_[first[1:], windows] - 1


def _classes(length: int) -> int:
    return -(-(length - _anchor_width(length) + 1) // _STEP)


def _middle(length: int) -> int:
    """Bytes that all windows of one class share at least."""
    reach = length - _anchor_width(length) + 1
    return length + 1 + reach // -_classes(length)


def _short(length: int) -> int:
    """Length of a window whose middle is replaced by a hash, if that is shorter."""
    return length - max(0, _middle(length) - _HASH_DIGITS)


def _keys_of(text: bytes, length: int, classes: int) -> Iterator[tuple[int, int, int, int]]:
    """``core``, ``around`` (hashes), and the start and size of the surroundings
    and where in them the core starts, for every class of windows."""
    reach = length - _anchor_width(length) + 1
    step = -(-reach // classes)
    served = lowest = -1  # an anchor near a chunk's end serves windows of the next chunk too
    for base in range(0, len(text) - length + 1, _CHUNK):
        data = np.frombuffer(text, dtype=np.uint8)[base:base + _CHUNK + length - 1]
        for anchor, first, last in zip(*(x.tolist() for x in _anchors(data, length))):
            highest = (anchor - first) // step
            if base + anchor == served:
                highest = min(highest, lowest - 1)
            served, lowest = base + anchor, (anchor - last) // step
            for group in range(lowest, highest + 1):
                late = base + anchor - group * step
                early = base + anchor - min(group * step + step, reach) + 1
                start, end = max(early, 0), min(late + length, len(text))
                yield (xxhash.xxh3_64_intdigest(text[late:early + length], group),
                       xxhash.xxh3_64_intdigest(text[start:end], group), start, end - start, late - start)


def _most(length: int) -> int:
    """Surroundings of one key that are searched together."""
    return _BLOCK_BYTES // length


def _wrapped(number: int) -> int:
    """As a signed number of 64 bits."""
    return (number + 2**63) % 2**64 - 2**63


def _by_core(strings: DataFrame, rows: int, length: int) -> DataFrame:
    """Strings grouped by ``core``, in parts of a few searches each; there are
    ``rows`` of them at most."""
    parts = max(1, -(-rows * length // (_TASK_BLOCKS * _BLOCK_BYTES)))
    return strings.select("core", "around", "copies", "origin", "string").repartition(parts, "core").sortWithinPartitions("core")


def _joined(runs: DataFrame) -> DataFrame:
    """One row for each surroundings, with all its ``runs``."""
    return runs.groupBy("core", "around").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))


def _shifted(start: Column) -> Column:
    """The runs at their place, relative to ``start``."""
    return F.transform("runs", lambda r: F.struct((start + r["begin"]).alias("begin"), (start + r["end"]).alias("end")))


def _signed(values) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def _places(docs: DataFrame, length: int) -> DataFrame:
    """All keys; ``place`` is (start * 2 * length + size) * length + start of the core."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100)
                core, around, place, doc = [], [], [], []
                for key, text in zip(rows["doc"].to_pylist(), rows["text"].to_pylist()):
                    for c, a, start, size, lead in _keys_of((text or "").encode(), length, _classes(length)):
                        core.append(c)
                        around.append(a)
                        place.append((start * 2 * length + size) * length + lead)
                        doc.append(key)
                yield pa.RecordBatch.from_arrays([_signed(core), _signed(around), pa.array(doc, type=pa.int64()),
                                                  pa.array(place, type=pa.int64())], names=["core", "around", "doc", "place"])

    return docs.select("doc", "text").mapInArrow(run, "core long, around long, doc long, place long")


def _search(rows: DataFrame, length: int) -> DataFrame:
    """Runs of repeated bytes (``begin``, ``end``, relative) in each surroundings;
    rows come grouped by ``core``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(block: list[tuple]) -> pa.RecordBatch:
            core, around, copies, origin, strings = zip(*block)
            masks = suffixes.repeated_starts(list(strings), np.array(copies), np.array(origin, dtype=np.int64).view(np.uint64), length)
            out = []
            for c, a, mask in zip(core, around, masks):
                edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
                out += [(c, a, int(b), int(e) - 1 + length) for b, e in zip(edges[::2], edges[1::2])]
            columns = zip(*out) if out else ([], [], [], [])
            return pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in columns],
                                              names=["core", "around", "begin", "end"])

        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("core", "around", "copies", "origin", "string"))):
                if size >= _BLOCK_BYTES and row[0] != block[-1][0]:
                    yield found(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[4])
        if block:
            yield found(block)

    return rows.mapInArrow(run, "core long, around long, begin long, end long")


def _search_divided(strings: DataFrame, length: int, classes: int, most: int) -> DataFrame:
    """What :func:`_search` finds, for keys with more than ``most`` surroundings.

    Windows are keyed by ``classes`` classes of offsets, so equal ones still meet.
    Keys that remain too large are divided again, down to classes of one offset,
    where all surroundings of a key are the same window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for of_core, of_around, copies, origin, string in zip(*(batch[c].to_pylist() for c in names)):
                for core, around, start, size, _ in _keys_of(string, length, classes):
                    out.append((_wrapped(core), _wrapped(around), of_core, of_around, start, size, copies, _wrapped(origin + start)))
            columns = zip(*out) if out else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in columns], names=fields)

    names = ["core", "around", "copies", "origin", "string"]
    fields = ["core", "around", "of_core", "of_around", "start", "size", "copies", "origin"]
    strings = texts.save(strings.select(names), "divided-strings")
    places = texts.save(strings.mapInArrow(run, ", ".join(f"{c} long" for c in fields)), "divided-places")
    # one place can lie in several surroundings, which makes no repeat
    copies = F.greatest(F.max("copies"), F.when(F.min("origin") != F.max("origin"), 2).otherwise(1))
    different = places.groupBy("core", "around").agg(
        copies.alias("copies"), F.min(F.struct("of_core", "of_around", "start", "size", "origin")).alias("at"))
    cores = different.groupBy("core").agg(F.count("*").alias("n"), F.max("copies").alias("most")).where("n > 1 or most > 1")
    cores = texts.save(cores, "divided-cores")
    wanted = different.join(cores.select("core", (F.col("n") > most).alias("many")), "core").select(
        "core", "around", "copies", "many", "at.*")
    whole = strings.select(F.col("core").alias("of_core"), F.col("around").alias("of_around"), "string")
    parts = texts.save(wanted.join(whole, ["of_core", "of_around"]).select(
        "core", "around", "copies", "origin", "many", F.expr("substring(string, int(start + 1), int(size))").alias("string")), "divided-parts")
    runs = _search(_by_core(parts.where("not many"), parts.count(), length), length)
    if not parts.where("many").isEmpty():
        runs = runs.union(_search_divided(parts.where("many"), length, classes * _FINER, most))
    return places.join(texts.save(_joined(runs), "divided-runs"), ["core", "around"]).select(
        F.col("of_core").alias("core"), F.col("of_around").alias("around"), F.inline(_shifted(F.col("start"))))


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted surroundings, read from one document it is in, with
    the hash of their core in place of the core's first bytes (see :func:`_short`)."""
    left_out = _middle(length) if _short(length) < length else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows, out = batch.slice(at, 100), []
                for doc, text, items in zip(*(rows[c].to_pylist() for c in ("doc", "text", "items"))):
                    raw = text.encode()
                    for x in items:
                        place, lead = divmod(x["place"], length)
                        start, size = divmod(place, 2 * length)
                        string = raw[start:start + size]
                        if left_out:
                            string = string[:lead] + b"%016x" % (x["core"] % 2**64) + string[lead + left_out:]
                        out.append((x["core"], x["around"], x["copies"], _wrapped(doc + start), string))
                core, around, copies, origin, string = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, type=pa.int64()) for x in (core, around, copies, origin)), pa.array(string, type=pa.binary())],
                    names=["core", "around", "copies", "origin", "string"])

    items = wanted.groupBy("doc").agg(F.collect_list(F.struct("core", "around", "copies", "place")).alias("items"))
    one = docs.select("doc", "text").join(items, "doc")
    return one.mapInArrow(run, "core long, around long, copies long, origin long, string binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc`` (hash of id and text) and ``spans``, its repeated byte ranges."""
    keyed = _keyed(docs)
    places = texts.save(_places(keyed, length), "places")
    # written, so that the join can deal out a core that most places share
    cores = texts.save(places.groupBy("core").agg(
        F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied")).where("n > 1"), "repeated-cores")
    many = F.col("varied") & (F.col("n") > _most(length))
    few = cores.where(F.col("varied") & ~many).agg(F.sum("n")).first()[0] or 0
    repeated = texts.save(places.join(cores.select("core", "varied", many.alias("many")), "core"), "repeated-places")

    def strings(of: DataFrame) -> DataFrame:
        different = of.groupBy("core", "around").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "place")).alias("at"))
        return _cut_out(keyed, different.select("core", "around", "copies", "at.*"), length)

    short = _short(length)
    runs = _search(_by_core(strings(repeated.where("varied and not many")), few, short), short)
    if not repeated.where("many").isEmpty():
        runs = runs.union(_search_divided(strings(repeated.where("many")), short, _classes(short) * _FINER, _most(length)))
    runs = texts.save(_joined(runs.withColumn("end", F.col("end") + length - short)), "repeated-runs")
    start, size = F.expr(f"place div {2 * length * length}"), F.expr(f"place div {length} % {2 * length}")
    whole = F.array(F.struct(start.alias("begin"), (start + size).alias("end")))
    spans = (repeated.where("not varied").select("doc", whole.alias("spans"))
             .union(repeated.where("varied").join(runs, ["core", "around"]).select("doc", _shifted(start).alias("spans"))))
    return spans.groupBy("doc").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (its bytes without those that lie in a
    repeated string of ``length`` bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs removed), in place of columns of those names.

    Texts count as UTF-8, null as empty. Strings are compared on the input, so
    every copy goes, the first included; repeated rows are copies of each other.
    A text shorter than ``length`` stays as it is."""
    new = ["doc", "spans", "kept", "n_bytes", "n_removed", "n_spans"]
    rows = docs.drop(*new)
    fields = T.StructType([*rows.schema.fields, T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in new[3:])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                raw, parts, at, runs = (text or "").encode(), [], 0, 0
                last = -1  # end of the run being removed
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                    if begin > last:
                        runs += 1
                        parts.append(raw[at:begin])
                    at = last = max(last, end)
                parts.append(raw[at:])
                kept.append(b"".join(parts))
                counts.append((len(raw), len(raw) - len(kept[-1]), runs))
            sizes = zip(*counts) if counts else ([], [], [])
            own = [c for c in batch.schema.names if c not in ("doc", "spans")]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), pa.array(kept, type=pa.binary()),
                                              *(pa.array(x, type=pa.int64()) for x in sizes)], schema=pa.schema(
                [*(batch.schema.field(c) for c in own), pa.field("kept", pa.binary()), *(pa.field(c, pa.int64()) for c in new[3:])]))

    found = texts.save(repeated_spans(rows, length), "repeated-spans")
    return _keyed(rows).join(found, "doc", "left").mapInArrow(cut, fields)


def kept_text() -> Column:
    """The text that :func:`remove_repeats` keeps. A character of which only a part
    was repeated goes (and with it any replacement character); null texts stay null."""
    return F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The rows of ``docs`` with ``text`` less its repeated strings (see
    :func:`kept_text`) and ``n_chars``, where there is one, counted anew."""
    found = remove_repeats(texts.pack(docs), length)
    rows = texts.unpack(found.withColumn("text", kept_text()), docs.columns)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows
