"""Document likelihood from a subword lattice.

The pieces of an existing tokenizer vocabulary span a lattice over every word:
each way to cut the word into pieces is a path. A forward recursion in log space
adds up the probabilities of all paths, so a word's likelihood doesn't hang on
one segmentation. Pieces never cross white space, hence a document's likelihood
is the product over its words and its end.

Piece probabilities start from the vocabulary's own order (frequent pieces come
first) and are re-estimated by expectation maximisation from every different word
of the corpus. A word that the corpus holds is one more piece, which spans the
whole lattice: its weight is its count less a discount. What the discounts leave
over is the weight of all paths through smaller pieces, so that the words there
could be have probabilities that sum to one.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from logframe.llm import texts

_WORD_END = "</w>"
_END_SYMBOL = 256
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: So many of the most frequent words, at most, have their scores sent to every
#: task; the others are joined.
FREQUENT_WORDS = 150_000
_LOG10 = np.log(10)


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def vocabulary_pieces(tokenizer: bytes) -> list[tuple[int, ...]]:
    """The vocabulary's pieces in order, as bytes with a symbol for a word's end."""
    letters, pieces = _byte_letters(), []
    for piece, _ in sorted(json.loads(tokenizer)["model"]["vocab"].items(), key=lambda x: x[1]):
        body = piece.removesuffix(_WORD_END)
        if body and all(c in letters for c in body):
            pieces.append((*(letters[c] for c in body), *[_END_SYMBOL] * piece.endswith(_WORD_END)))
    return pieces


class Lattice:
    """Scores words by all their segmentations into pieces."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.longest = max(map(len, pieces))
        keys = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self._keys, self._piece = keys[order], order
        self._may_match = np.zeros(1 << 22, dtype=bool)
        self._may_match[keys >> np.uint64(42)] = True
        self.log_p = -np.log(np.arange(len(pieces)) + 10.0)
        self.log_p -= np.log(np.exp(self.log_p).sum())

    @staticmethod
    def _hash(piece: tuple[int, ...]) -> int:
        h = 0
        for symbol in piece:
            h = (h * int(_FACTOR) + symbol + 1) % 2**64
        return h

    def _arcs(self, words: list[str]) -> tuple:
        """Nodes of each word, and arcs as start node, end node and piece."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw]) + 1
        text = np.frombuffer(b"\0".join(raw) + b"\0", dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        ends = np.cumsum(sizes)
        text[ends - 1] = _END_SYMBOL + 1
        at, left = np.arange(len(text)), np.repeat(ends, sizes) - np.arange(len(text))
        node = at + np.repeat(np.arange(len(words)), sizes)  # one node more than symbols a word
        h, arcs = np.zeros(len(text), dtype=np.uint64), []
        for length in range(1, self.longest + 1):
            keep = left >= length
            at, left, h = at[keep], left[keep], h[keep]
            if not len(at):
                break
            h = h * _FACTOR + text[at + length - 1]
            maybe = np.flatnonzero(self._may_match[h >> np.uint64(42)])
            slot = np.minimum(np.searchsorted(self._keys, h[maybe]), len(self._keys) - 1)
            hit = self._keys[slot] == h[maybe]
            start = node[at[maybe[hit]]]
            arcs.append((start, start + length, self._piece[slot[hit]]))
        first = ends - sizes + np.arange(len(words))
        return first, first + sizes, *(np.concatenate(x) for x in zip(*arcs))

    def _sum_paths(self, total: np.ndarray, source: np.ndarray, target: np.ndarray, score: np.ndarray, step: np.ndarray) -> None:
        """total[target] = log of the summed probabilities of the paths through
        ``source``; nodes go by their distance ``step`` from where paths begin."""
        order = np.lexsort((target, step))
        source, target, score, step = source[order], target[order], score[order], step[order]
        cuts = np.flatnonzero(np.r_[True, np.diff(step) != 0, True])
        for a, b in zip(cuts[:-1], cuts[1:]):
            value, to = total[source[a:b]] + score[a:b], target[a:b]
            groups = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            top = np.maximum.reduceat(value, groups)
            spread = np.exp(value - np.repeat(top, np.diff(np.r_[groups, b - a])))
            total[to[groups]] = top + np.log(np.add.reduceat(spread, groups))

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        if not words:
            return np.empty(0)
        first, last, source, target, piece = self._arcs(words)
        total = np.full(last[-1] + 1, -np.inf)
        total[first] = 0
        begin = np.repeat(first, last - first + 1)
        self._sum_paths(total, source, target, self.log_p[piece], target - begin[target])
        return total[last]

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` copies of the words, every
        segmentation counted by its probability."""
        first, last, source, target, piece = self._arcs(words)
        score, size = self.log_p[piece], last - first + 1
        begin, end = np.repeat(first, size), np.repeat(last, size)
        before, after = np.full(last[-1] + 1, -np.inf), np.full(last[-1] + 1, -np.inf)
        before[first] = after[last] = 0
        self._sum_paths(before, source, target, score, target - begin[target])
        self._sum_paths(after, target, source, score, end[source] - source)
        share = np.exp(before[source] + score + after[target] - before[end[source]])
        return np.bincount(piece, share * np.repeat(counts, size)[source], minlength=len(self.log_p))


def count_words(docs: DataFrame, folds: int) -> DataFrame:
    """``word``, ``n`` (occurrences in all documents) and ``c`` (in those to learn
    from) over whole texts; the end of a text is the word ''."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            words = list(seen[0] | seen[1])
            c = np.array([seen[1][w] for w in words], dtype=np.int64)
            n = c + np.array([seen[0][w] for w in words], dtype=np.int64)
            seen[0].clear()
            seen[1].clear()
            return pa.RecordBatch.from_arrays([pa.array(words, type=pa.string()), pa.array(n), pa.array(c)], names=["word", "n", "c"])

        for batch in batches:
            for learnt, text in zip(batch["learnt"].to_pylist(), batch["text"].to_pylist()):
                seen[learnt].update(texts.ascii_words(texts.lower_ascii(text or "")))
                seen[learnt][""] += 1
                if len(seen[0]) + len(seen[1]) > 500_000:
                    yield flush()
        yield flush()

    marked = docs.select((texts.fold(F.col("doc_id"), folds) != 0).alias("learnt"), "text")
    return marked.mapInArrow(run, "word string, n long, c long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def _chunks(batches: Iterator[pa.RecordBatch], size: int = 20_000) -> Iterator[pa.Table]:
    """Rows in larger tables, which the recursions work on at once."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def learn(counts: DataFrame, tokenizer: bytes, rounds: int = 2) -> Lattice:
    """Piece probabilities from all words to learn from, each taken once as if it
    were new; every piece keeps a little."""
    lattice = Lattice(vocabulary_pieces(tokenizer))
    words = counts.where("c > 0 and word != ''").select("word")
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.log_p))
            for table in _chunks(batches):
                total += shared.value.expected_counts(table["word"].to_pylist(), np.ones(len(table)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "n"])

        used = np.full(len(lattice.log_p), 0.01)
        for row in words.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            used[row["piece"]] += row["n"]  # one row a piece of the vocabulary
        lattice.log_p = np.log(used / used.sum())
    return lattice


def _frequent(rated: DataFrame) -> pa.Table:
    """The words of the highest counts, FREQUENT_WORDS at most; the least count
    taken comes from how many words have each count."""
    sizes = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    least = (rated.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(sizes))
             .where(F.col("words") <= FREQUENT_WORDS).agg(F.min("n")).first()[0])
    return rated.where(F.col("n") >= F.lit(least)).select("word", "c", "base", "log10").toArrow()


def score(docs: DataFrame, tokenizer: bytes, folds: int = 10) -> DataFrame:
    """Log10 probability of every row's text under the lattice model (``score``)
    and under word counts alone (``base_score``).

    Learns from the documents whose :func:`texts.fold` isn't 0; the others are
    ``held_out``. Words are runs of non-space characters with A-Z lowered; each
    text's end is one more token, and a null text has only that. ``n_known``
    tokens occur in the ``train_tokens`` tokens learnt from. Repeated rows are
    scored and counted each time; other columns are ignored."""
    counts = texts.save(count_words(docs, folds), "word-counts")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("all"), F.count_if(F.col("c") > 0).alias("different"),
                      F.count_if(F.col("c") == 1).alias("once"), F.count_if(F.col("c") == 2).alias("twice")).first()
    shared = docs.sparkSession.sparkContext.broadcast(learn(counts, tokenizer))
    # the usual estimate of how much rare words are overcounted
    discount = size["once"] / (size["once"] + 2 * size["twice"]) if size["twice"] else 0.5
    total = max(size["all"], 1)
    left = discount * size["different"] / total if size["all"] else 0.5  # without a corpus: a word or the end

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            words = table["word"].to_pylist()
            c, ends = table["c"].to_numpy(), np.array([not w for w in words])
            paths = np.log(left) + shared.value.log_likelihood([w or "." for w in words])
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(c - discount, 0) / total)
            whole[ends] = np.log(max(c[ends].sum(), 0.5) / total)
            paths[ends] = -np.inf
            log10 = np.logaddexp(paths, whole) / _LOG10
            base = np.log10((c + 0.1) / (size["all"] + 0.1 * (size["different"] + 1)))
            yield from table.append_column("base", pa.array(base)).append_column("log10", pa.array(log10)).combine_chunks().to_batches()

    rated = texts.save(counts.mapInArrow(rate, "word string, n long, c long, base double, log10 double"), "word-scores")
    top = _frequent(rated)
    table = docs.sparkSession.sparkContext.broadcast((
        {w: i for i, w in enumerate(top["word"].to_pylist())},
        np.stack([top["c"].to_numpy() > 0, top["base"].to_numpy(), top["log10"].to_numpy()], axis=1).astype(float)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (index, values), row = table.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, sizes, rare = [], [], []
            for text in batch["text"].to_pylist():
                words = texts.ascii_words(texts.lower_ascii(text or ""))
                words.append("")
                found = np.fromiter(map(index.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                sums.append(values[found[found >= 0]].sum(axis=0))
                sizes.append(len(words))
                rare.append([{"word": w, "n": n} for w, n in Counter(words[i] for i in np.flatnonzero(found < 0)).items()])
            known, base, log10 = np.array(sums).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(sizes))), batch["doc_id"], batch["held_out"], pa.array(sizes, type=pa.int64()),
                 pa.array(known.astype(np.int64)), pa.array(base), pa.array(log10),
                 pa.array(rare, type=pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "log10", "rare"])
            row += len(sizes)

    partly = texts.save(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), (texts.fold(F.col("doc_id"), folds) == 0).alias("held_out"), "text")
        .mapInArrow(add_up, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, log10 double, "
                            "rare array<struct<word:string,n:long>>"), "partial-scores")
    others = (partly.select("row", F.inline("rare")).join(rated.select("word", "c", "base", "log10"), "word").groupBy("row")
              .agg(F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
                   F.sum(F.col("n") * F.col("base")).alias("more_base"), F.sum(F.col("n") * F.col("log10")).alias("more_log10")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return partly.drop("rare").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "more_known").alias("n_known"),
        F.lit(size["all"]).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
        plus("log10", "more_log10").alias("score"))
