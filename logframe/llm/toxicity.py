"""Toxicity filter learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled texts stand for the whole
corpus, toxic ones included. The risk of calling a clean text toxic is the risk
over unlabelled texts less the share that toxic texts have in it, known from
the class prior; that difference is never allowed below zero, which keeps the
model from fitting the unlabelled texts one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from logframe.llm import texts

_WORD = re.compile(r"[^\W\d_]+")
#: Pairs of text and feature that are added up at a time.
_PAIRS = 1 << 20


def features(text: str | None) -> set[str]:
    """The different words of a text in lower case, and the beginnings of the
    longer ones (with a hyphen), which stand for all their endings."""
    found = set(_WORD.findall((text or "").lower()))
    return found | {w[:4] + "-" for w in found if len(w) > 4} | {w[:5] + "-" for w in found if len(w) > 5}


@dataclass
class Model:
    """Log-odds of toxicity: ``bias`` plus the weight of each feature present."""
    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        found = features(text) & self.weights.keys()
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[w] for w in sorted(found))))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
        penalty: float = 1e-6) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the non-negative risk with logistic loss.

    Rows of both matrices are texts, columns 0/1 features."""
    p, u = (np.c_[np.ones(len(x)), x] for x in (positive.astype(float), unlabelled.astype(float)))
    w = np.zeros(p.shape[1])
    w[0] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        # loss of the label "toxic": log(1 + e^-x), of "clean": log(1 + e^x)
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        clean = u.T @ _sigmoid(at_u) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
        if clean_risk >= 0:
            slope = clean - prior * (p.T @ _sigmoid(-at_p)) / len(p)
        else:  # the unlabelled texts are overfitted: step back
            slope = -clean
        slope[1:] += penalty * w[1:]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return float(w[0]), w[1:]


def _picked(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` documents of ``ids``, picked by the hash of their id."""
    ids = ids.select("doc_id").where("doc_id is not null").distinct()
    # of many ids only about four times as many as wanted are sorted
    share = int(min(1.0, 4 * rows / max(1, ids.count())) * 2**31)
    few = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) <= share).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")  # at most ``rows`` ids


@dataclass
class _Holdings:
    """Which of ``texts`` texts holds which of ``features`` features, as pairs of
    their numbers: most texts hold few of them, so a full matrix would be waste."""
    text: np.ndarray
    feature: np.ndarray
    texts: int
    features: int

    @classmethod
    def of(cls, lists: pa.ChunkedArray, features: int) -> _Holdings:
        sizes = pc.list_value_length(lists).to_numpy()
        return cls(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), pc.list_flatten(lists).to_numpy(), len(sizes), features)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weight of all texts that hold a feature, for each feature."""
        total = np.zeros(self.features)
        for at in range(0, len(self.text), _PAIRS):
            part = slice(at, at + _PAIRS)
            total += np.bincount(self.feature[part], weights[self.text[part]], self.features)
        return total

    def matrix(self, chosen: list[int]) -> np.ndarray:
        """0/1 columns of the chosen features."""
        column = np.full(self.features, -1)
        column[chosen] = np.arange(len(chosen))
        kept = column[self.feature] >= 0
        out = np.zeros((self.texts, len(chosen)), dtype=bool)
        out[self.text[kept], column[self.feature[kept]]] = True
        return out


def _telling(positive: _Holdings, unlabelled: _Holdings, least_z: float, later: float = 0.25) -> list[int]:
    """Features that tell toxic texts from unlabelled ones by ``least_z`` standard
    errors. The best one is taken first; texts that hold it count only the
    share ``later`` from then on, so that words which merely accompany it, as in
    copies of one text, aren't taken as well."""
    taken, p, u = [], np.ones(positive.texts), np.ones(unlabelled.texts)
    while len(taken) < positive.features:
        of_p, of_u, n_p, n_u = positive.sums(p), unlabelled.sums(u), p.sum(), u.sum()
        pooled = (of_p + of_u + 1) / (n_p + n_u + 2)
        # one text less: rare words prove little
        z = ((of_p - 1) / n_p - of_u / n_u) / np.sqrt(pooled * (1 - pooled) * (1 / n_p + 1 / n_u))
        z[taken] = -np.inf
        best = int(z.argmax())
        if z[best] < least_z:
            break
        taken.append(best)
        p[positive.text[positive.feature == best]] *= later
        u[unlabelled.text[unlabelled.feature == best]] *= later
    return taken


def _held_by(docs: DataFrame, wanted: frozenset[str]) -> Counter:
    """How many of all texts hold each of the ``wanted`` features; '' counts the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(features(text) & shared.value)
            held[""] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(list(held), type=pa.string()), pa.array(list(held.values()), type=pa.int64())],
                                         names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({r["word"]: r["n"] for r in counts.collect()})


def train(docs: DataFrame, toxic: DataFrame, prior: float, positives: int = 4000, unlabelled: int = 16000,
          candidates: int = 2000, least_z: float = 4.0) -> Model:
    """Fit a model to ``docs`` (unlabelled) and those named by ``toxic``.

    It is fitted to bounded samples: ``positives`` toxic texts and ``unlabelled``
    ones. Its features come from the ``candidates`` that set the toxic texts,
    those with the same words counted once, apart most from all texts of
    ``docs``. Without toxic texts, or without such a feature, every text scores
    the prior."""
    prior = min(max(prior, 1e-6), 1 - 1e-6)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, type=pa.list_(pa.string()))],
                                             names=["toxic", "words"])

    sample = texts.save(
        _picked(docs, toxic, positives).withColumn("toxic", F.lit(True))
        .union(_picked(docs, docs, unlabelled).withColumn("toxic", F.lit(False))).select("toxic", "text")
        .mapInArrow(split, "toxic boolean, words array<string>"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_p, n_u = sizes.get(True, 0), sizes.get(False, 0)
    base = float(np.log(prior / (1 - prior)))
    if not n_p or not n_u:
        return Model(base, {})
    once = sample.where("toxic").distinct()  # many copies of one text would fill all places with its words
    different = once.count()
    # no word can be among the candidates that far fewer toxic texts hold than so many others
    common = (once.select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1")
              .orderBy(F.desc("count"), "word").limit(25 * candidates).collect())
    everywhere = _held_by(docs, frozenset(r["word"] for r in common))

    def ahead(row) -> float:
        of_p, of_u = row["count"] / different, everywhere[row["word"]] / everywhere[""]
        return (of_p - of_u) / (of_p + of_u) ** 0.5 * row["count"] ** 0.5

    names = [r["word"] for r in sorted(common, key=lambda r: (-ahead(r), r["word"]))[:candidates]]
    column = {w: i for i, w in enumerate(names)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[column[w] for w in words if w in column] for words in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(held, type=pa.list_(pa.int32()))], names=["toxic", "held"])

    rows = sample.mapInArrow(numbered, "toxic boolean, held array<int>").toArrow()
    positive, others = (_Holdings.of(rows.filter(mask)["held"], len(names)) for mask in (rows["toxic"], pc.invert(rows["toxic"])))
    taken = _telling(positive, others, least_z) if names else []
    if not taken:
        return Model(base, {})
    bias, weights = fit(positive.matrix(taken), others.matrix(taken), prior)
    return Model(bias, dict(zip([names[i] for i in taken], weights.tolist())))


def train_on_labels(docs: DataFrame, labels: DataFrame, folds: int = 5) -> Model:
    """A model from the toxic documents of ``labels``, leaving out the fold that
    :func:`texts.fold` gives remainder 0. The prior is the share of toxic ones
    among the labelled documents that it may use."""
    learnt = texts.fold(F.col("doc_id"), folds) != 0
    known = labels.where(learnt & F.col("toxic").isNotNull())
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    return train(docs.where(learnt), known.where("toxic = 1"), share)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Every row with ``score``, the probability that ``text`` (null: empty) is
    toxic, in place of a column of that name."""
    rows = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array([shared.value.score(t) for t in batch["text"].to_pylist()],
                                                        type=pa.float64()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``."""
    scored = score(texts.pack(docs), train_on_labels(docs, labels))
    return texts.unpack(scored.where(F.col("score") < threshold), docs.columns)
