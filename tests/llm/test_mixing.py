"""Mixing: targets against a loop over sources, and the copies taken."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from logframe.llm import mixing


def brute_targets(sizes: dict) -> dict:
    """Share all words by weight; fix sources above three times their size and
    share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, fixed = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:
        open_ = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string, note int")
    docs = docs.repartition(4).withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix(docs)
    got = mixed.collect()
    assert sorted(map(repr, ((r.doc_id, r.source, r.text, r.note) for r in got))) == sorted(map(repr, ((a, b, c, e) for a, b, c, _, e in rows)))
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    want = brute_targets(sizes)
    assert all(r.source_size == sizes[r.source] for r in got)
    assert targets.keys() == want.keys()
    for source, target in want.items():
        assert abs(targets[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= 1
    # every document is taken whole but one of each source
    cut = [r.source for r in got if r.size and r.taken % r.size]
    assert len(cut) == len(set(cut))
    again = mixing.mix(docs.repartition(7)).select("doc_id", "size", "taken").collect()
    assert sorted(map(repr, again)) == sorted(repr(r) for r in mixed.select("doc_id", "size", "taken").collect())
    words = defaultdict(int)
    for r in mixing.copies(mixed).collect():
        assert r.text
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert {s: n for s, n in taken.items() if n} == words


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    text = lambda: rng.choice([" ", "\n", "  "]).join(["wörd"] * rng.choice([1, 5, 40, 40, 3000]))
    sizes = {"big": 3000, "": 40, "a": 2, "z": 700, None: 90, "É": 1}
    rows = [(i, source, text(), "clash", 1) for source, n in sizes.items() for i in range(n)]
    check(spark, rows + [(1, "empty", None, None, None), (2, "empty", " \n", None, None), (None, "a", "no id", None, 2), rows[0], rows[0]])


def test_one_document_and_none(spark):
    check(spark, [(1, None, "a b c", "clash", None)])
    empty = spark.createDataFrame([], "doc_id long, source string, size long, text string")
    assert mixing.mix(empty).count() == 0
    assert mixing.copies(mixing.mix(empty)).count() == 0


def test_pairs_keep_every_chance():
    sizes, part = np.array([3, 5, 11, 2, 400, 7]), 0.3
    total = np.zeros(len(sizes))
    for seed in range(20_000):
        parts = sizes * part
        open_ = mixing.settle(sizes, parts, np.random.default_rng(seed))
        assert abs(parts.sum() - sizes.sum() * part) < 1e-6
        assert all(i == open_ or p in (0, s) for i, (p, s) in enumerate(zip(parts, sizes)))
        total += parts / sizes
    assert np.abs(total / 20_000 - part).max() < 0.02
