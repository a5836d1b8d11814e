"""Hard negatives against all products, and Strassen's recursion."""

from __future__ import annotations

import numpy as np
import pytest

from logframe.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, number int"


def brute(rows: list[tuple]) -> list[tuple]:
    whole = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    anchors = {(i, tuple(v), label) for i, v, label in whole if i % 50 == 0}
    out = []
    for anchor, a, label in anchors:
        scored = sorted((-int(np.dot(a, v)), i, other == label) for i, v, other in whole if i != anchor and len(v) == len(a))
        for positive, at, _ in [s for s in scored if s[2]][:5]:
            fit = [(n, i) for n, i, same in scored if not same and 50 * -positive <= 100 * -n <= 95 * -positive]
            out += [(anchor, at, rank, i, -positive, -n) for rank, (n, i) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("tasks", [None, 300])
def test_mine_matches_all_products(spark, monkeypatch, tasks):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(rng.normal(0.4, 1, size=(700, 9)).round(1))]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(200)]  # many ties
    rows += [(2000 + i, [1.0, float(i)], i % 3) for i in range(60)] + [(100, rows[100][1], rows[100][2])]
    odd = [(3000, None, 1), (3050, [1.0] * 9, None), (3100, [float("nan")] * 9, 1), (None, [1.0] * 9, 1), (3150, [None] * 9, 1)]
    if tasks:  # many small parts of anchors and items
        monkeypatch.setattr(negatives, "ITEM_ROWS", tasks)
        monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    items = negatives.labelled_vectors(spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], SCHEMA))
    got = sorted(tuple(r) for r in negatives.mine(items, items.where("vec_id % 50 = 0")).collect())
    assert got == brute(rows) and got


def test_nothing_to_mine(spark):
    items = negatives.labelled_vectors(spark.createDataFrame([], SCHEMA))
    assert negatives.mine(items, items).count() == 0
    one = negatives.labelled_vectors(spark.createDataFrame([(50, [1.0], 1, "", 1)], SCHEMA))
    assert negatives.mine(one, one).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns in ((1, 1, 1), (33, 34, 35), (70, 129, 67), (0, 40, 3), (100, 64, 5)):
        a, b = rng.integers(-2**20, 2**20, (rows, inner)), rng.integers(-2**20, 2**20, (inner, columns))
        assert (negatives.multiply(a, b) == a @ b).all()
