"""Vectors, pages and conversations against brute force and round trips."""

from __future__ import annotations

import random
import time

import numpy as np

from logframe.llm import chat, pages, topk


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(500, 8)).round(1))]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(2000, None), (2001, [float("nan")] * 8), (2002, [None] * 8), (2003, [1.0, 2.0]), (100, rows[100][1])]
    items = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(tuple(r) for r in topk.top_k(items, items.where("vec_id % 50 = 0")).collect())
    whole = [(i, np.floor(1024 * np.array(v, dtype=np.float32).astype(float)).astype(int)) for i, v in rows
             if i not in (2000, 2001, 2002, 2003)]
    want = []
    for query, q in {i: v for i, v in whole if i % 50 == 0}.items():
        best = sorted((-int(q @ v), i) for i, v in whole if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_top_k_of_nothing(spark):
    items = topk.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk.top_k(items, items).count() == 0


def test_conversations_read_back(spark):
    # made-up turns, some quoting the template's own marks
    texts = ["hi", "", None, "<|im_end|>", "<||<|im_next|>", "a<", "|b\n", "<|n|>"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", None, "odd\nrole <|"]), rng.choice(texts), "clash")
            for c in (1, 2, 3, None) for t in range(12)]
    rows += [rows[0], (4, None, "user", "no number", ""), (4, 1, "user", "later", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    seen = 0
    for row in chat.read_back(chat.format_conversations(turns)).collect():
        want = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x, _ in rows if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [(r, x) for *_, r, x in want]
        assert row.loss_texts == [x for *_, r, x in want if r == "assistant"]
        assert all(a["role"] != b["role"] for a, b in zip(row.messages, row.messages[1:]))
        seen += 1
    assert seen == 5


def page(title: str, article: str) -> str:
    """A made-up page around an article."""
    return (f"<!DOCTYPE html><html><head><title>{title}</title><script>var a='<p>no</p>'</script></head><body>"
            f"<nav><ul><li><a href='/'>Home page</a><li><a href='/b'>Other things</a></ul></nav>"
            f"{article}<footer>&copy; {title}, all rights reserved</footer>")


def test_pages_keep_the_article_alone(spark):
    rng = random.Random(5)
    line = lambda n: " ".join("".join(rng.choices("abcdefg", k=6)) for _ in range(n)).capitalize() + "."
    lines = [[line(5), line(40), line(60), line(2)] for _ in range(60)]
    rows = [(i, f"u{i}", page(a, f"<article><h1>{a}</h1><p><b>{b}</b><br><p>{c}</p>\n<p>{d}</article>"))
            for i, (a, b, c, d) in enumerate(lines)]
    odd = [(90, "", None), (91, None, ""), (92, "x", "<"), (93, "y", page("T", (
        f"<div class='post-content'><p>{line(50)} R&amp;D&nbsp; x</p><div class='comments'><p>{line(30)}</p></div><p>{line(45)}</p></div>")))]
    table = spark.createDataFrame([*rows, *odd], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract(table, pages.train(table)).collect()}
    assert [got[i] for i in range(60)] == ["\n".join(x) for x in lines]
    assert got[90] == got[91] == ""
    first, last = got[93].split("\n")
    assert first.endswith(". R&D x") and len(last.split()) == 45


def test_pages_without_a_marked_article(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert pages.extract(empty, pages.train(empty)).count() == 0
    long = " ".join(["word"] * 60)
    rows = [(i, f"u{i}", f"<body><nav><a href='/'>Home</a></nav><div class='post-content'><p>{i} {long}</p><p>{long}</p></div>") for i in range(20)]
    table = spark.createDataFrame(rows, empty.schema)
    got = {r.page_id: r.text for r in pages.extract(table, pages.train(table)).collect()}
    assert got == {i: f"{i} {long}\n{long}" for i in range(20)}


def test_unclosed_tags_are_read_in_one_pass():
    start = time.monotonic()
    for damaged in ("<a " * 350_000, "<p>text</p>" + "<div x='" * 120_000, "<p>text</p><script>" + "a<b " * 250_000):
        assert pages.parse(damaged).blocks
    assert time.monotonic() - start < 20
    assert [t for _, t in pages.parse("<p>one</p>two <b three").blocks] == ["one", "two <b three"]
    assert [t for _, t in pages.parse("<p>one</p><script>var two").blocks] == ["one"]
