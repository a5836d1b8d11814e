"""Documents made up for the tests: nulls, an empty and a very long text, exact
and repeated rows, and columns whose names the operators use themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, doc int, tokens string, fp int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgéß", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict:
    texts = {i: prose(i, 120) for i in range(1, 20)}
    shared = prose(100, 90)
    texts[20] = prose(20, 30) + " " + shared + " " + prose(21, 30)
    texts[21] = prose(22, 50) + " " + shared
    texts[22] = texts[5]
    texts[23] = texts[6].replace(" ", "  ") + " end"
    texts[24], texts[25], texts[26] = None, "", " \n\t "
    texts[27] = prose(27, 20_000)
    texts[28] = "x" * 3000
    texts[29] = "one"
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None, 7, "clash", 1, "clash", 2) for i, t in odd_texts.items()]
    rows += [rows[0], (None, "a row without a number", "en", 1, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
