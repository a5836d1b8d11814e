"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F

from logframe.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it at every level."""
    paths, level, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, joined = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for i in range(len(run)):
                for leaf in members[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(sha(*run))
            joined.append([x for m in members[at:at + 16] for x in m])
        level, members = above, joined
    return level[0], paths


def check(spark, rows: list[tuple]) -> None:
    """rows: doc_id, source, text."""
    leaves = (spark.createDataFrame([(*r, "clash", 3) for r in rows], "doc_id long, source string, text string, path string, rank int")
              .repartition(5).withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))))
    got = manifest.prove(leaves).select("doc_id", "source", "text", "rank", "leaf", "roots", "path",
                                        manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digests = [(r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, sha(*map(frame, r))) for r in rows]
    want, sources = [], []
    for source, group in itertools.groupby(sorted(digests), key=lambda d: d[:2]):
        group = [d[-1] for d in group]
        root, paths = brute_tree(group)
        sources.append((root, group, paths))
    top, above = brute_tree([s[0] for s in sources])
    for (root, group, paths), upper in zip(sources, above):
        want += [(leaf, [root, top], path + upper) for leaf, path in zip(group, paths)]
    assert sorted((r.leaf, r.roots, [tuple(p) for p in r.path]) for r in got) == sorted(want)
    assert all(r.folded == r.roots[1] and r["rank"] == 3 for r in got)


def test_trees_of_all_sizes(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "É": 257, "z": 700, "zz": 2}
    rows = [(i, source, f"text {i}") for source, n in sizes.items() for i in range(n)]
    check(spark, rows + [(None, "a", None), (None, None, ""), (5, "b", "text 5"), (5, "b", "text 5")])


def test_three_tiers_of_blocks(spark):
    check(spark, [(i * 7 % 70_001, "only", None) for i in range(70_001)])


def test_one_row_and_none(spark):
    check(spark, [(1, "s", "alone")])
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.prove(empty).count() == 0
