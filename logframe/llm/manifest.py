"""A Merkle manifest: one digest that commits to every row of a dataset, and a
proof for each row that it belongs to it.

The leaves of a tree are numbered in their order, and a leaf's place at every
level is a digit of its number. Blocks of a few digits are rolled up: grouping
by all digits but the last nests the leaves in their parent, grouping by one
digit less nests the parents in theirs. A block's digest is a leaf of the next
tier of blocks, until each tree has one left. On the way back every block hands
its path to its members, and a transform over the nested nodes writes out all
proofs of a block at once. No step holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logframe.llm import ranks, texts

#: Children of a node, as a power of two, and levels of one block.
_BITS, _LEVELS = 4, 2


def digest(*values: Column) -> Column:
    """SHA-256 of the values as they follow each other, in lower-case hex."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row in which no two different rows read alike: every field
    with its number of bytes, a null one as ``-``."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def _of_children(children: Column, single: Column) -> Column:
    """A node's digest; a tree that has ended below hands its only node on."""
    return F.when(single, children[0]["digest"]).otherwise(
        digest(F.array_join(F.transform(children, lambda c: c["digest"]), "")))


def _blocks(nodes: DataFrame, tree: list[str]) -> DataFrame:
    """Nodes (``rank``, ``depth``, ``digest``, ``item``) as one row for each
    block, with its nested ``children``."""
    digit = lambda level: F.shiftright("rank", _BITS * level).bitwiseAND((1 << _BITS) - 1).cast("int")
    block = F.shiftright("rank", _BITS * _LEVELS)
    rows = nodes.select(*tree, "depth", block.alias("block"), digit(1).alias("outer"),
                        F.struct(digit(0).alias("digit"), "digest", "item").alias("child"))
    for level, key in enumerate([["outer"], []]):
        own = [*tree, "depth", "block"]
        rows = rows.groupBy(*own, *key).agg(F.sort_array(F.collect_list("child")).alias("children"))
        found = _of_children(F.col("children"), F.col("depth") <= level)
        if key:
            rows = rows.select(*own, F.struct(F.col("outer").alias("digit"), found.alias("digest"), "children").alias("child"))
        else:
            rows = rows.select(*own, found.alias("digest"), "children")
    return texts.save(rows, "manifest-blocks")


def _beside(nodes: Column, at: Column) -> Column:
    """Digests of a node's siblings, those before and those after it."""
    digests = F.transform(nodes, lambda n: n["digest"])
    join = lambda start, count: F.array_join(F.slice(digests, start, count), "")
    return F.struct(join(F.lit(1), at).alias("left"), join(at + 2, F.lit(1 << _BITS)).alias("right"))


def _members(blocks: DataFrame, paths: DataFrame, tree: list[str]) -> DataFrame:
    """Every member of every block: ``item``, the ``path`` to the root and the
    ``roots`` above it. A block and its path meet by grouping."""
    both = blocks.select(*tree, "block", "depth", "children").unionByName(paths, allowMissingColumns=True)
    one = lambda c: F.flatten(F.collect_list(c)).alias(c)
    rows = both.groupBy(*tree, "block").agg(F.max("depth").alias("depth"), one("children"), one("path"), one("roots"))
    none = F.slice(F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))), 1, 0)
    step = lambda level, nodes, at: F.when(F.col("depth") > level, F.array(_beside(nodes, at))).otherwise(none)
    proofs = F.flatten(F.transform("children", lambda outer, i: F.transform(outer["children"], lambda leaf, j: F.struct(
        leaf["item"].alias("item"), F.concat(step(0, outer["children"], j), step(1, F.col("children"), i)).alias("path")))))
    return (rows.select(F.explode(proofs).alias("member"), F.col("path").alias("above"), "roots")
            .select("member.item", F.concat("member.path", "above").alias("path"), "roots"))


def _prove(nodes: DataFrame, trees: list[str], levels: int) -> DataFrame:
    blocks = _blocks(nodes, trees)
    if levels > _LEVELS:
        item = F.struct(*trees, "block").alias("item")
        upper = blocks.select(*trees, F.col("block").alias("rank"), F.greatest(F.col("depth") - _LEVELS, F.lit(0)).alias("depth"),
                              "digest", item)
        above = _prove(upper, trees, levels - _LEVELS).select("item.*", "path", "roots")
    elif trees:
        above = _tree(blocks, trees[:-1], trees[-1:], "digest").select(
            *(F.col("item")[c].alias(c) for c in [*trees, "block"]), "path",
            F.concat(F.array(F.col("item")["digest"]), "roots").alias("roots"))
    else:
        path = F.array().cast("array<struct<left:string,right:string>>")
        above = blocks.select("block", path.alias("path"), F.array("digest").alias("roots"))
    return _members(blocks, above, trees)


def _tree(rows: DataFrame, trees: list[str], order: list[str], leaf: str) -> DataFrame:
    """Proofs of rows that are the leaves of one tree for each value of ``trees``."""
    rows = rows.drop("children", "depth")
    item = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    nodes = ranks.numbered(rows.select(*trees, *(F.col(c).alias(f"by_{i}") for i, c in enumerate(order)),
                                       F.col(leaf).alias("digest"), item.alias("item")),
                           trees, [*(f"by_{i}" for i in range(len(order))), "digest"])
    # the number of hexadecimal digits that the last leaf's number has
    depth = F.when(F.col("members") > 1, F.length(F.hex(F.col("members") - 1))).otherwise(0)
    nodes = nodes.select(*trees, "rank", depth.alias("depth"), "digest", "item")
    return _prove(nodes, trees, nodes.agg(F.max("depth")).first()[0] or 0)


def prove(leaves: DataFrame, trees: tuple[str, ...] = ("source",), order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row of ``leaves`` with ``path`` and ``roots``, in place of columns of
    those names.

    ``leaf`` is the row's digest (:func:`row_digest`). Leaves with equal values
    of ``trees`` form a tree in ``order``; runs of 16 nodes become one until one
    is left. The trees' roots form a tree in turn, once for each column of
    ``trees``. ``roots`` lists the row's roots, the innermost first; ``path``
    holds for every level the siblings' digests, joined, ``left`` and ``right``
    of the row's own.

    Nulls are values like any other and come first. Equal rows are leaves of
    their own. An empty table has no rows to prove. Other columns are carried
    along and may have any type that can be sorted."""
    kept = leaves.drop("path", "roots")
    return _tree(kept, list(trees), list(order), "leaf").select("item.*", "path", "roots")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))
