"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logframe.llm import texts


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the
    links ``a``, ``b``. Direction, repeats and loops don't matter.

    Each turn hangs every node's larger neighbours, then its smaller ones, under
    the smallest node it knows, and writes the result to shared storage. Depth
    falls at least by half, so long chains take few turns. Only minima are
    gathered, never a node's whole neighbourhood."""
    edges = texts.save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", "m")).where("u != v").distinct())
        edges = texts.save(small, "links")
        new = _state(edges)
        if new == state:
            break
        state = new
    stars = edges.groupBy("u").agg(F.min("v").alias("root")).select(F.col("u").alias("node"), "root")
    return stars.union(edges.select("v", "v").distinct().toDF("node", "root"))


def _state(edges: DataFrame) -> tuple:
    """Tells two edge tables apart without comparing them row by row."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
