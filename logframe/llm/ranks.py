"""Positions of rows in an order, counted by all tasks together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from logframe.llm import texts


def numbered(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` (from 0) in ``order`` among the rows equal in all
    columns ``within``, and ``members``, the number of those rows.

    Nulls are equal and come first. The rows are dealt out by range, so a group
    of any size is spread over many tasks; only one count for each group and
    task meets the others. Both new columns replace columns of their name."""
    # written first: dealing out by range reads its input twice
    rows = texts.save(rows.drop("rank", "members"), "rows-to-order")
    keys = [*within, *order]
    stored = texts.save(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("rank", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftrightunsigned("rank", 33)
    groups = [F.col(c).alias(f"in_{i}") for i, c in enumerate(within)]
    same = [f"in_{i}" for i in range(len(within))]
    runs = stored.groupBy(task.alias("task"), *groups).agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*same).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("task", *same, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy(*same)).alias("total"))
    meets = runs["task"] == F.shiftrightunsigned(stored["rank"], 33)
    for c, key in zip(within, same):
        meets &= stored[c].eqNullSafe(runs[key])
    return stored.join(runs, meets).select(*(stored[c] for c in rows.columns),
                                           (stored["rank"] + F.col("shift")).alias("rank"), F.col("total").alias("members"))
