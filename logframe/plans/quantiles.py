"""Exact continuous percentiles of positive values per group, computed so
that no task ever holds a whole group.

With a group's n values sorted as x0..x(n-1), the p-th percentile is at
position p*(n-1), interpolated linearly between its neighbours (the
definition of SQL ``percentile_cont``). Spark's ``percentile`` aggregate
computes this by merging all distinct values of a group into one task; a
group holding a large share of the table (a busy service, a view over
everything) would not fit. Here instead:

1. Each value gets a value bucket, floor(log2(x) * 256), which preserves
   order and is about 0.3% wide. Rows are counted per (group, bucket,
   value) with map-side combining, so a hot group spreads over many
   shuffle partitions by bucket and value.
2. Per (group, bucket) totals (a few thousand rows per group at most) give
   every bucket its offset in the group's sorted order.
3. Only the buckets that contain a wanted rank (at most two per
   percentile and group) are expanded into a running count over their
   values, which locates the exact values at the wanted ranks.

Every shuffle is keyed by (group, bucket) or finer, and the only per-group
windows run over bucket totals, so work per task is bounded by a bucket's
distinct values rather than by a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Value buckets per doubling: a bucket spans a factor of 2**(1/256).
BUCKETS_PER_DOUBLING = 256
# Above every finite double's bucket: infinity and NaN.
LAST_BUCKET = 1025 * BUCKETS_PER_DOUBLING


def percentiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float],
                names: list[str], weight: str | None = None) -> DataFrame:
    """One row per group of ``keys`` holding at least one value > 0, with a
    column per quantile. A row counts ``weight`` times, or once. Values that are NULL or not > 0 are ignored; infinity
    sorts after all numbers and NaN after infinity."""
    group = list(keys) or ["_g"]
    data = df.select(*[F.col(k) for k in keys], F.col(value).alias("_v"),
                     (F.col(weight) if weight else F.lit(1)).alias("_times")).filter(F.col("_v") > 0)
    if not keys:
        data = data.withColumn("_g", F.lit(0))
    data = data.withColumn("_b", F.when(F.isnan("_v") | (F.col("_v") == float("inf")), LAST_BUCKET)
                           .otherwise(F.floor(F.log2("_v") * BUCKETS_PER_DOUBLING)).cast("int"))
    counts = data.groupBy(*group, "_b", "_v").agg(F.sum("_times").alias("_n"))

    totals = counts.groupBy(*group, "_b").agg(F.sum("_n").alias("_bn"))
    in_group = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (totals.withColumn("_end", F.sum("_bn").over(in_group))
              .withColumn("_off", F.col("_end") - F.col("_bn"))
              .withColumn("_tot", F.max("_end").over(Window.partitionBy(*group))))

    # The ranks each quantile needs: floor and ceil of p*(n-1).
    wanted = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(p).alias("p")) for i, p in enumerate(quantiles)])
    per_group = totals.select(*group, "_tot").dropDuplicates(group)
    ranks = (per_group.select(*group, "_tot", F.explode(wanted).alias("_w"))
             .withColumn("_pos", F.col("_w.p") * (F.col("_tot") - 1))
             .withColumn("_r", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos"))).cast("array<bigint>"))))
    located = ranks.join(totals.select(*group, "_b", "_off", "_end"), group).filter(
        (F.col("_off") <= F.col("_r")) & (F.col("_r") < F.col("_end")))

    needed = located.select(*group, "_b").distinct()
    inside = counts.join(needed, group + ["_b"])
    in_bucket = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    inside = inside.withColumn("_upto", F.sum("_n").over(in_bucket)).withColumn("_from", F.col("_upto") - F.col("_n"))

    at_rank = located.join(inside, group + ["_b"]).filter(
        (F.col("_off") + F.col("_from") <= F.col("_r")) & (F.col("_r") < F.col("_off") + F.col("_upto")))
    picked = at_rank.groupBy(*group, F.col("_w.q").alias("_q")).agg(
        F.min_by("_v", "_r").alias("_lo"), F.max_by("_v", "_r").alias("_hi"),
        F.first(F.col("_pos") - F.floor("_pos")).alias("_f"))
    result = picked.groupBy(*group).agg(*[
        F.max(F.when(F.col("_q") == i, F.when((F.col("_f") == 0) | (F.col("_lo") == F.col("_hi")), F.col("_lo"))
                     .otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f")))).alias(n)
        for i, n in enumerate(names)])
    # without keys there is always one row, of NULLs when no value counts
    return result if keys else result.agg(*[F.max(n).alias(n) for n in names])
