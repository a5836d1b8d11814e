"""Exact percentiles agree with Spark's percentile aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logframe import jobs
from logframe.functions.times import bucket_start
from logframe.plans.quantiles import percentiles
from tests.compare import rows_of_spark, same_rows

Q = [0.0, 0.5, 0.95, 0.99, 1.0]
NAMES = ["p0", "p50", "p95", "p99", "p100"]


def spark_reference(df, keys):
    q = F.percentile("response_duration_ms", F.array(*[F.lit(p) for p in Q]))
    agg = df.filter(F.col("response_duration_ms") > 0).groupBy(*keys).agg(q.alias("q"))
    return agg.select(*keys, *[F.col("q")[i].alias(n) for i, n in enumerate(NAMES)])


@pytest.mark.parametrize("keys", [[], ["service"], ["bucket"], ["request_path"]])
def test_percentiles_match_percentile(spark, sf001, keys):
    logs = jobs.table(spark, sf001, "logs").withColumn("bucket", bucket_start(F.col("timestamp")))
    got = rows_of_spark(percentiles(logs, keys, "response_duration_ms", Q, NAMES))
    ok, why = same_rows(got, rows_of_spark(spark_reference(logs, keys)))
    assert ok, why


def test_repeated_values_and_single_rows(spark):
    rows = [("a", 5.0)] * 7 + [("a", 1.0), ("b", 3.0), ("c", -1.0), ("c", 0.0)]
    df = spark.createDataFrame(rows, "k string, response_duration_ms double")
    got = {r["k"]: (r["p50"], r["p95"]) for r in percentiles(df, ["k"], "response_duration_ms", Q, NAMES).collect()}
    assert got == {"a": (5.0, 5.0), "b": (3.0, 3.0)}


def test_infinite_and_missing_durations(spark):
    inf, nan = float("inf"), float("nan")
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", inf), ("b", inf), ("b", inf), ("c", 4.0), ("c", nan), ("d", None)],
                               "k string, v double")
    got = {r["k"]: (r["low"], r["mid"]) for r in percentiles(df, ["k"], "v", [0.0, 0.5], ["low", "mid"]).collect()}
    assert got["a"] == (1.0, 2.0) and got["b"] == (inf, inf) and got["c"][0] == 4.0 and set(got) == {"a", "b", "c"}
    assert percentiles(df.limit(0), [], "v", [0.5], ["mid"]).first()["mid"] is None
