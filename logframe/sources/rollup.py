"""Hourly trends of log rows that retention removes.

Each run writes the sums of the rows about to expire to a folder of its own, then
removes the rows. The log table's version that lacks them names the run, which is
what makes its sums count: a run that stopped before that has lost no row and its
sums are never read. Sums of one hour from several runs are added up on reading,
so late rows and hours that expired in part simply add to what is there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.times import bucket_start
from logframe.session import prepare
from logframe.sources import logtable
from logframe.sources.fs import Files

KEYS = ["hour_start", "service", "environment", "log_level"]
SUMS = ("hour_start timestamp, service string, environment string, log_level string, doubling int, rows bigint, "
        "total_ms double, max_ms double")
COUNTED = "_counted"


def _doubling(duration: Column) -> Column:
    """The smallest b from 0 on with duration <= 2^b; NULL without a duration. The logarithm may be off by
    one next to a power of two; comparing with the powers themselves settles it."""
    near = F.greatest(F.ceil(F.log2(duration)).cast("int"), F.lit(0))
    return (F.when(duration.isNull(), None).when((near > 0) & (duration <= F.pow(F.lit(2.0), near - 1)), near - 1)
            .when(duration > F.pow(F.lit(2.0), near), near + 1).otherwise(near))


def hourly_sums(logs: DataFrame) -> DataFrame:
    """Rows per hour, service, environment, level and doubling of the duration
    (NULL for rows without a finite duration above 0), with their durations."""
    d = F.col("response_duration_ms")
    timed = F.when((d > 0) & (d < float("inf")), d)
    return (logs.select(bucket_start(F.col("timestamp"), 3600).alias("hour_start"), *KEYS[1:], timed.alias("d"))
            .groupBy(*KEYS, _doubling(F.col("d")).alias("doubling"))
            .agg(F.count("*").alias("rows"), F.sum("d").alias("total_ms"), F.max("d").alias("max_ms")))


def trends_of(sums: DataFrame) -> DataFrame:
    """One row per hour, service, environment and level from any number of sums."""
    timed = F.col("doubling").isNotNull()
    merged = sums.groupBy(*KEYS, "doubling").agg(F.sum("rows").alias("rows"), F.sum("total_ms").alias("total_ms"), F.max("max_ms").alias("max_ms"))
    return merged.groupBy(*KEYS).agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(timed, F.col("rows"))), F.lit(0)).alias("timed"),
        F.sum("total_ms").alias("total_ms"), F.max("max_ms").alias("max_ms"),
        F.map_from_entries(F.collect_list(F.when(timed, F.struct("doubling", "rows")))).alias("latency_counts"))


def _count_finished(spark: SparkSession, logs: str, out: str) -> None:
    """Let the sums of every run count whose rows have left the log table."""
    files = Files(spark)
    finished = logtable.absorbed_batches(spark, logs) & {f.removeprefix("run=") for f in files.list_dirs(out)}
    for run in sorted(finished - set(files.list_files(f"{out}/{COUNTED}"))):
        files.publish(f"{out}/{COUNTED}/{run}", "")


def roll_up_expired(spark: SparkSession, logs: str, out: str, as_of=None, days: int = 30) -> dict:
    """Remove the rows of the stored table ``logs`` that are past retention at
    ``as_of`` (by default its latest ``ingested_at``) and keep their hourly trends
    in ``out``. Run it again after a failure: no row is lost or counted twice."""
    prepare(spark)
    out = out.rstrip("/")
    _count_finished(spark, logs, out)
    if as_of is None:
        latest = logtable.read_stored(spark, logs).agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        if latest is None:
            return {"dropped_days": [], "rewritten_days": []}
        as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)

    def archive(rows: DataFrame) -> str:
        run = f"rollup-{uuid.uuid4().hex}"
        hourly_sums(rows).write.parquet(f"{out}/run={run}")
        return run

    done = logtable.expire_logs(spark, logs, as_of, days, archive)
    _count_finished(spark, logs, out)
    return done


def read_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The hourly trends kept in ``out``; ``latency_counts`` maps b to the rows
    whose duration is at most 2^b ms and above the next smaller power."""
    out = out.rstrip("/")
    runs = [f for f in Files(spark).list_files(f"{out}/{COUNTED}") if f.startswith("rollup-") and not f.endswith(".draft")]
    sums = spark.read.schema(SUMS).parquet(*[f"{out}/run={r}" for r in runs]) if runs else spark.createDataFrame([], SUMS)
    return trends_of(sums)
