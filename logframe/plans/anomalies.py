"""Hours in which a service logs far more or far less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions.times import as_utc

_HOUR = 3_600_000_000
_WEEK = range(1, 8)


def volume_anomalies(logs: DataFrame, as_of=None) -> DataFrame:
    """One row per service and UTC hour whose number of rows lies more than three
    standard deviations from the expected one, the median of the same hour on the
    seven days before. Deviations are those of a Poisson count one above it.

    Hours without rows count as 0 and can be unusual too. The first week of a
    service and hours that end after ``as_of`` (by default the latest
    ``ingested_at``) are left out.

    Each hour's count is handed to the same hour of the next seven days, so hours
    without rows appear by themselves and no service's hours are gathered."""
    end = F.lit(as_utc(as_of)) if as_of is not None else F.timestamp_micros(
        F.lit(logs.agg(F.max(F.unix_micros("ingested_at"))).first()[0]).cast("bigint"))
    at = F.unix_micros("timestamp")
    hours = logs.groupBy("service", (at - F.pmod(at, F.lit(_HOUR))).alias("hour")).agg(
        F.count("*").alias("n"), F.min(at).alias("first"))
    since = hours.groupBy("service").agg(F.min("first").alias("since"))
    handed = hours.select("service", "n", F.posexplode(F.array(*[F.col("hour") + day * 24 * _HOUR for day in (0, *_WEEK)])).alias("day", "hour"))
    counts = handed.groupBy("service", "hour").agg(
        *[F.coalesce(F.max(F.when(F.col("day") == day, F.col("n"))), F.lit(0)).alias(f"n{day}") for day in (0, *_WEEK)])
    judged = counts.select("service", "hour", F.col("n0").alias("rows"),
                           F.sort_array(F.array(*[f"n{day}" for day in _WEEK]))[3].alias("expected"))
    off = F.col("rows") - F.col("expected")
    return (judged.filter((off * off > 9 * (F.col("expected") + 1)) & (F.col("hour") + _HOUR <= F.unix_micros(end)))
            .join(since, "service").filter(F.col("hour") >= F.col("since") + 7 * 24 * _HOUR)
            .select("service", F.timestamp_micros("hour").alias("hour_start"), "rows", "expected",
                    F.when(off > 0, "surge").otherwise("drop").alias("kind")))
