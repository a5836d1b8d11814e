"""Reports that size and check upkeep of the log table: retention preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions.times import expires, utc_day


def retention_preview(logs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per UTC event day: rows, and how many the expiry as of ``as_of``
    would remove. Nothing is changed."""
    return logs.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(expires(F.col("timestamp"), as_of, days)).alias("expired"))


def late_arrivals(logs: DataFrame) -> DataFrame:
    """Per UTC event day: rows, and how many were written late by more than
    a minute, an hour and a day, or before their own event time (future
    event times). Lateness is ``ingested_at - timestamp``; late rows are
    what make already-published trends change and boundary days stay open."""
    late = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("timestamp"))
    minute = 60 * 1_000_000
    return logs.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late > minute).alias("late_minute"),
        F.count_if(late > 60 * minute).alias("late_hour"),
        F.count_if(late > 24 * 60 * minute).alias("late_day"),
        F.count_if(late < 0).alias("written_early"))
