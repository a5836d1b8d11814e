"""Incidents: runs of a service's errors with no long quiet time between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.functions.levels import ERROR_LEVELS


def error_incidents(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """One row per incident of each service: its first and last error, how many
    there were, how many of them fatal, and on how many named hosts.

    An error ``gap`` or more after the service's last one opens a new incident.
    Errors in the same slice of time, as long as the gap, are always one
    incident, so slices are summed up before anything is ordered: however many
    errors a service logs, only one row for each of its slices is sorted."""
    width = gap // dt.timedelta(microseconds=1)
    if width < 1:
        raise ValueError("gap must be positive")
    at = F.unix_micros("timestamp")
    errors = (logs.filter(F.col("log_level").isin(ERROR_LEVELS))
              .withColumn("slice", F.expr(f"(unix_micros(timestamp) - pmod(unix_micros(timestamp), {width}L)) div {width}L")))
    by_host = errors.groupBy("service", "slice", "host").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("errors"),
        F.count_if(F.col("log_level") == "FATAL").alias("fatals"))
    slices = by_host.groupBy("service", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("service").orderBy("slice")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) >= width, F.lit(True))
    incidents = (slices.withColumn("opens", opens)
                 .select("service", "slice", F.sum(F.col("opens").cast("long")).over(order).alias("incident")))
    return (by_host.join(incidents, ["service", "slice"])
            .groupBy("service", "incident", "host").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                        F.sum("errors").alias("errors"), F.sum("fatals").alias("fatals"))
            .groupBy("service", "incident").agg(
                F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
                F.sum("errors").alias("errors"), F.sum("fatals").alias("fatals"), F.count_if(F.col("host") != "").alias("hosts"))
            .drop("incident"))
