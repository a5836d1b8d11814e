"""Requests followed across services by their correlation id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions.levels import ERROR_LEVELS


def request_timelines(logs: DataFrame) -> DataFrame:
    """One row per request id: when it ran, the services it reached in order,
    and the service that failed first (NULL when none did).

    Rows are summed up per request and service first, so no request's rows are
    gathered; a request's list grows only with its services. Equal times are
    ordered by service name."""
    rows = logs.filter(F.col("request_id") != "")
    is_error, at = F.col("log_level").isin(ERROR_LEVELS), F.unix_micros("timestamp")
    visits = rows.groupBy("request_id", "service").agg(
        F.count("*").alias("rows"), F.count_if(is_error).alias("errors"), F.min(at).alias("first"), F.max(at).alias("last"),
        F.min(F.when(is_error, at)).alias("failed"))
    requests = visits.groupBy("request_id").agg(
        F.sum("rows").alias("rows"), F.sum("errors").alias("errors"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sort_array(F.collect_list(F.struct("first", "service"))).alias("reached"),
        F.sort_array(F.collect_list(F.when(F.col("failed").isNotNull(), F.struct("failed", "service")))).alias("failures"))
    return requests.select(
        "request_id", "rows", "errors", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
        F.expr("(last - first) div 1000").alias("elapsed_ms"), F.transform("reached", lambda v: v["service"]).alias("services"),
        F.get("failures", F.lit(0))["service"].alias("failed_service"))
