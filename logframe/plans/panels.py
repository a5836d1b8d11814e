"""Dashboard panels over a log DataFrame.

Every panel is a hash aggregate with partial (map-side) and final phases,
so only one row per group and partition crosses the shuffle. Rankings use
``orderBy(...).limit(k)``, which plans as a top-k per partition followed by
a merge of k rows each (TakeOrderedAndProject); ranks are numbered after
the limit over at most k rows. Exact percentiles (linear interpolation at
p*(n-1)) come from :mod:`logframe.plans.quantiles`, which keeps even a
group holding most of the table out of any single task; for large ranges
the ``*_approx`` variants use ``percentile_approx`` with a bounded sketch
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.functions.levels import is_error_level
from logframe.functions.times import bucket_start, utc_day, viewer_time_text
from logframe.plans.quantiles import percentiles

QUANTILES = [0.5, 0.95, 0.99]
PERCENTILE_NAMES = ["p50_ms", "p95_ms", "p99_ms"]
# percentile_approx accuracy: rank error at most 1/accuracy of n.
APPROX_ACCURACY = 10000


def _with_duration(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("response_duration_ms") > 0)


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows in ``order`` with rank 1..k; the window runs over the
    k rows left after the top-k limit, never over the input."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def total_logs(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count(F.lit(1)).alias("total"))


def error_count(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_if(is_error_level(F.col("log_level"))).alias("errors"))


def _error_rate(errors, total):
    return F.coalesce(F.try_divide(errors * F.lit(100.0), total), F.lit(0.0))


def error_rate(logs: DataFrame) -> DataFrame:
    agg = logs.agg(F.count(F.lit(1)).alias("t"),
                   F.count_if(is_error_level(F.col("log_level"))).alias("e"))
    return agg.select(_error_rate(F.col("e"), F.col("t")).alias("error_rate_pct"))


def p95_latency(logs: DataFrame) -> DataFrame:
    """The exact 95th percentile of durations > 0; NULL when there are none."""
    return percentiles(logs, [], "response_duration_ms", [0.95], ["p95_ms"])


def active_services(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct("service").alias("services"))


def overview_columns() -> list:
    """The stat row's columns from aggregated total, errors, p95_ms, services."""
    return ["total", "errors", _error_rate(F.col("errors"), F.col("total")).alias("error_rate_pct"),
            F.col("p95_ms").cast("double").alias("p95_ms"), "services"]


def dashboard_overview(logs: DataFrame) -> DataFrame:
    """Total, errors, error rate, p95 latency and services in one aggregate."""
    agg = logs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_error_level(F.col("log_level"))).alias("errors"),
        F.count_distinct("service").alias("services"),
    )
    return agg.crossJoin(p95_latency(logs)).select(*overview_columns())


def volume_by_level(logs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    return (logs.groupBy(bucket_start(F.col("timestamp"), bucket_seconds).alias("bucket_start"), "log_level")
            .agg(F.count(F.lit(1)).alias("rows")))


def errors_over_time(logs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    return (logs.filter(is_error_level(F.col("log_level")))
            .groupBy(bucket_start(F.col("timestamp"), bucket_seconds).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("errors")))


def http_status_counts(logs: DataFrame) -> DataFrame:
    return (logs.filter(F.col("response_status") > 0)
            .groupBy("response_status").agg(F.count(F.lit(1)).alias("rows")))


def status_by_service(logs: DataFrame) -> DataFrame:
    return (logs.filter(F.col("response_status") > 0)
            .groupBy("service", "response_status").agg(F.count(F.lit(1)).alias("rows")))


def _approx_quantiles(values):
    """p50, p95 and p99 from a bounded sketch per group."""
    return F.percentile_approx(values, F.array(*[F.lit(p) for p in QUANTILES]), APPROX_ACCURACY)


def latency_percentiles(logs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Exact p50, p95 and p99 of durations > 0 per time bucket."""
    return _latency(logs, bucket_seconds, exact=True)


def latency_percentiles_approx(logs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """p50, p95 and p99 per bucket within 1/APPROX_ACCURACY rank error."""
    return _latency(logs, bucket_seconds, exact=False)


def _latency(logs: DataFrame, bucket_seconds: int, exact: bool) -> DataFrame:
    if exact:
        keyed = logs.select(bucket_start(F.col("timestamp"), bucket_seconds).alias("bucket_start"),
                            "response_duration_ms")
        return percentiles(keyed, ["bucket_start"], "response_duration_ms", QUANTILES, PERCENTILE_NAMES)
    q = _approx_quantiles(F.col("response_duration_ms"))
    agg = (_with_duration(logs)
           .groupBy(bucket_start(F.col("timestamp"), bucket_seconds).alias("bucket_start"))
           .agg(q.alias("q")))
    return agg.select("bucket_start", *[F.col("q")[i].cast("double").alias(n)
                                        for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def level_counts(logs: DataFrame) -> DataFrame:
    return (logs.groupBy("log_level").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("log_level")))


def distinct_statuses(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct(F.when(F.col("response_status") > 0, F.col("response_status")))
                    .alias("statuses"))


def top_services(logs: DataFrame, k: int = 10) -> DataFrame:
    counts = logs.groupBy("service").agg(F.count(F.lit(1)).alias("rows"))
    return _rank_top(counts, [F.desc("rows"), F.asc("service")], k).select("rank", "service", "rows")


def _path_rows(logs: DataFrame) -> DataFrame:
    return logs.filter((F.col("request_path") != "") & (F.col("response_duration_ms") > 0))


def slowest_paths(logs: DataFrame, k: int = 10) -> DataFrame:
    d = F.col("response_duration_ms")
    rows = _path_rows(logs)
    stats = rows.groupBy("request_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(d).alias("avg_ms"),
        F.max(d).alias("max_ms"))
    p95 = percentiles(rows, ["request_path"], "response_duration_ms", [0.95], ["p95_ms"])
    per_path = stats.join(p95, "request_path")
    return _rank_top(per_path, [F.desc("p95_ms"), F.asc("request_path")], k).select(
        "rank", "request_path", "requests", "p95_ms", "avg_ms", "max_ms")


def path_latency_approx(logs: DataFrame) -> DataFrame:
    """Every path: exact count and maximum, approximate p95."""
    d = F.col("response_duration_ms")
    return _path_rows(logs).groupBy("request_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx(d, 0.95, APPROX_ACCURACY).cast("double").alias("p95_ms"),
        F.max(d).alias("max_ms"))


def _newest() -> list:
    """Newest first: timestamp, then id, both descending."""
    return [F.desc("timestamp"), F.desc("id")]


def recent_errors(logs: DataFrame, k: int = 100) -> DataFrame:
    order = _newest() + [F.asc(c) for c in ("service", "message", "host", "request_path", "response_status")]
    errors = logs.filter(is_error_level(F.col("log_level")))
    return _rank_top(errors, order, k).select(
        "rank", "timestamp", "id", "log_level", "service", "host", "message", "request_path", "response_status")


def viewer_order() -> list:
    """The log viewer's order: newest first, then text columns ascending."""
    return _newest() + [F.asc(c) for c in ("service", "message", "host", "request_path")]


def log_viewer(logs: DataFrame, k: int = 500) -> DataFrame:
    """Newest k rows of an already scanned, filtered and searched frame."""
    return _rank_top(logs, viewer_order(), k).select(
        "rank", viewer_time_text(F.col("timestamp")).alias("time"), "service", "log_level", "host",
        "message", "request_method", "request_path", "response_status", "response_duration_ms")


def tail_logs(logs: DataFrame, k: int = 10) -> DataFrame:
    order = _newest() + [F.asc("service"), F.asc("message")]
    return _rank_top(logs, order, k).select("rank", "timestamp", "service", "log_level", "message")


def service_health(logs: DataFrame) -> DataFrame:
    agg = logs.groupBy("service").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_error_level(F.col("log_level"))).alias("errors"))
    pct = percentiles(logs, ["service"], "response_duration_ms", QUANTILES, PERCENTILE_NAMES)
    return agg.join(pct, "service", "left").select(
        "service", "rows", "errors", _error_rate(F.col("errors"), F.col("rows")).alias("error_rate_pct"),
        *PERCENTILE_NAMES)


def daily_volume(logs: DataFrame) -> DataFrame:
    """Rows, errors and distinct services per UTC event day."""
    return logs.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_error_level(F.col("log_level"))).alias("errors"),
        F.count_distinct("service").alias("services"))
