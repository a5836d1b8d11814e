"""Per-minute trends of the log table, kept current as rows arrive.

Each micro-batch is reduced on the executors to two small sums inside each UTC
event day: rows per (minute, level), and rows per (minute, duration) for
durations > 0. They are added to what the day had before, so no row is held in
state, late rows simply add to their own day, and a batch reads one merged set
of sums however many came before it. The day's trends follow from them; exact
percentiles come from the duration counts (:mod:`logframe.plans.quantiles`).

Sums and trends of a day are written beside the earlier ones and appear in one
step, as ``day=<day>/version=<batch>-<id>``; readers take the newest. A replayed
batch starts from the versions before it, so it is idempotent. No watermark is
used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logframe.functions.levels import is_error_level
from logframe.functions.times import bucket_start, utc_day
from logframe.plans.panels import PERCENTILE_NAMES, QUANTILES
from logframe.plans.quantiles import percentiles
from logframe.schema import LOG_SCHEMA
from logframe.sources.fs import Files, written_once
from logframe.streaming import daily, open_stream, run

FILES_PER_TRIGGER = 64


def minute_contributions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(level counts, duration counts) per minute of a set of log rows."""
    minute = bucket_start(F.col("timestamp"), 60)
    keyed = rows.select(utc_day(F.col("timestamp")).alias("day"), minute.alias("bucket_start"),
                        "log_level", "response_duration_ms")
    levels = keyed.groupBy("day", "bucket_start", "log_level").agg(F.count(F.lit(1)).alias("rows"))
    durations = (keyed.filter(F.col("response_duration_ms") > 0)
                 .groupBy("day", "bucket_start", F.col("response_duration_ms").alias("duration"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return levels, durations


LEVELS = "bucket_start timestamp, log_level string, rows bigint, day date, version string"
DURATIONS = "bucket_start timestamp, duration double, n bigint, day date, version string"
TRENDS = ("bucket_start timestamp, rows bigint, errors bigint, p50_ms double, p95_ms double, p99_ms double, "
          "day date, version string")


def trends_of(levels: DataFrame, durations: DataFrame) -> DataFrame:
    """Minute trends (rows, errors, p50, p95, p99) from contributions."""
    counts = levels.groupBy("day", "bucket_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(is_error_level(F.col("log_level")), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("errors"))
    pct = percentiles(durations, ["day", "bucket_start"], "duration", QUANTILES, PERCENTILE_NAMES, weight="n")
    return counts.join(pct, ["day", "bucket_start"], "left")


def update_batch(batch: DataFrame, batch_id: int, out: str, written: dict[str, list[str]] | None = None) -> None:
    """Add one micro-batch of log rows and refresh the days it touched.

    ``written`` remembers the folders of earlier calls by day; all but each
    day's last two versions are then removed."""
    spark, base, files = batch.sparkSession, out.rstrip("/"), Files(batch.sparkSession)
    new, totals = minute_contributions(batch), []
    for name, part, schema, n in (("level_counts", new[0], LEVELS, "rows"), ("durations", new[1], DURATIONS, "n")):
        path = f"{base}/{name}"
        with written_once(part, name) as part:
            days, folders = daily.add(part, path, schema, [n], batch_id)
        if name == "level_counts":
            touched = days
        totals.append(daily.read(spark, path, schema, daily.newest(files, path, touched, batch_id + 1)))
        daily.forget(files, written, folders)
    if touched:
        daily.forget(files, written, daily.publish(trends_of(*totals), f"{base}/trends", batch_id))


def run_trends_stream(spark: SparkSession, source: str | DataFrame, out: str,
                      files_per_trigger: int = FILES_PER_TRIGGER, every: str | None = None) -> StreamingQuery:
    """Follow the log rows of ``source`` (in arrival order) and keep
    ``<out>/trends`` current; see :func:`logframe.streaming.run` for ``every``."""
    stream = open_stream(spark, LOG_SCHEMA, source, files_per_trigger)
    written: dict[str, list[str]] = {}
    writer = stream.writeStream.foreachBatch(lambda df, epoch: update_batch(df, epoch, out, written))
    return run(writer, f"{out}/_checkpoint", every)


def read_trends(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out.rstrip('/')}/trends"
    return (daily.read(spark, path, TRENDS, daily.newest(Files(spark), path))
            .select("bucket_start", "rows", "errors", "p50_ms", "p95_ms", "p99_ms"))


def read_level_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows per (minute, level) over all batches so far."""
    path = f"{out.rstrip('/')}/level_counts"
    return daily.read(spark, path, LEVELS, daily.newest(Files(spark), path)).select("bucket_start", "log_level", "rows")
