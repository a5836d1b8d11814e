"""Alerts on the error rate of saved dashboard views, kept current as log rows
arrive.

Each micro-batch is reduced to rows and errors per view and minute, which are
added to their days. Alerts follow from these counts alone, so late rows change
past alerts and the result doesn't depend on how the rows were divided into
batches. Notices of starts and ends are written once each, under the id of the
batch that brought them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logframe.functions.levels import is_error_level
from logframe.functions.times import bucket_start, utc_day
from logframe.plans.views import matched_rows
from logframe.schema import LOG_SCHEMA
from logframe.sources.fs import Files, written_once
from logframe.streaming import daily, open_stream, run

FILES_PER_TRIGGER = 64
MINUTES = "view_id bigint, minute timestamp, rows bigint, errors bigint, day date, version string"
NOTICES = "view_id bigint, kind string, at timestamp, peak_pct double"
_MINUTE = 60_000_000


@dataclass(frozen=True)
class Rule:
    """A view is breached at a minute when more than ``threshold`` percent of its
    rows in the ``window`` minutes before are errors; ``hold`` breached minutes in
    a row make an alert."""
    window: int = 10
    threshold: float = 20.0
    hold: int = 5


def minute_counts(logs: DataFrame, views: DataFrame) -> DataFrame:
    """Rows and errors per view and minute, for views with any."""
    counts = matched_rows(logs, views).groupBy("view_id", bucket_start(F.col("timestamp"), 60).alias("minute")).agg(
        F.count("*").alias("rows"), F.count_if(is_error_level(F.col("log_level"))).alias("errors"))
    return counts.withColumn("day", utc_day(F.col("minute")))


def alerts_of(minutes: DataFrame, rule: Rule = Rule(), until: int | None = None) -> DataFrame:
    """One row per alert, from minute counts; with ``until`` (epoch microseconds)
    later minutes aren't judged yet. A view's breached minutes are put in order
    in one task: they number no more than the minutes of its range."""
    later = F.explode(F.sequence(F.lit(1), F.lit(rule.window)))
    judged = (minutes.select("view_id", "rows", "errors", F.unix_micros("minute").alias("from"), later.alias("later"))
              .groupBy("view_id", (F.col("from") + F.col("later").cast("bigint") * _MINUTE).alias("m"))
              .agg(F.sum("rows").alias("rows"), F.sum("errors").alias("errors"))
              .filter(F.col("errors") * 100 > F.col("rows") * rule.threshold))
    if until is not None:
        judged = judged.filter(F.col("m") <= until)
    place = F.row_number().over(Window.partitionBy("view_id").orderBy("m")).cast("bigint")
    return (judged.withColumn("run", F.col("m") - place * _MINUTE).groupBy("view_id", "run")
            .agg(F.min("m").alias("first"), F.max("m").alias("last"), F.count("*").alias("held"),
                 F.max(F.col("errors") * 100.0 / F.col("rows")).alias("peak_pct"))
            .filter(F.col("held") >= rule.hold)
            .select("view_id", F.timestamp_micros("first").alias("started_at"),
                    F.timestamp_micros(F.col("last") + _MINUTE).alias("ended_at"), "peak_pct"))


def _notices(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    path = f"{out}/notices"
    folders = [f for f in Files(spark).list_dirs(path) if f.startswith("batch=") and (before is None or int(f[6:]) < before)]
    if not folders:
        return spark.createDataFrame([], NOTICES)
    return spark.read.schema(NOTICES).parquet(*[f"{path}/{f}" for f in folders])


def update_batch(batch: DataFrame, batch_id: int, views: DataFrame, out: str, rule: Rule = Rule(),
                 written: dict[str, list[str]] | None = None) -> None:
    """Count one micro-batch of log rows and write the notices it brings.

    The time is that of the batch's latest write: minutes after it may still
    change by rows on their way, so they start and end no alert yet."""
    spark, out = batch.sparkSession, out.rstrip("/")
    now = batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if now is None:
        return
    with written_once(minute_counts(batch, views), "view-minutes") as part:
        _, folders = daily.add(part, f"{out}/minutes", MINUTES, ["rows", "errors"], batch_id)
    known = alerts_of(read_minutes(spark, out, batch_id + 1), rule, now)
    started = known.select("view_id", F.lit("started").alias("kind"), F.col("started_at").alias("at"), "peak_pct")
    ended = (known.filter(F.unix_micros("ended_at") <= now)
             .select("view_id", F.lit("ended").alias("kind"), F.col("ended_at").alias("at"), "peak_pct"))
    new = started.unionByName(ended).join(_notices(spark, out, batch_id), ["view_id", "kind", "at"], "left_anti")
    new.coalesce(1).write.mode("overwrite").parquet(f"{out}/notices/batch={batch_id}")
    daily.forget(Files(spark), written, folders)


def run_alerts_stream(spark: SparkSession, source: str | DataFrame, views: DataFrame, out: str, rule: Rule = Rule(),
                      files_per_trigger: int = FILES_PER_TRIGGER, every: str | None = None) -> StreamingQuery:
    """Follow the log rows of ``source`` (in arrival order) and keep the alerts of
    ``views`` current; see :func:`logframe.streaming.run` for ``every``."""
    stream = open_stream(spark, LOG_SCHEMA, source, files_per_trigger)
    written: dict[str, list[str]] = {}
    writer = stream.writeStream.foreachBatch(lambda df, epoch: update_batch(df, epoch, views, out, rule, written))
    return run(writer, f"{out}/_checkpoint", every)


def read_minutes(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Rows and errors per view and minute, of batches ``before`` one or all."""
    path = f"{out.rstrip('/')}/minutes"
    return daily.read(spark, path, MINUTES, daily.newest(Files(spark), path, before=before))


def read_alerts(spark: SparkSession, out: str, rule: Rule = Rule()) -> DataFrame:
    """All alerts by the rows read so far: view, start, end and highest error rate."""
    return alerts_of(read_minutes(spark, out), rule)


def read_notices(spark: SparkSession, out: str) -> DataFrame:
    """Every notice given: view, 'started' or 'ended', and the minute it is about.
    An alert that late rows lengthen is reported again with its new minute."""
    return _notices(spark, out.rstrip("/"))
