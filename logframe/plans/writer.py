"""The log writer's counters and per-instance health, from its flush audit.

The audit has one row per flush attempt group (a batch); a batch written
again after a restart appears again and counts again, as the process
counters it replaces would. Both reports are single hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.schema import EVENT_COLUMNS


def _ok():
    """Flushes whose write succeeded."""
    return ~F.col("write_failed")


def _sum(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def writer_counters(audit: DataFrame) -> DataFrame:
    """One row: events written, batches flushed, decode errors, failed writes."""
    return audit.agg(
        _sum(F.when(_ok(), F.col("events_written"))).alias("events_written"),
        F.count_if(_ok() & (F.col("events_in") > 0)).alias("batches_flushed"),
        _sum(F.col("decode_errors")).alias("decode_errors"),
        F.count_if(F.col("write_failed")).alias("write_errors"))


def writer_health(audit: DataFrame) -> DataFrame:
    """Per writer: batches, failed and retried batches, events written,
    decode errors and the last flush time."""
    return audit.groupBy("writer").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("write_failed")).alias("failed_batches"),
        F.count_if(_ok() & (F.col("attempts") > 1)).alias("retried_batches"),
        _sum(F.when(_ok(), F.col("events_written"))).alias("events_written"),
        _sum(F.col("decode_errors")).alias("decode_errors"),
        F.max("flushed_at").alias("last_flushed_at"))


def _stored_counts(batch_rows: DataFrame) -> DataFrame:
    """Per writer batch: its ``rows``, and how many of them are ``repeats`` of
    an event that an earlier write of the batch stored.

    Events are equal when all their columns are, attributes in any order; one
    write may hold an event twice without repeating it."""
    batch = ["writer", "batch_id"]
    event = [*batch, *EVENT_COLUMNS]
    rows = batch_rows.withColumn("attrs", F.sort_array(F.map_entries("attrs")))
    events = (rows.groupBy(*event, "ingested_at").agg(F.count("*").alias("n"))
              .groupBy(*event).agg(F.sum("n").alias("n"), F.min_by("n", "ingested_at").alias("first")))
    return events.groupBy(*batch).agg(F.sum("n").alias("rows"), F.sum(F.col("n") - F.col("first")).alias("repeats"))


def duplicate_writes(batch_rows: DataFrame) -> DataFrame:
    """Per writer batch that was written again: its rows, how many of them
    repeat an event of an earlier write, and when its writes were."""
    batch = ["writer", "batch_id"]
    writes = batch_rows.groupBy(*batch).agg(
        F.count_distinct("ingested_at").alias("writes"), F.min("ingested_at").alias("first_written_at"),
        F.max("ingested_at").alias("last_written_at"))
    return _stored_counts(batch_rows).filter(F.col("repeats") > 0).join(writes, batch)


def batch_reconciliation(audit: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Every writer batch that was audited or stored rows, with the rows its
    audit promises and those it stored.

    A batch that was audited more than once is expected once, with the most
    rows that any successful write reported; ``expected`` is NULL without an
    audit. Rows stored again by a replay are ``repeats`` and count apart."""
    batch = ["writer", "batch_id"]
    promised = audit.groupBy(*batch).agg(
        F.coalesce(F.max(F.when(_ok(), F.col("events_written"))), F.lit(0)).cast("bigint").alias("expected"))
    found = promised.join(_stored_counts(batch_rows), batch, "full").select(
        *batch, "expected", F.coalesce(F.col("rows") - F.col("repeats"), F.lit(0)).alias("stored"),
        F.coalesce("repeats", F.lit(0)).alias("repeats"))
    status = (F.when(F.col("expected").isNull(), "unaudited").when(F.col("stored") < F.col("expected"), "short")
              .when(F.col("stored") > F.col("expected"), "surplus").otherwise("complete"))
    return found.withColumn("status", status)
