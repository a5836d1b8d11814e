"""Ingestion topics as streams: fan-in, and the writer that stores them.

The topics arrive as a folder of Parquet files with Kafka's columns
(topic, partition, offset, timestamp, key, value). The file source reads
them from the earliest file on the first run and resumes from its
checkpoint. Every job here also takes a streaming DataFrame with those
columns as its source, such as one read from a broker.

The writer decodes each micro-batch on the executors, sends rejects to
their own folder, appends accepted events to the day-partitioned log table
with up to three attempts, and writes one audit row per batch. The stream
commits a batch only after its write succeeded; a batch that fails every
attempt stops the query uncommitted, so it is read again on restart and
its output, written under the same batch id, replaces itself. Each stored
batch also leaves the progress it made in every partition.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logframe.schema import BACKFILL_TOPIC, EVENT_COLUMNS, INGEST_TOPIC, TOPIC_SCHEMA, WRITE_AUDIT_SCHEMA
from logframe.session import prepare, spread
from logframe.sources import logtable, wire
from logframe.sources.fs import Files, written_once
from logframe.streaming import open_stream, run

DEFAULT_TOPICS = [INGEST_TOPIC, BACKFILL_TOPIC]
WRITE_ATTEMPTS = 3
RETRY_PAUSE_S = 0.2
FLUSH_EVENTS, FLUSH_INTERVAL = 50, "1 second"
PROGRESS = "topic string, partition int, next_offset long, messages long, events_written long, rejected long"
# Source files per micro-batch; each batch is one write to the table.
FILES_PER_TRIGGER = 64


def subscribe(spark: SparkSession, source: str | DataFrame, topics: list[str] | None = None,
              files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The listed topics (all ingestion topics by default) as one stream of
    (topic, partition, offset, timestamp, value), NULL values included."""
    topics = list(topics or DEFAULT_TOPICS)
    stream = open_stream(spark, TOPIC_SCHEMA, source, files_per_trigger)
    return stream.filter(F.col("topic").isin(topics)).select("topic", "partition", "offset", "timestamp", "value")


def run_subscribe(spark: SparkSession, source: str | DataFrame, topics: list[str] | None, out: str) -> DataFrame:
    """Copy the topics' messages to ``<out>/messages`` through the exactly-once
    file sink and return them."""
    writer = subscribe(spark, source, topics).writeStream.format("parquet").option("path", f"{out}/messages")
    run(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/messages")


def _audit_row(spark: SparkSession, writer_name: str, batch_id: int, topics: str, events_in: int,
               decode_errors: int, written: int, attempts: int, error: str | None) -> DataFrame:
    row = (batch_id, writer_name, topics, dt.datetime.now(dt.timezone.utc), events_in, decode_errors,
           written, attempts, error is not None, error)
    return spark.createDataFrame([row], WRITE_AUDIT_SCHEMA)


class RejectedMessage(ValueError):
    """A message that can't be stored, in a stream that is to stop at one."""


def _before_first_reject(decoded: DataFrame) -> tuple[DataFrame, str | None]:
    """The messages ahead of each partition's first rejected one, and where and
    why the first of these was rejected."""
    place = ["topic", "partition"]
    first = (decoded.filter(F.col("reason").isNotNull()).groupBy(*place)
             .agg(F.min("offset").alias("stop"), F.min_by("reason", "offset").alias("why"))).orderBy(*place).collect()
    if not first:
        return decoded, None
    stops = F.broadcast(decoded.sparkSession.createDataFrame([r[:3] for r in first], "topic string, partition int, stop long"))
    ahead = decoded.join(stops, place, "left").filter(F.col("stop").isNull() | (F.col("offset") < F.col("stop"))).drop("stop")
    r = first[0]
    return ahead, f"topic {r['topic']}, partition {r['partition']}, offset {r['stop']}: {r['why']}"


def store_batch(batch: DataFrame, batch_id: int, out: str, writer_name: str, attempts: int = WRITE_ATTEMPTS,
                pause_s: float = RETRY_PAUSE_S, on_error: str = "reject") -> None:
    """Decode one batch of messages and store it (see the module notes).

    With ``on_error`` "fail", a message that can't be stored raises
    :class:`RejectedMessage`, once the messages ahead of it are stored. It and
    all later ones of its partition are not. The batch stays uncommitted, so a
    restart reads it again and replaces what it stored."""
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error is 'reject' or 'fail'")
    spark = batch.sparkSession
    base = out.rstrip("/")
    decoded = wire.decode_wire(spread(batch)).persist()
    try:
        kept, stopped_at = _before_first_reject(decoded) if on_error == "fail" else (decoded, None)
        (kept.filter(F.col("reason").isNotNull())
         .select("topic", "partition", "offset", "reason", "value")
         .write.mode("overwrite").parquet(f"{base}/rejects/batch={batch_id}"))
        stats = kept.agg(
            F.count_if(F.col("reason").isNull()).alias("events_in"),
            F.count_if(F.col("reason").isNotNull()).alias("decode_errors"),
            F.array_join(F.array_sort(F.collect_set("topic")), ",").alias("topics")).first()
        events = kept.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
        written, error, used = 0, None, 0
        for used in range(1, attempts + 1):
            try:
                written = logtable.append_logs(events, f"{base}/logs", batch_id=f"{writer_name}-{batch_id}")
                error = None
                break
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                if used < attempts:
                    time.sleep(pause_s)
        audit = _audit_row(spark, writer_name, batch_id, stats["topics"] or "", int(stats["events_in"]),
                           int(stats["decode_errors"]), written, used, error)
        audit.write.mode("overwrite").parquet(f"{base}/write_audit/batch={batch_id}")
        if error is not None:
            raise RuntimeError(f"batch {batch_id} failed after {used} attempts: {error}")
        if stopped_at:
            raise RejectedMessage(stopped_at)
        (decoded.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNull()).alias("events_written"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
         .coalesce(1).write.mode("overwrite").parquet(f"{base}/progress/batch={batch_id}"))
    finally:
        decoded.unpersist()


def run_topic_to_logs(spark: SparkSession, source: str | DataFrame, out: str, topics: list[str] | None = None,
                      writer_name: str = "writer-0", files_per_trigger: int = FILES_PER_TRIGGER,
                      every: str | None = None, on_error: str = "reject", attempts: int = WRITE_ATTEMPTS) -> StreamingQuery:
    """Consume the topics and store them under ``<out>/logs`` (rejects, audit and
    progress beside it); see :func:`logframe.streaming.run` for ``every``."""
    Files(spark).mkdirs(f"{out.rstrip('/')}/progress")
    stream = subscribe(spark, source, topics, files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: store_batch(df, epoch, out, writer_name, attempts, on_error=on_error))
    return run(writer, f"{out}/_checkpoint", every)


def flush_options(events: int = FLUSH_EVENTS, interval: str = FLUSH_INTERVAL) -> dict[str, str]:
    """Options for reading a broker's topics, so that a micro-batch starts once
    ``events`` messages wait or the oldest has waited for ``interval``."""
    return {"startingOffsets": "earliest", "minOffsetsPerTrigger": str(events), "maxTriggerDelay": interval}


def start_writer(spark: SparkSession, source: str | DataFrame, out: str, topics: list[str] | None = None,
                 writer_name: str = "writer-0", flush_interval: str = FLUSH_INTERVAL, attempts: int = WRITE_ATTEMPTS,
                 on_error: str = "reject") -> StreamingQuery:
    """Run the writer as a service: it waits for messages when there are none
    and ends only when the returned query is stopped or, with ``on_error``
    "fail", at the first message that can't be stored.

    Whatever has arrived within ``flush_interval`` is stored together. How many
    messages a broker's stream waits for is set where it is opened, with
    :func:`flush_options`. Start it again with the same ``out`` to go on."""
    return run_topic_to_logs(spark, source, out, topics, writer_name, every=flush_interval, on_error=on_error, attempts=attempts)


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    """How far the writer has come in each partition of each topic: the offset
    it reads next, and the messages it has read, stored and refused."""
    counts = ["messages", "events_written", "rejected"]
    stored = spark.read.schema(PROGRESS).parquet(f"{out.rstrip('/')}/progress")
    return stored.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"), *(F.sum(c).alias(c) for c in counts))


def rebuild_logs(messages: DataFrame, path: str, rejects_path: str | None = None) -> int:
    """Replace the table at ``path`` with every accepted message of the
    given topic rows, in one batch, published in one step. Returns the number
    of rows stored."""
    spark = messages.sparkSession
    prepare(spark)
    with written_once(wire.decode_wire(messages), "decoded-topic") as decoded:
        if rejects_path:
            (decoded.filter(F.col("reason").isNotNull())
             .select("topic", "partition", "offset", "reason", "value")
             .write.mode("overwrite").parquet(rejects_path))
        return logtable.append_logs(decoded.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS),
                                    path, batch_id="rebuild", replace=True)
