"""The ingest gateway over a stream of received requests.

Three jobs share the per-request judgement of :mod:`logframe.sources.gateway`:

* ingest: each micro-batch's events are appended to the log table, its
  outcomes and rejects written beside it, all under the batch id;
* publish: each accepted request's events go out as flat JSON messages on
  the ingestion topic, whole requests only;
* counters: the five gateway counters kept as streaming state and
  published after every micro-batch.

Requests are decoded on the executors that read them; nothing shuffles
except the counters' one-row state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logframe.functions.numbers import leading_float
from logframe.functions.maps import merge_maps
from logframe.schema import EVENT_COLUMNS, GATEWAY_REQUESTS_SCHEMA, INGEST_TOPIC
from logframe.session import spread
from logframe.sources import gateway, otlp, wire
from logframe.streaming import open_stream, run

FILES_PER_TRIGGER = 64
PUBLISH_FAILED = "publish failed"


def requests_stream(spark: SparkSession, source: str | DataFrame, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Received requests as a stream, read with their explicit schema."""
    return open_stream(spark, GATEWAY_REQUESTS_SCHEMA, source, files_per_trigger)


def run_ingest_stream(spark: SparkSession, source: str | DataFrame, out: str,
                      files_per_trigger: int = FILES_PER_TRIGGER, every: str | None = None) -> StreamingQuery:
    """Ingest every request; resumable from ``<out>/_checkpoint``."""
    writer = requests_stream(spark, source, files_per_trigger).writeStream.foreachBatch(
        lambda df, epoch: gateway.run_ingest(df, out, batch_id=f"stream-{epoch}"))
    return run(writer, f"{out}/_checkpoint", every)


def _finite(x):
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _otlp_encodable(records) -> F.Column:
    """True when every record's duration, as promotion reads it, is finite.
    OTLP times cannot pass year 9999, so the duration is the only check."""
    def record_ok(r):
        attrs = merge_maps(r["resource_attrs"], r["record_attrs"])
        d = F.coalesce(*[leading_float(F.nullif(attrs[a], F.lit(""))) for a in otlp.DURATION_ALIASES],
                       F.lit(0.0))
        return _finite(d)
    return F.forall(records, record_ok)


def publishable(ingest: gateway.Ingest) -> gateway.Ingest:
    """The same judgement with requests that hold an event the wire format
    cannot carry (non-finite duration, year after 9999) turned into
    rejections, so no request is ever published in part."""
    rest = ingest.rest
    rest_bad = F.col("error").isNull() & wire.encode_error(rest).isNotNull()
    rest = rest.withColumns({
        "detail": F.when(rest_bad, wire.encode_error(rest)).otherwise(F.col("detail")),
        "status": F.when(rest_bad, F.lit(502)).otherwise(F.col("status")),
        "accepted_records": F.when(rest_bad, F.lit(0)).otherwise(F.col("accepted_records")),
    }).withColumn("error", F.when(F.col("status") == 502, F.lit(PUBLISH_FAILED)).otherwise(F.col("error")))
    od = ingest.otlp
    otlp_bad = F.col("error").isNull() & ~_otlp_encodable(F.col("records"))
    od = od.withColumns({
        "status": F.when(otlp_bad, F.lit(502)).otherwise(F.col("status")),
        "accepted_records": F.when(otlp_bad, F.lit(0)).otherwise(F.col("accepted_records")),
    }).withColumn("error", F.when(F.col("status") == 502, F.lit(PUBLISH_FAILED)).otherwise(F.col("error")))
    return gateway.Ingest(rest, od)


def publish_batch(batch: DataFrame, batch_id: int, out: str, topic: str = INGEST_TOPIC) -> None:
    """Publish one micro-batch: messages to ``<out>/topic``, outcomes and
    rejects beside them, all under the batch id (a replay replaces them)."""
    ingest = publishable(gateway.ingest_requests(spread(batch))).persist()
    base = out.rstrip("/")
    try:
        events = ingest.events.select(*EVENT_COLUMNS)
        messages = events.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                                 wire.encode_value(events).cast("binary").alias("value"))
        messages.write.mode("overwrite").parquet(f"{base}/topic/batch={batch_id}")
        ingest.outcomes.write.mode("overwrite").parquet(f"{base}/outcomes/batch={batch_id}")
        ingest.rejects.write.mode("overwrite").parquet(f"{base}/rejects/batch={batch_id}")
    finally:
        ingest.unpersist()


def run_publish_stream(spark: SparkSession, source: str | DataFrame, out: str,
                       files_per_trigger: int = FILES_PER_TRIGGER, every: str | None = None) -> StreamingQuery:
    """Publish every accepted request; resumable."""
    writer = requests_stream(spark, source, files_per_trigger).writeStream.foreachBatch(
        lambda df, epoch: publish_batch(df, epoch, out))
    return run(writer, f"{out}/_checkpoint", every)


def read_published(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/topic").select("topic", "key", "value")


def _publish_counters(counts: DataFrame, batch_id: int, out: str) -> None:
    """Each batch adds its own folder, so readers always find the last values."""
    (gateway.counters_long(counts).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{out.rstrip('/')}/counter_history/batch={batch_id}"))


def run_counters_stream(spark: SparkSession, source: str | DataFrame, out: str,
                        files_per_trigger: int = FILES_PER_TRIGGER, every: str | None = None) -> StreamingQuery:
    """Running gateway counters: a one-row streaming aggregate whose state
    is checkpointed, so restarts neither lose nor double-count requests."""
    outcomes = gateway.ingest_requests(requests_stream(spark, source, files_per_trigger)).outcomes
    counts = gateway.counter_values(outcomes)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, epoch: _publish_counters(df, epoch, out))
    return run(writer, f"{out}/_checkpoint", every)


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """The counters after the latest micro-batch."""
    return (spark.read.parquet(f"{out.rstrip('/')}/counter_history")
            .groupBy("counter").agg(F.max_by("value", "batch_id").alias("value")))
