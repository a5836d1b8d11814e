"""Streams over split inputs: several micro-batches, a stop and a restart
from the checkpoint, and the result compared with the batch job."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logframe import jobs
from logframe.plans import panels
from logframe.schema import EVENT_COLUMNS, INGEST_TOPIC, LOG_SCHEMA, TOPIC_SCHEMA
from logframe.sources import gateway, logtable, wire
from logframe.streaming import gateway_stream, topic_stream, trends
from tests.compare import rows_of_spark, same_rows


def split_table(spark, tables, name, order, parts, out):
    """Write a table as ``parts`` Parquet files in ``order`` under ``out``."""
    df = jobs.table(spark, tables, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(out, f"part-{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(paths, folder, upto):
    """Make the first ``upto`` parts visible in the watched folder."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{f}")):
                shutil.copy(os.path.join(p, f), os.path.join(folder, f"{i}-{f}"))


def test_gateway_stream_restart_equals_batch(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "gateway_requests", "received_at", 3, os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 2)
    gateway_stream.run_ingest_stream(spark, inbox, out, files_per_trigger=1)
    feed(parts, inbox, 3)
    gateway_stream.run_ingest_stream(spark, inbox, out, files_per_trigger=1)
    streamed = rows_of_spark(gateway.read_ingested(spark, out).drop("attrs"))
    batch = rows_of_spark(jobs.gateway_ingest(spark, tables).drop("attrs"))
    ok, why = same_rows(streamed, batch)
    assert ok, why
    outcomes = gateway.read_outcomes(spark, out)
    assert outcomes.count() == jobs.table(spark, tables, "gateway_requests").count()


def test_counters_stream_restart_equals_batch(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "gateway_requests", "received_at", 3, os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 1)
    gateway_stream.run_counters_stream(spark, inbox, out, files_per_trigger=1)
    feed(parts, inbox, 3)
    gateway_stream.run_counters_stream(spark, inbox, out, files_per_trigger=1)
    streamed = rows_of_spark(gateway_stream.read_counters(spark, out))
    batch = rows_of_spark(jobs.gateway_counters(spark, tables))
    assert streamed == batch


def test_topic_stream_restart_stores_each_message_once(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "topic_messages", ["timestamp", "topic", "partition", "offset"], 3,
                        os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 2)
    topic_stream.run_topic_to_logs(spark, inbox, out, files_per_trigger=1)
    feed(parts, inbox, 3)
    topic_stream.run_topic_to_logs(spark, inbox, out, files_per_trigger=1)
    stored = rows_of_spark(logtable.read_logs(spark, f"{out}/logs").drop("attrs", "ingested_at"))
    decoded = rows_of_spark(jobs.decode_events(spark, tables).drop("topic", "partition", "offset", "attrs"))
    ok, why = same_rows(stored, decoded)
    assert ok, why
    audit = spark.read.parquet(f"{out}/write_audit")
    assert audit.count() == 3
    assert audit.agg(F.sum("events_written")).first()[0] == len(decoded)


def test_live_trends_equal_batch_panels(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "logs", "ingested_at", 3, os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 2)
    trends.run_trends_stream(spark, inbox, out, files_per_trigger=1)
    feed(parts, inbox, 3)
    trends.run_trends_stream(spark, inbox, out, files_per_trigger=1)
    logs = jobs.table(spark, tables, "logs")
    got = rows_of_spark(trends.read_trends(spark, out).select("bucket_start", "p50_ms", "p95_ms", "p99_ms")
                        .filter(F.col("p50_ms").isNotNull()))
    want = rows_of_spark(panels.latency_percentiles(logs))
    ok, why = same_rows(got, want)
    assert ok, why
    counts = rows_of_spark(trends.read_trends(spark, out).select("bucket_start", "rows"))
    volume = rows_of_spark(panels.volume_by_level(logs).groupBy("bucket_start").agg(F.sum("rows").alias("rows")))
    assert counts == volume


def test_published_messages_decode_to_the_ingested_events(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "gateway_requests", "received_at", 2, os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 1)
    gateway_stream.run_publish_stream(spark, inbox, out, files_per_trigger=1)
    feed(parts, inbox, 2)
    gateway_stream.run_publish_stream(spark, inbox, out, files_per_trigger=1)
    published = gateway_stream.read_published(spark, out)
    assert published.filter(F.col("key").isNotNull()).count() == 0
    messages = published.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                                F.current_timestamp().alias("timestamp"), "key", "value")
    decoded, rejects = wire.decode_events(messages)
    assert rejects.count() == 0
    got = rows_of_spark(decoded.select(*EVENT_COLUMNS).drop("attrs"))
    want = rows_of_spark(jobs.gateway_ingest(spark, tables).select(*EVENT_COLUMNS).drop("attrs"))
    ok, why = same_rows(got, want)
    assert ok, why


def test_subscribe_resumes_without_repeats(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "topic_messages", ["timestamp", "topic", "partition", "offset"], 3,
                        os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 1)
    topic_stream.run_subscribe(spark, inbox, None, out)
    feed(parts, inbox, 3)
    got = topic_stream.run_subscribe(spark, inbox, None, out)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert got.count() == jobs.table(spark, tables, "topic_messages").count()


def test_a_running_stream_takes_up_new_files_of_any_source(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "topic_messages", ["timestamp", "topic", "partition", "offset"], 2,
                        os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    feed(parts, inbox, 1)
    source = spark.readStream.schema(TOPIC_SCHEMA).parquet(inbox)
    query = topic_stream.run_topic_to_logs(spark, source, out, every="1 second")
    try:
        query.processAllAvailable()
        first = logtable.read_logs(spark, f"{out}/logs").count()
        feed(parts, inbox, 2)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert 0 < first < logtable.read_logs(spark, f"{out}/logs").count() == jobs.decode_events(spark, tables).count()
    assert spark.read.parquet(f"{out}/write_audit").count() == 2


def messages(spark, values: dict) -> object:
    """Made-up messages: (partition, offset) to the event's message, or None
    for one that can't be read."""
    def event(text):
        return b"{not json" if text is None else (
            b'{"timestamp": "2026-10-01T00:00:00Z", "message": "%s", "service": "s"}' % text.encode())

    rows = [(INGEST_TOPIC, partition, offset, None, None, event(text)) for (partition, offset), text in values.items()]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_a_writer_fails_at_a_message_and_meets_it_again(spark, scratch):
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    messages(spark, {(0, 5): "a", (0, 6): "b"}).coalesce(1).write.parquet(inbox)
    topic_stream.run_topic_to_logs(spark, inbox, out, on_error="fail")
    messages(spark, {(0, 7): "c", (0, 8): None, (0, 9): "later", (1, 3): "d", (1, 4): "e"}).coalesce(1).write.mode("append").parquet(inbox)
    stored = lambda: sorted(r[0] for r in logtable.read_logs(spark, f"{out}/logs").select("message").collect())
    for _ in range(2):  # a restart meets the message again and stores nothing twice
        with pytest.raises(Exception, match=f"topic {INGEST_TOPIC}, partition 0, offset 8: "):
            topic_stream.run_topic_to_logs(spark, inbox, out, on_error="fail")
        assert stored() == ["a", "b", "c", "d", "e"]
        assert [tuple(r)[1:] for r in topic_stream.read_progress(spark, out).collect()] == [(0, 7, 2, 2, 0)]
    topic_stream.run_topic_to_logs(spark, inbox, out)
    assert stored() == ["a", "b", "c", "d", "e", "later"]
    assert sorted(tuple(r)[1:] for r in topic_stream.read_progress(spark, out).collect()) == [(0, 10, 5, 4, 1), (1, 5, 2, 2, 0)]
    assert [r["offset"] for r in spark.read.parquet(f"{out}/rejects").collect()] == [8]
    with pytest.raises(ValueError):
        topic_stream.store_batch(messages(spark, {(0, 1): "a"}), 9, out, "w", on_error="ignore")


def test_a_writer_service_waits_for_messages(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    parts = split_table(spark, tables, "topic_messages", ["timestamp", "topic", "partition", "offset"], 3,
                        os.path.join(scratch, "parts"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    for upto in (1, 3):  # stopped and started again between the parts
        feed(parts, inbox, upto)
        query = topic_stream.start_writer(spark, inbox, out)
        try:
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
    accepted = jobs.decode_events(spark, tables).groupBy("topic", "partition").agg(F.count("*").alias("events"))
    want = (jobs.table(spark, tables, "topic_messages").groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next"), F.count("*").alias("n")).join(accepted, ["topic", "partition"], "left")
            .select("topic", "partition", "next", "n", F.coalesce("events", F.lit(0)).alias("events"), F.expr("n - coalesce(events, 0)").alias("refused")))
    assert rows_of_spark(topic_stream.read_progress(spark, out)) == rows_of_spark(want)
    assert rows_of_spark(jobs.writer_service_stream(spark, tables)) == rows_of_spark(want)


def test_streams_and_validation_of_an_empty_table(spark, scratch):
    logs = os.path.join(scratch, "logs.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(logs)
    assert jobs.validate_events(spark, scratch).count() == 0
    assert jobs.live_trends_stream(spark, scratch).count() == 0


def test_trends_of_replayed_and_long_runs(spark, data_dir, scratch):
    logs = jobs.table(spark, os.path.join(data_dir, "sf0.001"), "logs").where("timestamp < '2026-10-20'")
    written: dict = {}
    for batch in (0, 1, 2, 2, 3):  # the third batch is replayed
        trends.update_batch(logs.where(F.pmod(F.xxhash64("message", "timestamp"), F.lit(4)) == batch), batch, scratch, written)
    volume = rows_of_spark(panels.volume_by_level(logs))
    assert rows_of_spark(trends.read_level_counts(spark, scratch)) == volume
    want = panels.latency_percentiles(logs)
    got = trends.read_trends(spark, scratch).where("p50_ms is not null").select(*want.columns)
    ok, why = same_rows(rows_of_spark(got), rows_of_spark(want))
    assert ok, why
