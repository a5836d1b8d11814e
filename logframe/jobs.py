"""Ready-to-run jobs: each reads the service's tables from one folder and
returns the result as a DataFrame.

``tables`` is a folder holding ``<name>.parquet`` for the raw tables
(gateway_requests, topic_messages, logs, write_audit, dashboard_views).
Every table is read with its explicit schema, so no file is sampled for a
schema and column pruning and filter pushdown reach the Parquet scan.
Jobs that maintain a stored table or run a stream write under a fresh
folder below the session's ``spark.checkpoint.dir`` and return what they
wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe import schema
from logframe.operators import filters
from logframe.operators.rows import keep
from logframe.operators.validate import label_events
from logframe.plans import anomalies, incidents, panels, patterns, throughput, timelines, upkeep, upstreams, views, writer
from logframe.session import checkpoint_root, prepare, spread, work_path
from logframe.sources import dedup, gateway, logtable, otlp, otlp_export, replay, rest, rollup, wire
from logframe.sources.fs import written_once
from logframe.streaming import alerts, gateway_stream, topic_stream, trends

# Retention as of this time in the sample jobs: the table's own span ends
# mid-November 2026, so 30 days back cuts through October.
SAMPLE_AS_OF = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One raw table, read with its explicit schema."""
    prepare(spark)
    return spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(f"{tables.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables: str) -> list[str]:
    """Register every raw table found in ``tables`` as a temporary view under
    its own name, for ad-hoc ``spark.sql`` next to the jobs."""
    names = []
    for name in schema.TABLE_SCHEMAS:
        try:
            table(spark, tables, name).createOrReplaceTempView(name)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            continue
        names.append(name)
    return names


def _logs(spark, tables):
    return table(spark, tables, "logs")


def _requests(spark, tables):
    return spread(table(spark, tables, "gateway_requests"))


def _messages(spark, tables):
    return spread(table(spark, tables, "topic_messages"))


# Dashboard stats and panels over every stored row.

def total_logs(spark, tables):
    return panels.total_logs(_logs(spark, tables))


def error_count(spark, tables):
    return panels.error_count(_logs(spark, tables))


def error_rate(spark, tables):
    return panels.error_rate(_logs(spark, tables))


def active_services(spark, tables):
    return panels.active_services(_logs(spark, tables))


def volume_by_level(spark, tables):
    return panels.volume_by_level(_logs(spark, tables))


def errors_over_time(spark, tables):
    return panels.errors_over_time(_logs(spark, tables))


def http_status_counts(spark, tables):
    return panels.http_status_counts(_logs(spark, tables))


def latency_percentiles(spark, tables):
    return panels.latency_percentiles(_logs(spark, tables))


def latency_percentiles_approx(spark, tables):
    return panels.latency_percentiles_approx(_logs(spark, tables))


def level_counts(spark, tables):
    return panels.level_counts(_logs(spark, tables))


def distinct_statuses(spark, tables):
    return panels.distinct_statuses(_logs(spark, tables))


def top_services(spark, tables):
    return panels.top_services(_logs(spark, tables))


def slowest_paths(spark, tables):
    return panels.slowest_paths(_logs(spark, tables))


def path_latency_approx(spark, tables):
    return panels.path_latency_approx(_logs(spark, tables))


def recent_errors(spark, tables):
    return panels.recent_errors(_logs(spark, tables))


def tail_logs(spark, tables):
    return panels.tail_logs(_logs(spark, tables))


def dashboard_overview(spark, tables):
    return panels.dashboard_overview(_logs(spark, tables))


def service_health(spark, tables):
    return panels.service_health(_logs(spark, tables))


def status_by_service(spark, tables):
    return panels.status_by_service(_logs(spark, tables))


def daily_volume(spark, tables):
    return panels.daily_volume(_logs(spark, tables))


def retention_preview(spark, tables):
    return upkeep.retention_preview(_logs(spark, tables), SAMPLE_AS_OF)


def duplicate_writes(spark, tables):
    return writer.duplicate_writes(table(spark, tables, "batch_rows"))


def batch_reconciliation(spark, tables):
    return writer.batch_reconciliation(table(spark, tables, "write_audit"), table(spark, tables, "batch_rows"))


# Investigation: incidents, requests and recurring messages.

def error_incidents(spark, tables):
    return incidents.error_incidents(_logs(spark, tables))


def request_timelines(spark, tables):
    return timelines.request_timelines(_logs(spark, tables))


def message_patterns(spark, tables):
    return patterns.message_patterns(_logs(spark, tables))


def failing_upstreams(spark, tables):
    return upstreams.failing_upstreams(_logs(spark, tables))


def volume_anomalies(spark, tables):
    return anomalies.volume_anomalies(_logs(spark, tables))


def late_arrivals(spark, tables):
    return upkeep.late_arrivals(_logs(spark, tables))


def log_viewer(spark, tables):
    """The viewer over the whole table, unfiltered, with no search."""
    return panels.log_viewer(filters.search_messages(filters.filter_logs(_logs(spark, tables)), None))


# Saved views.

def view_overview(spark, tables):
    return views.view_overview(_logs(spark, tables), table(spark, tables, "dashboard_views"))


def view_log_viewer(spark, tables):
    return views.view_log_viewer(_logs(spark, tables), table(spark, tables, "dashboard_views"))


def dashboard_refresh(spark, tables):
    """All thirteen panels for every saved view's range, filters and search,
    as one long table (view_id, panel, a key and values)."""
    out = work_path(spark, "dashboard_refresh")
    views.refresh_dashboard(_logs(spark, tables), table(spark, tables, "dashboard_views"), out)
    return views.read_refresh_summary(spark, out)


# Filters and search.

def filter_logs(spark, tables):
    """Production and staging rows at WARN or above from hosts whose name
    holds a pod suffix."""
    return filters.filter_logs(_logs(spark, tables), environment=["production", "staging"],
                               log_level=["WARN", "ERROR", "FATAL"], host="-[0-9a-f]{6}-")


def search_messages(spark, tables):
    return filters.search_messages(_logs(spark, tables), "Timeout")


def count_messages(spark, tables):
    return filters.count_messages(_logs(spark, tables), like="%signed in%")


def filter_options(spark, tables):
    return filters.filter_options(_logs(spark, tables))


# Validation and wire formats.

def _accept_and_quarantine(spark, name: str, judged: DataFrame, accepted, rejected, **options) -> DataFrame:
    """Write both outputs of one judgement and return the accepted rows.

    The judged rows are written once and both outputs read them from there,
    so every row is decoded once; the accepted rows are returned as written,
    which also cuts the lineage back to the decode. ``options`` are the writer's
    for the accepted rows."""
    out = work_path(spark, name)
    with written_once(judged, f"{name}-judged") as judged:
        rejected(judged).write.mode("overwrite").parquet(f"{out}/rejects")
        accepted(judged).write.options(**options).mode("overwrite").parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/accepted")


def validate_events(spark, tables):
    """Write valid rows and rejects as two outputs; returns both, read back,
    with the ``error`` of each row."""
    out = work_path(spark, "validate_events")
    (label_events(_logs(spark, tables)).withColumn("output", F.when(F.col("error").isNull(), "valid").otherwise("rejects"))
     .write.partitionBy("output").parquet(out))
    return spark.read.schema(schema.LABELLED_SCHEMA).parquet(out).drop("output")


def encode_events(spark, tables):
    logs = _logs(spark, tables)
    return _accept_and_quarantine(
        spark, "encode_events", logs.withColumn("error", wire.encode_error(logs)),
        lambda j: keep(j, F.col("error").isNull()).select(wire.encode_value(j).alias("value")),
        lambda j: keep(j, F.col("error").isNotNull()))


def export_rest(spark, tables):
    return wire.export_rest(_logs(spark, tables))


def export_otlp(spark, tables):
    """Write OTLP request bodies, and the rows that can't be sent beside them."""
    return _accept_and_quarantine(spark, "export_otlp", otlp_export.log_records(spread(_logs(spark, tables))),
                                  otlp_export.export_requests, otlp_export.rejected_rows, **otlp_export.ROW_GROUP)


def decode_events(spark, tables):
    return _accept_and_quarantine(
        spark, "decode_events", wire.decode_wire(_messages(spark, tables)),
        lambda j: keep(j.select("topic", "partition", "offset", *schema.EVENT_COLUMNS, "reason"),
                       F.col("reason").isNull()).drop("reason"),
        lambda j: keep(j.select("topic", "partition", "offset", "reason", "value"), F.col("reason").isNotNull()))


def topic_rejects_by_reason(spark, tables):
    return wire.rejects_by_reason(wire.decode_events(_messages(spark, tables))[1])


# Gateway ingest.

def ingest_rest(spark, tables):
    return _accept_and_quarantine(
        spark, "ingest_rest", gateway.judge_rest(_requests(spark, tables)),
        lambda j: gateway.Ingest(j, None).rest_events(), gateway.rejects_of)


def _otlp_route(spark, tables, route: str):
    requests = _requests(spark, tables)
    routed = requests.filter(otlp.otlp_route(F.col("protocol"), F.col("content_type")) == route)
    return _accept_and_quarantine(
        spark, f"ingest_otlp_{route}", gateway.judge_otlp(routed),
        lambda j: gateway.Ingest(None, j).otlp_events(), gateway.rejects_of)


def ingest_otlp_json(spark, tables):
    return _otlp_route(spark, tables, "json")


def ingest_otlp_protobuf(spark, tables):
    return _otlp_route(spark, tables, "protobuf")


def ingest_requests(spark, tables):
    """Every request routed and judged once; the accepted events of all three formats."""
    return gateway.ingest_requests(_requests(spark, tables)).events


def p95_latency(spark, tables):
    return panels.p95_latency(_logs(spark, tables))


def flatten_otlp(spark, tables):
    return otlp.flatten_otlp(otlp.decode_otlp(_requests(spark, tables))).drop("received_at")


def normalize_levels(spark, tables):
    return otlp.normalized_levels(otlp.flatten_otlp(otlp.decode_otlp(_requests(spark, tables))))


def resolve_event_time(spark, tables):
    return otlp.resolved_times(otlp.flatten_otlp(otlp.decode_otlp(_requests(spark, tables))))


def collect_attributes(spark, tables):
    return otlp.attribute_rows(otlp.decode_otlp(_requests(spark, tables)))


def merge_attributes(spark, tables):
    return otlp.merged_attributes(otlp.flatten_otlp(otlp.decode_otlp(_requests(spark, tables))))


def promote_attributes(spark, tables):
    return otlp.promoted_attributes(otlp.flatten_otlp(otlp.decode_otlp(_requests(spark, tables))))


def reject_failed_requests(spark, tables):
    return otlp.reject_failed_requests(_requests(spark, tables))


def request_outcomes(spark, tables):
    return gateway.request_outcomes(_requests(spark, tables))


def rejects_by_reason(spark, tables):
    return gateway.rejects_by_reason(gateway.ingest_requests(_requests(spark, tables)).outcomes)


def gateway_counters(spark, tables):
    return gateway.gateway_counters(gateway.ingest_requests(_requests(spark, tables)).outcomes)


def gateway_ingest(spark, tables):
    """Ingest every request into a new stored table; returns the accepted
    events with their request key and record position."""
    out = work_path(spark, "gateway_ingest")
    gateway.run_ingest(_requests(spark, tables), out)
    return gateway.read_ingested(spark, out)


def replay_rejects(spark, tables):
    """Ingest every request into a new stored table, replay what was rejected
    and return the events recovered by that."""
    out = work_path(spark, "replay_rejects")
    gateway.run_ingest(_requests(spark, tables), out)
    replay.replay_rejects(spark, out)
    return replay.read_recovered(spark, out)


def ingest_throughput(spark, tables):
    """Time the ingest of each format and record the figures for this folder's
    scale, named after it, below the checkpoint folder."""
    figures = throughput.measure_ingest(lambda: _requests(spark, tables))
    throughput.record(figures, f"{checkpoint_root(spark)}/ingest-throughput", tables.rstrip("/").rpartition("/")[2])
    return figures


# Writer audit.

def writer_counters(spark, tables):
    return writer.writer_counters(table(spark, tables, "write_audit"))


def writer_health(spark, tables):
    return writer.writer_health(table(spark, tables, "write_audit"))


# The stored table: scan, append, retention, compaction, rebuild.

def _stored_copy(spark, tables) -> str:
    """The logs table loaded, rows unchanged, into a new stored table."""
    path = work_path(spark, "logs")
    logtable.import_logs(_logs(spark, tables), path)
    return path


def scan_logs(spark, tables):
    """Scan a stored copy of the table over its whole span."""
    micros = F.unix_micros("timestamp")
    span = _logs(spark, tables).agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    path = _stored_copy(spark, tables)
    if span["lo"] is None:
        return logtable.read_logs(spark, path)
    return logtable.scan_logs(spark, path, start=span["lo"], end=span["hi"] + 1)


def append_logs(spark, tables):
    """Append every stored event, as one batch, to a new table."""
    path = work_path(spark, "appended_logs")
    logtable.append_logs(_logs(spark, tables).select(*schema.EVENT_COLUMNS), path)
    return logtable.read_logs(spark, path)


def logs_retention(spark, tables):
    path = _stored_copy(spark, tables)
    logtable.expire_logs(spark, path, SAMPLE_AS_OF)
    return logtable.read_logs(spark, path)


def retention_rollup(spark, tables):
    """Expire a stored copy of the table as of its latest write; returns the
    hourly trends kept of the rows that went."""
    path = _stored_copy(spark, tables)
    rollup.roll_up_expired(spark, path, f"{path}_rollup")
    return rollup.read_rollup(spark, f"{path}_rollup")


def logs_compaction(spark, tables):
    path = _stored_copy(spark, tables)
    logtable.compact_logs(spark, path)
    return logtable.read_logs(spark, path)


def logs_deduplication(spark, tables):
    """Clean a stored copy of the table and return its rows."""
    path = _stored_copy(spark, tables)
    dedup.deduplicate_logs(spark, path)
    return logtable.read_logs(spark, path)


def rebuild_logs_from_topic(spark, tables):
    path = work_path(spark, "rebuilt_logs")
    topic_stream.rebuild_logs(_messages(spark, tables), path, f"{path}_rejects")
    return logtable.read_logs(spark, path)


# Streams, each run to the end of its input from a new checkpoint.

def subscribe_topics(spark, tables):
    return topic_stream.run_subscribe(spark, f"{tables.rstrip('/')}/topic_messages.parquet",
                                      [schema.INGEST_TOPIC, schema.BACKFILL_TOPIC], work_path(spark, "subscribe"))


def topic_to_logs_stream(spark, tables):
    out = work_path(spark, "topic_to_logs")
    topic_stream.run_topic_to_logs(spark, f"{tables.rstrip('/')}/topic_messages.parquet", out)
    return logtable.read_logs(spark, f"{out}/logs")


def writer_service_stream(spark, tables):
    """Run the writer until it has read every message, stop it, and report its
    progress."""
    out = work_path(spark, "writer_service")
    query = topic_stream.start_writer(spark, f"{tables.rstrip('/')}/topic_messages.parquet", out)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return topic_stream.read_progress(spark, out)


def gateway_ingest_stream(spark, tables):
    out = work_path(spark, "gateway_ingest_stream")
    gateway_stream.run_ingest_stream(spark, f"{tables.rstrip('/')}/gateway_requests.parquet", out)
    return gateway.read_ingested(spark, out)


def gateway_publish_stream(spark, tables):
    out = work_path(spark, "gateway_publish_stream")
    gateway_stream.run_publish_stream(spark, f"{tables.rstrip('/')}/gateway_requests.parquet", out)
    return gateway_stream.read_published(spark, out)


def gateway_counters_stream(spark, tables):
    out = work_path(spark, "gateway_counters_stream")
    gateway_stream.run_counters_stream(spark, f"{tables.rstrip('/')}/gateway_requests.parquet", out)
    return gateway_stream.read_counters(spark, out)


def view_alerts_stream(spark, tables):
    out = work_path(spark, "view_alerts")
    alerts.run_alerts_stream(spark, f"{tables.rstrip('/')}/logs.parquet", table(spark, tables, "dashboard_views"), out)
    return alerts.read_alerts(spark, out)


def live_trends_stream(spark, tables):
    out = work_path(spark, "live_trends")
    trends.run_trends_stream(spark, f"{tables.rstrip('/')}/logs.parquet", out)
    return trends.read_trends(spark, out)
