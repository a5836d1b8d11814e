"""Schemas of the tables this library reads and writes.

The canonical event has 15 columns and no NULLs: strings default to '',
numbers to 0 and attributes to an empty map. The stored log table adds
``ingested_at``, the write time, and is partitioned by the UTC event day.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = [
    "timestamp", "id", "log_level", "message", "service", "host", "environment",
    "request_id", "client_ip", "user_agent", "request_method", "request_path",
    "response_status", "response_duration_ms", "attrs",
]
LOG_COLUMNS = EVENT_COLUMNS + ["ingested_at"]

# Event string columns that default to '' when absent.
EVENT_STRING_COLUMNS = [
    "log_level", "message", "service", "host", "environment", "request_id",
    "client_ip", "user_agent", "request_method", "request_path",
]

ID_TYPE = T.DecimalType(20, 0)
ATTRS_TYPE = T.MapType(T.StringType(), T.StringType())

EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", ID_TYPE),
    T.StructField("log_level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("request_method", T.StringType()),
    T.StructField("request_path", T.StringType()),
    T.StructField("response_status", T.IntegerType()),
    T.StructField("response_duration_ms", T.DoubleType()),
    T.StructField("attrs", ATTRS_TYPE),
])

LOG_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("ingested_at", T.TimestampType()),
])

# Log rows with the first validation check that each fails, NULL when valid.
LABELLED_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("error", T.StringType())])

# Where a stored row came from, when the writer knows: the ingest request
# and the record's position in it. NULL for rows appended without them.
PROVENANCE_COLUMNS = ["request_key", "record_index"]

# The stored table as laid out on disk: day and writer batch are folders.
STORED_LOG_SCHEMA = T.StructType(LOG_SCHEMA.fields + [
    T.StructField("request_key", T.StringType()),
    T.StructField("record_index", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch", T.StringType()),
])

GATEWAY_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("received_at", T.TimestampType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

WRITE_AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("writer", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("flushed_at", T.TimestampType()),
    T.StructField("events_in", T.IntegerType()),
    T.StructField("decode_errors", T.IntegerType()),
    T.StructField("events_written", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("write_failed", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

BATCH_ROWS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("writer", T.StringType()),
    *LOG_SCHEMA.fields,
])

DASHBOARD_VIEWS_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("services", T.ArrayType(T.StringType())),
    T.StructField("service_regex", T.StringType()),
    T.StructField("environments", T.ArrayType(T.StringType())),
    T.StructField("log_levels", T.ArrayType(T.StringType())),
    T.StructField("hosts", T.ArrayType(T.StringType())),
    T.StructField("host_regex", T.StringType()),
    T.StructField("search", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "logs": LOG_SCHEMA,
    "gateway_requests": GATEWAY_REQUESTS_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "write_audit": WRITE_AUDIT_SCHEMA,
    "batch_rows": BATCH_ROWS_SCHEMA,
    "dashboard_views": DASHBOARD_VIEWS_SCHEMA,
}

INGEST_TOPIC = "logs.ingestion.raw.v1"
BACKFILL_TOPIC = "logs.ingestion.backfill.v1"
