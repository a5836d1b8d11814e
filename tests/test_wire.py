"""Wire and REST formats: the round-trip laws over the sample log table,
and message decoding rules on made-up messages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logframe import jobs
from logframe.schema import EVENT_COLUMNS, GATEWAY_REQUESTS_SCHEMA, TOPIC_SCHEMA
from logframe.sources import rest, wire
from tests.compare import rows_of_spark, same_rows


def test_decode_inverts_encode(spark, sf001):
    logs = jobs.table(spark, sf001, "logs")
    encoded, rejects = wire.encode_events(logs)
    assert rejects.count() == 0
    messages = encoded.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                              F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    decoded, bad = wire.decode_events(messages)
    assert bad.count() == 0
    ok, why = same_rows(rows_of_spark(decoded.select(*EVENT_COLUMNS)), rows_of_spark(logs.select(*EVENT_COLUMNS)))
    assert ok, why


def test_rest_export_round_trip(spark, sf001):
    logs = jobs.table(spark, sf001, "logs").filter(F.unix_millis("timestamp") != 0)
    bodies = wire.rest_json(wire.export_rest(logs))
    requests = bodies.select(F.lit("k").alias("request_key"), F.lit("rest").alias("protocol"),
                             F.lit("application/json").alias("content_type"), F.col("body").cast("binary"),
                             F.current_timestamp().alias("received_at"))
    back = rest.ingest_rest(requests).select(*EVENT_COLUMNS)
    ok, why = same_rows(rows_of_spark(back), rows_of_spark(logs.select(*EVENT_COLUMNS)))
    assert ok, why


def message_rows(spark, *values):
    rows = [("t", 0, i, dt.datetime(2026, 10, 1), None, v if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_message_rules(spark):
    base = '"message": "m", "service": "s", "timestamp": "2026-10-01T10:00:00.123456+02:00"'
    got = {r["offset"]: r["reason"] for r in wire.decode_wire(message_rows(
        spark,
        "{" + base + "}",
        "{" + base + "} {}",
        "{" + base + ', "log_level": "warning"}',
        '{"message": "m", "service": "s"}',
        '{"message": "m", "service": "s", "timestamp": "0001-01-01T00:00:00Z"}',
        "{" + base + ', "response_status": 70000}',
        None,
        "{" + base + ', "LOG_LEVEL": " debug "}',
    )).select("offset", "reason").collect()}
    assert got == {0: None, 1: "undecodable", 2: 'logLevel is invalid: "WARNING"', 3: "timestamp is required",
                   4: "timestamp is required", 5: "undecodable", 6: "undecodable", 7: None}
    [first] = wire.decode_wire(message_rows(spark, "{" + base + "}")).collect()
    assert first["timestamp"] == dt.datetime(2026, 10, 1, 8, 0, 0, 123000)


def test_edges_of_rfc3339(spark):
    from logframe.sources.wire import rfc3339_to_time
    texts = ["2026-10-05T12:00:00Z\n", "2026-10-05T12:00:00+23:00", "2026-10-05T12:00:00.5-01:30", "2026-10-05T12:00:00+24:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) for r in df.select(rfc3339_to_time(df["t"])).collect()]
    assert got == ["None", "2026-10-04 13:00:00", "2026-10-05 13:30:00.500000", "None"]
