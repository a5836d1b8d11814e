"""Exported requests, read back by the OTLP ingest."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from logframe import jobs
from logframe.schema import EVENT_COLUMNS, LOG_SCHEMA
from logframe.sources import otlp, otlp_export

NAMES = {**otlp.STRING_ALIASES, "response_status": otlp.STATUS_ALIASES, "response_duration_ms": otlp.DURATION_ALIASES}


def ingested(bodies):
    return otlp.ingest_otlp_json(bodies.select(
        F.lit("k").alias("request_key"), F.lit("otlp_http").alias("protocol"), F.lit("application/json").alias("content_type"),
        "body", F.lit(dt.datetime(2030, 1, 1)).alias("received_at")))


def number(value: float) -> str:
    return format(Decimal(repr(value)), "f").removesuffix(".0")


def expected(row) -> tuple:
    """What a stored event reads like after its way out and back."""
    attrs = {k: v or "" for k, v in row["attrs"].items() if k and not any(k in names for names in NAMES.values())}
    attrs |= {names[0]: number(row[c]) if isinstance(row[c], float) else str(row[c]) for c, names in NAMES.items() if row[c]}
    at = row["timestamp"].replace(microsecond=row["timestamp"].microsecond // 1000 * 1000)
    return (at, Decimal(0), row["log_level"].strip().upper() or "INFO", *(row[c] for c in EVENT_COLUMNS[3:-1]), frozenset(attrs.items()))


def seen(row) -> tuple:
    return (*(row[c] for c in EVENT_COLUMNS[:-1]), frozenset(row["attrs"].items()))


def test_sample_table_comes_back(spark, sf001):
    logs = jobs.table(spark, sf001, "logs")
    records = otlp_export.log_records(logs)
    bodies = jobs.export_otlp(spark, sf001).collect()
    assert max(len(b.body) for b in bodies) <= 8_388_608
    refused = otlp_export.rejected_rows(records).count()
    assert sum(b.records for b in bodies) == logs.count() - refused
    sent = records.where("error is null").select(*EVENT_COLUMNS).collect()
    back = ingested(spark.createDataFrame(bodies, "body binary, records int").repartition(8)).collect()
    assert Counter(map(seen, back)) == Counter(map(expected, sent))


def test_small_bodies_and_refused_rows(spark):
    at = dt.datetime(2026, 10, 1, 1, 2, 3, 456789)

    def row(message="m", service="s", level="INFO", time=at, status=0, duration=0.0, attrs=None):
        return (time, Decimal(7), level, message, service, "h", "", "r", "", "", "get", "/p?q=\"1\"", status, duration, attrs or {}, at)

    good = [row("é\n\"x\"   \x01", "b c"), row(level=" warning".replace("ing", "")), row(level=""), row(status=200, duration=12.5),
            row(duration=1e21), row(duration=3e-7), row(duration=-1.0, status=65535),
            row(attrs={"": "gone", "k": None, "host": "gone", "service.name": "gone", "url.path": "gone", "z": "é"})]
    good += [row("x" * n, "s" * (n % 3 + 1)) for n in range(40)[1:]]
    bad = [row(" "), row(service=""), row(level="LOUD"), row(time=dt.datetime(1970, 1, 1, 0, 0, 0, 999)), row(time=dt.datetime(2262, 4, 11)),
           row(duration=float("nan")), row(duration=float("inf")), row(status=-1), row(status=70000), row("x" * 2000)]
    records = otlp_export.log_records(spark.createDataFrame(good + bad, LOG_SCHEMA).coalesce(1), 1200)
    bodies = otlp_export.export_requests(records, 1200).collect()
    assert len(bodies) > 5 and all(len(b.body) <= 1200 for b in bodies)
    for b in bodies:
        resources = json.loads(b.body)["resourceLogs"]
        assert sum(len(r["scopeLogs"][0]["logRecords"]) for r in resources) == b.records >= 1
        services = [r["resource"]["attributes"][0]["value"]["stringValue"] for r in resources]
        assert len(services) == len(set(services))
    back = ingested(spark.createDataFrame(bodies, "body binary, records int")).collect()
    want = [expected(r) for r in spark.createDataFrame(good, LOG_SCHEMA).collect()]
    assert Counter(map(seen, back)) == Counter(want)
    refused = otlp_export.rejected_rows(records).collect()
    assert len(refused) == len(bad) and all(r.error for r in refused)
    assert otlp_export.export_requests(records.where("false")).count() == 0


def test_bodies_stay_moderate_around_large_events(spark):
    logs = spark.range(3000).select(*[
        (F.when(F.col("id") == 7, F.repeat(F.lit("x"), 300_000)).otherwise(F.repeat(F.lit("y"), 500)) if f.name == "message"
         else F.lit("s") if f.name == "service" else F.lit("INFO") if f.name == "log_level"
         else F.lit("2026-10-01").cast("timestamp") if f.name == "timestamp" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LOG_SCHEMA]).fillna("").fillna(0)
    bodies = otlp_export.export_requests(otlp_export.log_records(logs.coalesce(1))).collect()
    assert sum(b.records for b in bodies) == 3000
    assert [b.records for b in bodies if len(b.body) > otlp_export.BODY_SIZE] == [1]
