"""OTLP export requests in both encodings: mapping, promotion, levels and
request-level rejection. All requests here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from logframe.schema import GATEWAY_REQUESTS_SCHEMA
from logframe.session import prepare
from logframe.sources import gateway, otlp

ARRIVAL = dt.datetime(2026, 10, 5, 12, 0, 0, 987654, tzinfo=dt.timezone.utc)
T0 = 1790000000000000000  # 2026-09-21 14:13:20 UTC in nanoseconds


def kv(key, **value):
    return {"key": key, "value": value}


def record(body="lift door stuck", attrs=(), severity_text="ERROR", severity_number=None, time=T0):
    rec = {"timeUnixNano": str(time), "severityText": severity_text, "body": {"stringValue": body},
           "attributes": list(attrs)}
    if severity_number is not None:
        rec["severityNumber"] = severity_number
    return rec


def request(*records, resource=None):
    resource = resource if resource is not None else [
        kv("service.name", stringValue="lifts"), kv("host.name", stringValue="shaft-9"),
        kv("deployment.environment", stringValue="tower")]
    return {"resourceLogs": [{"resource": {"attributes": resource},
                              "scopeLogs": [{"scope": {"name": "s"}, "logRecords": list(records)}]}]}


def frame(spark, rows):
    prepare(spark)
    return spark.createDataFrame(
        [(f"k{i}", proto, ctype, body, ARRIVAL) for i, (proto, ctype, body) in enumerate(rows)],
        GATEWAY_REQUESTS_SCHEMA)


def json_rows(*reqs):
    return [("otlp_http", "application/json", json.dumps(r).encode()) for r in reqs]


def events(spark, rows):
    return sorted(otlp.ingest_otlp(frame(spark, rows)).collect(), key=lambda r: (r["request_key"], r["record_index"]))


def outcomes(spark, rows):
    got = gateway.request_outcomes(frame(spark, rows)).collect()
    return {r["request_key"]: r for r in got}


def test_one_record_maps_to_one_event(spark):
    req = request(record(attrs=[kv("http.request.method", stringValue="DELETE"), kv("url.path", stringValue="/doors/12"),
                                kv("http.response.status_code", intValue="409"), kv("car", stringValue="east")]))
    [e] = events(spark, json_rows(req))
    assert (e["service"], e["host"], e["environment"]) == ("lifts", "shaft-9", "tower")
    assert (e["request_method"], e["request_path"], e["response_status"]) == ("DELETE", "/doors/12", 409)
    assert e["log_level"] == "ERROR" and e["message"] == "lift door stuck"
    assert e["timestamp"] == dt.datetime(2026, 9, 21, 14, 13, 20)
    assert e["attrs"]["car"] == "east" and e["attrs"]["service.name"] == "lifts"
    assert int(e["id"]) == 0


def test_severity_numbers_and_text(spark):
    numbers = [0, 4, 5, 9, 13, 17, 21]
    req = request(*[record(body=f"n{n}", severity_text="", severity_number=n) for n in numbers],
                  record(body="blank text", severity_text=" ", severity_number=17))
    got = [e["log_level"] for e in events(spark, json_rows(req))]
    assert got == ["INFO", "INFO", "DEBUG", "INFO", "WARN", "ERROR", "FATAL", "INFO"]


def test_promotion_falls_through_unreadable_values(spark):
    req = request(record(attrs=[kv("http.response.status_code", stringValue="70000"),
                                kv("response_status", stringValue="404 Not Found"),
                                kv("responseDuration", stringValue="12.5ms"),
                                kv("service", stringValue="b")]))
    [e] = events(spark, json_rows(req))
    assert e["response_status"] == 404
    assert e["response_duration_ms"] == 12.5
    assert e["service"] == "lifts"


def test_value_text(spark):
    req = request(record(attrs=[kv("d1", doubleValue=1.0), kv("d2", doubleValue=1e21), kv("d3", doubleValue=3e-7),
                                kv("b", boolValue=True), kv("i", intValue="-7"), kv("r", stringValue="first"),
                                kv("r", stringValue="last")]))
    [e] = events(spark, json_rows(req))
    a = e["attrs"]
    assert (a["d1"], a["d2"], a["d3"]) == ("1", "1000000000000000000000", "0.0000003")
    assert (a["b"], a["i"], a["r"]) == ("true", "-7", "last")


def test_one_bad_record_rejects_the_request_and_empty_requests_pass(spark):
    bad = request(record(), record(body=""), record())
    empty = {"resourceLogs": []}
    no_service = request(record(attrs=[kv("service.name", stringValue="")]))
    got = outcomes(spark, json_rows(bad, empty, no_service))
    assert (got["k0"]["status"], got["k0"]["error"], got["k0"]["accepted_records"]) == (400, "otlp mapping failed", 0)
    assert (got["k1"]["status"], got["k1"]["error"], got["k1"]["accepted_records"]) == (200, None, 0)
    assert got["k2"]["error"] == "otlp mapping failed"
    assert events(spark, json_rows(bad, empty, no_service)) == []


def test_undecodable_bodies(spark):
    unknown = request(record())
    unknown["resourceLogs"][0]["surprise"] = 1
    got = outcomes(spark, [("otlp_http", "application/x-protobuf", b"\xff\xfe made-up junk"),
                           ("otlp_http", "Application/JSON; charset=utf-8", json.dumps(unknown).encode()),
                           ("otlp_http", None, b""),
                           ("otlp_http", "application/json", b"{")])
    assert got["k0"]["error"] == "invalid otlp protobuf"
    assert got["k1"]["error"] == "invalid otlp json"
    assert (got["k2"]["status"], got["k2"]["error"]) == (200, None)
    assert got["k3"]["error"] == "invalid otlp json"


def test_zero_time_is_arrival_time(spark):
    [e] = events(spark, json_rows(request(record(time=0))))
    assert e["timestamp"] == dt.datetime(2026, 10, 5, 12, 0, 0, 987000)


def test_python_workers_get_large_bodies_a_few_at_a_time(spark):
    @F.arrow_udf("long")
    def batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            yield pa.array([bodies.nbytes] * len(bodies), type=pa.int64())

    bodies = prepare(spark).range(0, 60, 1, 1).select(F.repeat(F.lit("x"), F.lit(300_000) + F.col("id").cast("int")).cast("binary").alias("body"))
    sizes = [r[0] for r in bodies.select(batch_bytes("body")).collect()]
    assert len(sizes) == 60 and max(sizes) < 2_000_000
