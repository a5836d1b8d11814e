"""REST bodies: decoding, defaults, validation and attribute layering.

All bodies here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from logframe.schema import GATEWAY_REQUESTS_SCHEMA
from logframe.session import prepare
from logframe.sources import rest

ARRIVAL = dt.datetime(2026, 10, 5, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)

SAMPLE = ('{"id": 7301, "timestamp": 1790000000000, "logLevel": "warn", "message": "printer tray almost empty",'
          ' "metadata": {"requestId": "p-88", "clientIp": "192.0.2.17", "userAgent": "tray-watch/3",'
          ' "requestMethod": "PUT", "requestPath": "/trays/4", "responseStatus": 207,'
          ' "responseDuration": 12.25, "extra": {"paper": "A3"}},'
          ' "source": {"host": "cellar-2", "service": "printing", "environment": "museum",'
          ' "extra": {"floor": "minus one"}}}')


def decode(spark, *bodies):
    prepare(spark)
    rows = [(f"k{i}", "rest", "application/json", b.encode() if isinstance(b, str) else b, ARRIVAL)
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, GATEWAY_REQUESTS_SCHEMA)
    return {r["request_key"]: r for r in rest.decode_rest(df).collect()}


def body(**fields):
    import json
    base = {"message": "m", "source": {"service": "s"}}
    base.update(fields)
    return json.dumps(base)


def one(spark, text):
    return decode(spark, text)["k0"]


def test_sample_body(spark):
    r = one(spark, SAMPLE)
    assert r["error"] is None
    assert r["log_level"] == "WARN"
    assert r["response_status"] == 207
    assert r["timestamp"] == dt.datetime(2026, 9, 21, 14, 13, 20)
    assert r["attrs"] == {"paper": "A3", "floor": "minus one"}
    assert r["id"] == Decimal(7301)
    assert (r["service"], r["host"], r["environment"]) == ("printing", "cellar-2", "museum")


@pytest.mark.parametrize("text, error, detail", [
    (body(message=""), "validation failed", "message is required"),
    (body(source={"service": " "}), "validation failed", "source.service is required"),
    (body(logLevel="NOPE"), "validation failed", 'logLevel is invalid: "NOPE"'),
    (body(logLevel="WARNING"), "validation failed", 'logLevel is invalid: "WARNING"'),
    ("{", "invalid json", None),
    ("", "invalid json", None),
    ("[1]", "invalid json", None),
    (body(metadata={"responseStatus": "200"}), "invalid json", None),
    (body(id=-1), "invalid json", None),
    (body(id=1.5), "invalid json", None),
    (body(metadata={"extra": {"a": 1}}), "invalid json", None),
    (body(message="", source={"service": ""}, logLevel="NOPE"), "validation failed", "message is required"),
])
def test_rejections(spark, text, error, detail):
    r = one(spark, text)
    assert r["error"] == error
    assert r["details"] == detail


def test_level_normalisation(spark):
    got = decode(spark, body(logLevel=" warn\t"), body(logLevel=""), body())
    assert [got[k]["log_level"] for k in ("k0", "k1", "k2")] == ["WARN", "INFO", "INFO"]


def test_time_defaults_to_arrival_cut_to_millis(spark):
    got = decode(spark, body(timestamp=0), body(), body(timestamp=1))
    arrival_ms = dt.datetime(2026, 10, 5, 12, 0, 0, 123000)
    assert got["k0"]["timestamp"] == arrival_ms
    assert got["k1"]["timestamp"] == arrival_ms
    assert got["k2"]["timestamp"] == dt.datetime(1970, 1, 1, 0, 0, 0, 1000)


def test_status_wraps_and_ids_keep_full_range(spark):
    got = decode(spark, body(metadata={"responseStatus": 70000}), body(metadata={"responseStatus": -1}),
                 body(id=18446744073709551615))
    assert got["k0"]["response_status"] == 4464
    assert got["k1"]["response_status"] == 65535
    assert got["k2"]["id"] == Decimal(18446744073709551615)


def test_attribute_layering(spark):
    r = one(spark, body(source={"service": "s", "extra": {"a": "1"}}, metadata={"extra": {"a": "", "": "x"}}))
    assert r["attrs"] == {"a": ""}


def test_decoder_leniency(spark):
    text = ('{"MESSAGE": "m", "Source": {"SERVICE": "s"}, "unknown": [1, 2], "metadata": null}'
            ' trailing text')
    r = one(spark, text)
    assert r["error"] is None
    assert (r["message"], r["service"]) == ("m", "s")
    assert r["attrs"] == {}


@pytest.mark.parametrize("text, message, service", [
    ('{"message": "first", "Message": "last", "source": {"service": "s"}}', "last", "s"),
    ('{"Message": "first", "message": "last", "source": {"SERVICE": "a", "service": "b", "Service": "c"}} {"message": 1', "last", "c"),
    ('{"message": "1", "MESSAGE": "2", "message": "3", "Source": {"service": "old"}, "source": {"service": "b", "SERVICE": "new"}}', "3", "new"),
    ('{"source": {"Service": "x", "service": "y", "extra": {"A": "1", "a": "2"}}, "message": "m"}', "m", "y"),
])
def test_last_of_names_that_differ_in_case_wins(spark, text, message, service):
    r = one(spark, text)
    assert (r["error"], r["message"], r["service"]) == (None, message, service)


def test_no_metadata_gives_zero_values(spark):
    r = one(spark, body())
    assert r["error"] is None
    assert (r["response_status"], r["response_duration_ms"], r["request_path"]) == (0, 0.0, "")


def test_null_body_decodes_then_fails_validation(spark):
    r = one(spark, "null")
    assert r["error"] == "validation failed"
    assert r["details"] == "message is required"


def test_strings_are_stored_untrimmed(spark):
    r = one(spark, body(message="  padded  "))
    assert r["message"] == "  padded  "


def test_levels_upper_case_one_character_at_a_time(spark):
    got = decode(spark, body(logLevel="straße"), body(logLevel="ErRoR"))
    assert got["k0"]["details"] == 'logLevel is invalid: "STRAßE"'
    assert got["k1"]["log_level"] == "ERROR"
