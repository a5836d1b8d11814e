"""Replayed rejects: made-up requests, and the sample table against requests
whose senders had used the known level names."""

from __future__ import annotations

import datetime as dt
import json

from logframe import jobs
from logframe.schema import GATEWAY_REQUESTS_SCHEMA
from logframe.sources import gateway, logtable, replay
from tests.compare import rows_of_spark

ARRIVAL = dt.datetime(2026, 10, 5, 12, tzinfo=dt.timezone.utc)


def rest(key, level, message="m"):
    body = {"logLevel": level, "message": message, "source": {"service": "s"}}
    return (key, "rest", "application/json", json.dumps(body).encode(), ARRIVAL)


def otlp(key, *levels, body="m"):
    records = [{"severityText": text, "severityNumber": number, "timeUnixNano": "1790000000000000000", "body": {"stringValue": body}}
               for text, number in levels]
    resource = {"attributes": [{"key": "service.name", "value": {"stringValue": "s"}}]}
    sent = {"resourceLogs": [{"resource": resource, "scopeLogs": [{"logRecords": records}]}]}
    return (key, "otlp_http", "application/json", json.dumps(sent).encode(), ARRIVAL)


def requests(spark, rows):
    return spark.createDataFrame(rows, GATEWAY_REQUESTS_SCHEMA)


ROWS = [rest("known", "warn"), rest("renamed", " Warning "), rest("renamed", " Warning "), rest("unknown", "LOUD"),
        rest("blank", "TRACE", " "), ("broken", "rest", None, b"{", ARRIVAL),
        otlp("mixed", ("error", 0), ("trace", 21), ("", 17)), otlp("half", ("WARNING", 0), ("LOUD", 0)), otlp("fine", ("", 13))]


def recovered(spark, out):
    return sorted((r.request_key, r.record_index, r.log_level) for r in replay.read_recovered(spark, out).collect())


def test_only_unknown_levels_are_recovered(spark, scratch):
    gateway.run_ingest(requests(spark, ROWS), scratch)
    before = logtable.read_logs(spark, f"{scratch}/logs").count()
    assert replay.replay_rejects(spark, scratch) == 5
    want = [("mixed", 0, "ERROR"), ("mixed", 1, "INFO"), ("mixed", 2, "ERROR"), ("renamed", 0, "WARN"), ("renamed", 0, "WARN")]
    assert recovered(spark, scratch) == want
    left = {r.request_key: r.details for r in replay.read_still_rejected(spark, scratch).collect()}
    assert set(left) == {"unknown", "blank", "broken", "half"} and "LOUD" in left["half"] and "message" in left["blank"]
    assert replay.replay_rejects(spark, scratch) == 0 and recovered(spark, scratch) == want

    # a later batch is replayed alone, and again whole when its last step is missing
    gateway.run_ingest(requests(spark, [rest("late", "unspecified")]), scratch, "next")
    append = logtable.append_logs

    def stop(*args, **kwargs):
        append(*args, **kwargs)
        raise InterruptedError

    logtable.append_logs = stop
    try:
        replay.replay_rejects(spark, scratch)
    except InterruptedError:
        pass
    finally:
        logtable.append_logs = append
    assert replay.replay_rejects(spark, scratch) == 1
    assert recovered(spark, scratch) == sorted([*want, ("late", 0, "INFO")])
    assert logtable.read_logs(spark, f"{scratch}/logs").count() == before + 6


def test_no_names_recover_nothing(spark, scratch):
    gateway.run_ingest(requests(spark, ROWS), scratch)
    assert replay.replay_rejects(spark, scratch, {}) == 0


def test_sample_requests_as_if_sent_with_known_levels(spark, sf001):
    sent = jobs.table(spark, sf001, "gateway_requests")
    plain = gateway.ingest_requests(sent).events
    renamed = gateway.ingest_requests(sent, replay.LEVEL_NAMES).events
    got = rows_of_spark(jobs.replay_rejects(spark, sf001))
    assert got and sorted(rows_of_spark(plain) + got, key=repr) == rows_of_spark(renamed)
