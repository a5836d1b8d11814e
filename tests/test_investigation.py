"""Incidents, request timelines, message patterns and batch reconciliation on
small made-up rows, against plain Python where the rule is an order."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logframe.plans.anomalies import volume_anomalies
from logframe.plans.incidents import error_incidents
from logframe.plans.patterns import message_patterns
from logframe.plans.timelines import request_timelines
from logframe.plans.upstreams import failing_upstreams
from logframe.plans.writer import batch_reconciliation
from logframe.schema import BATCH_ROWS_SCHEMA, LOG_SCHEMA, WRITE_AUDIT_SCHEMA

NIGHT = dt.datetime(2026, 10, 5, 23, 50, tzinfo=dt.timezone.utc)


def log(seconds=0.0, service="api", level="ERROR", host="h1", message="m", request_id="", attrs=None, written=0):
    return (NIGHT + dt.timedelta(seconds=seconds), Decimal(0), level, message, service, host, "", request_id, "", "", "", "", 0, 0.0,
            attrs or {}, NIGHT + dt.timedelta(days=1, seconds=written))


def logs(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA).repartition(3)


def naive(row):
    return tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in row)


def walk(rows, gap):
    """Incidents from one pass over each service's sorted errors."""
    out = []
    for service in {r[4] for r in rows}:
        run = []
        for r in sorted((r for r in rows if r[4] == service and r[2] in ("ERROR", "FATAL")), key=lambda r: r[0]):
            if run and r[0] - run[-1][0] >= gap:
                out.append(run)
                run = []
            run.append(r)
        out += [run] if run else []
    return sorted((r[0][4], r[0][0], r[-1][0], len(r), sum(x[2] == "FATAL" for x in r), len({x[5] for x in r} - {""})) for r in out)


def test_incidents_match_a_sorted_walk(spark):
    rng = random.Random(1)
    rows = [log(rng.choice([0, 1, 599.999999, 600, 600.000001]) + 600 * rng.randrange(60), rng.choice(["busy"] * 8 + ["b", "B ", ""]),
                rng.choice(["ERROR", "FATAL", "INFO", "error"]), rng.choice(["", "h1", "h2"])) for _ in range(400)]
    rows += [rows[0], rows[0], log(-2_000_000_000, "old")]
    for gap in (dt.timedelta(minutes=10), dt.timedelta(minutes=25), dt.timedelta(seconds=1)):
        assert sorted(map(naive, error_incidents(logs(spark, rows), gap).collect())) == walk(rows, gap)


def test_a_gap_of_ten_minutes_opens_an_incident(spark):
    rows = [log(0), log(599), log(1199), log(1798.999999)]  # the third comes exactly 600 s after the second
    found = sorted(map(naive, error_incidents(logs(spark, rows)).collect()))
    assert [(r[1] - NIGHT, r[2] - NIGHT, r[3]) for r in found] == [
        (dt.timedelta(0), dt.timedelta(seconds=599), 2), (dt.timedelta(seconds=1199), dt.timedelta(seconds=1798.999999), 2)]
    assert found[1][1].day == 6  # over midnight
    assert error_incidents(logs(spark, [])).count() == 0
    with pytest.raises(ValueError):
        error_incidents(logs(spark, []), dt.timedelta(0))


def test_timelines_order_services_by_first_sight(spark):
    rows = [log(2, "b", "INFO", request_id="r"), log(1, "z", "INFO", request_id="r"), log(2, "a", "FATAL", request_id="r"),
            log(9.0019, "b", "ERROR", request_id="r"), log(2, "É", "ERROR", request_id="r"), log(5, "x", request_id=""),
            log(3, "only", "INFO", request_id="R")]
    once = {r.request_id: r for r in request_timelines(logs(spark, rows)).collect()}
    r = once["r"]
    assert (r.rows, r.errors, r.elapsed_ms, r.services, r.failed_service) == (5, 3, 8001, ["z", "a", "b", "É"], "a")
    assert once["R"].failed_service is None and once["R"].elapsed_ms == 0 and len(once) == 2
    twice = {r.request_id: r for r in request_timelines(logs(spark, rows + rows)).collect()}
    changed = {c for c in r.asDict() if r[c] != twice["r"][c]}
    assert changed == {"rows", "errors"}


@pytest.mark.parametrize("message,pattern", [
    ("job job-3fa2 took 12.5ms", "job job-# took #.#"), ("", ""), ("  \n ", ""), ("\n first 1\nsecond 2", "first #"),
    ("Zeit é9 ü 7", "Zeit é# ü #"), ("a" * 9000, "a" * 9000), ("x" * 9000 + "1", "#"), ("٣ items", "٣ items"), ("a_1b\r\nc", "a_#\r")])
def test_patterns(spark, message, pattern):
    row = message_patterns(logs(spark, [log(0, message=message), log(5, "other", message=message)])).first()
    assert (row.pattern, row.rows, row.services, row.example) == (pattern, 2, 2, message)


def test_all_states_of_a_batch(spark):
    def audit(batch, written, failed=False, writer="w"):
        return (batch, writer, "t", NIGHT, written, 0, written, 1, failed, None)

    twice = {"a": "1", "b": "2"}
    stored = [(1, "w", *log(1)), (1, "w", *log(1)), (1, "w", *log(1, written=9)),  # written again later
              (2, "w", *log(2, attrs=twice)), (2, "w", *log(2, attrs=dict(reversed(twice.items())), written=5)),
              (3, "w", *log(3)), (4, "w", *log(4)), (1, "v", *log(1))]
    audits = [audit(1, 2), audit(1, 2), audit(2, 5), audit(2, 9, True), audit(3, 4, True), audit(5, 0), audit(6, 1)]
    rows = spark.createDataFrame(stored, BATCH_ROWS_SCHEMA)
    got = {(r.writer, r.batch_id): tuple(r)[2:] for r in batch_reconciliation(spark.createDataFrame(audits, WRITE_AUDIT_SCHEMA), rows).collect()}
    assert got == {("w", 1): (2, 2, 1, "complete"), ("w", 2): (5, 1, 1, "short"), ("w", 3): (0, 1, 0, "surplus"),
                   ("w", 4): (None, 1, 0, "unaudited"), ("v", 1): (None, 1, 0, "unaudited"), ("w", 5): (0, 0, 0, "complete"),
                   ("w", 6): (1, 0, 0, "short")}
    assert sum(s + r for _, s, r, _ in got.values()) == rows.agg(F.count("*")).first()[0]


def test_upstreams_are_named_whole(spark):
    names = ["api", "auth", "auth-db", " auth ", "Billing Core", "支付", "支付 api", r"a\Eb", "*", ""]
    rows = [log(0, n, "INFO") for n in names]
    rows += [log(1, "api", message=m) for m in (
        "auth: auth failed", "auth-db is down", "auth_db preauth auth2", "no Billing Core, no Billing core", "xBilling Core",
        r"call of a\Eb failed", "连接支付失败", "api itself", "支付 api", "5*3 and 5 * 3", "")]
    rows += [log(2, "auth ", "FATAL", message="(auth) and api"), log(3, "x", "INFO", message="auth"), log(601, "", message="auth")]
    got = {(r.hour_start.minute, r.hour_start.hour, r.upstream): tuple(r)[2:] for r in failing_upstreams(logs(spark, rows)).collect()}
    assert got == {(0, 23, "auth"): (1, 1, 1), (0, 23, "auth-db"): (1, 1, 0), (0, 23, "Billing Core"): (1, 1, 0), (0, 23, r"a\Eb"): (1, 1, 0),
                   (0, 23, "支付"): (2, 1, 0), (0, 23, "支付 api"): (1, 1, 0), (0, 23, "*"): (1, 1, 0), (0, 23, "api"): (1, 1, 11),
                   (0, 0, "auth"): (1, 1, 0)}
    assert failing_upstreams(logs(spark, [])).count() == 0


def usual(rows, as_of):
    """Unusual hours from a walk over every hour of each service."""
    hour, out = dt.timedelta(hours=1), set()
    for service in {r[4] for r in rows}:
        times = [r[0] for r in rows if r[4] == service]
        counts = Counter(t.replace(minute=0, second=0, microsecond=0) for t in times)
        at = min(counts)
        while at + hour <= as_of:
            expected = sorted(counts[at - dt.timedelta(days=d)] for d in range(1, 8))[3]
            if at >= min(times) + dt.timedelta(days=7) and (counts[at] - expected) ** 2 > 9 * (expected + 1):
                out.add((service, at, counts[at], expected, "surge" if counts[at] > expected else "drop"))
            at += hour
    return out


def test_unusual_hours_match_a_walk(spark):
    rng = random.Random(2)
    rows = [log(day * 86400 + rng.choice([0, 599, 600, 4000]), service) for day in range(20) for service, n in (("steady", 60), ("new", 45))
            for _ in range(n * (5 if rng.random() < 0.1 else 1)) if (service, day) not in {("steady", 12), ("new", 1)} and day < 17]
    rows += [log(18 * 86400, "burst")] * 3 + [log(0, "burst")] + [log(9 * 86400, "burst")] * 4
    for days in (16, 30):
        as_of = NIGHT + dt.timedelta(days=days)
        found = {naive(r) for r in volume_anomalies(logs(spark, rows), as_of).collect()}
        assert found == usual(rows, as_of) and {r[4] for r in found} == {"surge", "drop"}
    assert volume_anomalies(logs(spark, [])).count() == 0
