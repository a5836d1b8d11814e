"""Trends kept of expired rows: repeated, rising and interrupted runs on
made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from logframe.schema import LOG_SCHEMA
from logframe.sources import logtable, rollup
from tests.compare import rows_of_spark

START = dt.datetime(2026, 10, 1, 10, 30, tzinfo=dt.timezone.utc)
DURATIONS = [0.0, -1.0, math.nan, math.inf, 1e-9, 1.0, 1.0000001, 2.0, 3.0, 4.0, 1024.0, 1024.0000001, 2.0 ** 40, 1.7e308]


def log(minutes, duration=0.0, service="s", level="INFO"):
    at = START + dt.timedelta(minutes=minutes)
    return (at, Decimal(0), level, "m", service, "", "e", "", "", "", "", "", 0, duration, {}, START + dt.timedelta(days=40))


ROWS = [log(i, d) for i, d in enumerate(DURATIONS)] + [log(40, 5.0, "t"), log(40, 5.0, "t"), log(1500, 7.0), log(3000, 8.0), log(60 * 24 * 20)]


@pytest.fixture()
def stored(spark, scratch):
    path = f"{scratch}/logs"
    for part in (ROWS[::2], ROWS[1::2]):
        logtable.import_logs(spark.createDataFrame(part, LOG_SCHEMA), path)
    return path


def after(minutes):
    return START + dt.timedelta(days=30, minutes=minutes)


def test_doublings_and_timed_rows(spark):
    trends = {(r.hour_start.hour, r.service): r for r in rollup.trends_of(rollup.hourly_sums(spark.createDataFrame(ROWS[:16], LOG_SCHEMA))).collect()}
    r = trends[10, "s"]
    assert (r.rows, r.timed, r.max_ms) == (14, 10, 1.7e308)
    assert r.latency_counts == {0: 2, 1: 2, 2: 2, 10: 1, 11: 1, 40: 1, 1024: 1}
    assert (trends[11, "t"].total_ms, trends[11, "t"].latency_counts) == (10.0, {3: 2})
    untimed = rollup.trends_of(rollup.hourly_sums(spark.createDataFrame(ROWS[:4], LOG_SCHEMA))).first()
    assert (untimed.timed, untimed.total_ms, untimed.max_ms, untimed.latency_counts) == (0, None, None, {})


def test_rising_runs_equal_one(spark, stored, scratch):
    everything = spark.createDataFrame(ROWS, LOG_SCHEMA)
    for minutes in (-5, 7, 7, 1500, 4000, 4000):
        rollup.roll_up_expired(spark, stored, f"{scratch}/kept", after(minutes))
        gone = everything.filter(everything.timestamp <= START + dt.timedelta(minutes=minutes))
        assert rows_of_spark(rollup.read_rollup(spark, f"{scratch}/kept")) == rows_of_spark(rollup.trends_of(rollup.hourly_sums(gone)))
        assert logtable.read_logs(spark, stored).count() == len(ROWS) - gone.count()
    logtable.import_logs(spark.createDataFrame([log(40, 6.0, "t")], LOG_SCHEMA), stored)  # late, for an hour rolled up before
    rollup.roll_up_expired(spark, stored, f"{scratch}/kept")
    assert {r.service: r.rows for r in rollup.read_rollup(spark, f"{scratch}/kept").collect() if r.service == "t"} == {"t": 3}


@pytest.mark.parametrize("stop_before", [True, False])
def test_interrupted_run_neither_loses_nor_doubles(spark, stored, scratch, monkeypatch, stop_before):
    publish = logtable._publish

    def stop(*args):
        if not stop_before:
            publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(logtable, "_publish", stop)
        with pytest.raises(InterruptedError):
            rollup.roll_up_expired(spark, stored, f"{scratch}/kept", after(4000))
    logtable.compact_logs(spark, stored)
    rollup.roll_up_expired(spark, stored, f"{scratch}/kept", after(4000))
    kept = sum(r.rows for r in rollup.read_rollup(spark, f"{scratch}/kept").collect())
    assert (kept, logtable.read_logs(spark, stored).count()) == (len(ROWS) - 1, 1)


def test_another_writer_in_between_stops_the_run(spark, stored, scratch):
    def archive(rows):
        logtable.compact_logs(spark, stored)
        return "rollup-x"

    with pytest.raises(logtable.Conflict):
        logtable.expire_logs(spark, stored, after(4000), archive=archive)
    assert logtable.read_logs(spark, stored).count() == len(ROWS)


def test_empty_table(spark, scratch):
    rollup.roll_up_expired(spark, f"{scratch}/none", f"{scratch}/kept")
    assert rollup.read_rollup(spark, f"{scratch}/kept").count() == 0
