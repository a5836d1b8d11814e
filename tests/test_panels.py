"""Dashboard panels on five rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from logframe.plans import panels
from logframe.schema import LOG_SCHEMA

SEED = [("FATAL", 508, 1000.0, "garden", "/pump"), ("INFO", 204, 10.0, "lifts", "/doors/1"),
        ("WARN", 429, 30.0, "lifts", "/doors/2"), ("INFO", 304, 20.0, "printing", "/trays"),
        ("ERROR", 503, 40.0, "printing", "/trays")]


@pytest.fixture()
def seed(spark):
    t = dt.datetime(2026, 10, 1, 12, 0, 30)
    rows = [(t + dt.timedelta(seconds=i), Decimal(i), level, f"m{i}", service, "localhost", "dev", "", "", "",
             "GET", path, status, duration, {}, t) for i, (level, status, duration, service, path) in enumerate(SEED)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_stat_row(seed):
    r = panels.dashboard_overview(seed).first()
    assert (r["total"], r["errors"], r["services"]) == (5, 2, 3)
    assert r["error_rate_pct"] == pytest.approx(40.0)
    assert r["p95_ms"] == pytest.approx(808.0)


def test_latency_percentiles(seed):
    [r] = panels.latency_percentiles(seed).collect()
    assert (r["p50_ms"], r["p95_ms"], r["p99_ms"]) == pytest.approx((30.0, 808.0, 961.6))


def test_empty_input(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    r = panels.dashboard_overview(empty).first()
    assert (r["total"], r["errors"], r["error_rate_pct"], r["p95_ms"], r["services"]) == (0, 0, 0.0, None, 0)


def test_rankings(seed):
    top = [(r["rank"], r["service"], r["rows"]) for r in panels.top_services(seed).orderBy("rank").collect()]
    assert top == [(1, "lifts", 2), (2, "printing", 2), (3, "garden", 1)]
    slow = [r["request_path"] for r in panels.slowest_paths(seed).orderBy("rank").collect()]
    assert slow[0] == "/pump"
    assert panels.distinct_statuses(seed).first()["statuses"] == 5
