"""Removal of repeated writes, against a dictionary of events in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest

from logframe import jobs
from logframe.schema import EVENT_COLUMNS, LOG_COLUMNS, LOG_SCHEMA
from logframe.sources import logtable
from logframe.sources.dedup import deduplicate_logs
from logframe.sources.fs import Files


def event_of(row) -> tuple:
    values = [("nan" if isinstance(v, float) and math.isnan(v) else v) for v in (row[c] for c in EVENT_COLUMNS[:-1])]
    return (*values, tuple(sorted(row["attrs"].items())))


def first_writes(rows) -> Counter:
    first = {}
    for r in rows:
        first[event_of(r)] = min(first.get(event_of(r), r["ingested_at"]), r["ingested_at"])
    return Counter((event_of(r), r["ingested_at"]) for r in rows if r["ingested_at"] == first[event_of(r)])


def test_sample_table_keeps_first_writes(spark, sf001):
    before = jobs.table(spark, sf001, "logs").collect()
    after = jobs.logs_deduplication(spark, sf001).collect()
    assert Counter((event_of(r), r["ingested_at"]) for r in after) == first_writes(before)
    assert len(after) < len(before)


@pytest.fixture()
def repeated(spark, scratch):
    at = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)

    def row(day, message, written, duration=0.0, attrs=None, ident=0):
        return (at + dt.timedelta(days=day), Decimal(ident), "INFO", message, "s", "", "", "", "", "", "", "", 0, duration,
                attrs or {}, at + dt.timedelta(days=9, seconds=written))

    rows = [row(0, "a", 1), row(0, "a", 1), row(0, "a", 2), row(0, "A", 3), row(0, "a ", 3), row(0, "a", 3, ident=1),
            row(1, "n", 1, math.nan), row(1, "n", 5, math.nan), row(1, "m", 5, attrs={"x": "1", "y": "2"}),
            row(1, "m", 6, attrs={"y": "2", "x": "1"}), row(1, "m", 7, attrs={"x": "1"}), row(2, "alone", 1), row(2, "alone", 1)]
    path = f"{scratch}/logs"
    for part in (rows[::2], rows[1::2]):
        logtable.import_logs(spark.createDataFrame(part, LOG_SCHEMA), path)
    return path


def test_only_days_with_repeats_are_rewritten(spark, repeated):
    files = Files(spark)
    untouched = files.list_dirs(f"{repeated}/day=2026-10-03")
    before = logtable.read_logs(spark, repeated)
    want, versions = first_writes(before.collect()), len(files.list_files(f"{repeated}/_versions"))
    assert deduplicate_logs(spark, repeated) == ["2026-10-01", "2026-10-02"]
    after = logtable.read_logs(spark, repeated)
    assert after.columns == LOG_COLUMNS
    assert Counter((event_of(r), r["ingested_at"]) for r in after.collect()) == want
    assert files.list_dirs(f"{repeated}/day=2026-10-03") == untouched
    assert len(files.list_files(f"{repeated}/_versions")) == versions + 1  # one step for all days
    assert before.count() == 13  # a reader of the earlier version keeps its rows
    assert deduplicate_logs(spark, repeated) == []
    assert logtable.read_logs(spark, repeated).count() == sum(want.values())


def test_an_absent_table_has_no_repeats(spark, scratch):
    assert deduplicate_logs(spark, f"{scratch}/none") == []
