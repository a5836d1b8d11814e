"""The stored log table: append, scan, retention and compaction.

Events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logframe.schema import EVENT_SCHEMA
from logframe.sources import logtable


def event(ts, message="m", service="s", level="INFO", id_=0):
    from decimal import Decimal
    return (ts, Decimal(id_), level, message, service, "", "", "", "", "", "", "", 0, 0.0, {})


def frame(spark, *events):
    return spark.createDataFrame(list(events), EVENT_SCHEMA)


D1 = dt.datetime(2026, 10, 1, 10, 0, 0)
D2 = dt.datetime(2026, 10, 2, 23, 59, 59, 500000)


def test_append_keeps_repeats_and_partitions_by_day(spark, scratch):
    path = os.path.join(scratch, "logs")
    n = logtable.append_logs(frame(spark, event(D1, id_=7), event(D1, id_=7), event(D2)), path)
    assert n == 3
    stored = logtable.read_stored(spark, path)
    assert stored.count() == 3
    days = sorted(r["day"].isoformat() for r in stored.select("day").distinct().collect())
    assert days == ["2026-10-01", "2026-10-02"]
    assert stored.select(F.countDistinct("ingested_at")).first()[0] == 1


def test_invalid_event_fails_the_whole_batch(spark, scratch):
    path = os.path.join(scratch, "logs")
    logtable.append_logs(frame(spark, event(D1)), path)
    with pytest.raises(logtable.InvalidBatch):
        logtable.append_logs(frame(spark, event(D1), event(D1, message="")), path)
    assert logtable.read_logs(spark, path).count() == 1


def test_empty_batch_creates_nothing(spark, scratch):
    path = os.path.join(scratch, "logs")
    assert logtable.append_logs(frame(spark), path) == 0
    assert not os.path.exists(path)


def test_replayed_batch_replaces_itself(spark, scratch):
    path = os.path.join(scratch, "logs")
    batch = frame(spark, event(D1), event(D2))
    logtable.append_logs(batch, path, batch_id="b-1")
    logtable.append_logs(batch, path, batch_id="b-1")
    assert logtable.read_logs(spark, path).count() == 2


def test_scan_reads_only_the_days_of_the_range(spark, scratch):
    path = os.path.join(scratch, "logs")
    logtable.append_logs(frame(spark, event(D1), event(D2)), path)
    scanned = logtable.scan_logs(spark, path, as_of=dt.datetime(2026, 10, 1, 10, 30))
    assert scanned.count() == 1
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_retention_boundary(spark, scratch):
    path = os.path.join(scratch, "logs")
    as_of = dt.datetime(2026, 11, 1, 10, 0, 0)
    edge = as_of - dt.timedelta(days=30)
    logtable.append_logs(frame(spark, event(D1 - dt.timedelta(days=3)), event(edge + dt.timedelta(milliseconds=999)),
                               event(edge + dt.timedelta(seconds=1)), event(as_of)), path)
    logtable.expire_logs(spark, path, as_of)
    kept = sorted(r["timestamp"] for r in logtable.read_logs(spark, path).collect())
    assert kept == [edge + dt.timedelta(seconds=1), as_of]
    logtable.expire_logs(spark, path, as_of)
    assert logtable.read_logs(spark, path).count() == 2


def test_compaction_keeps_every_row_in_order(spark, scratch):
    path = os.path.join(scratch, "logs")
    for i in range(3):
        logtable.append_logs(frame(spark, event(D1, service=f"s{2 - i}", id_=i), event(D1, service="s0", id_=i)), path)
    before = sorted(map(tuple, logtable.read_logs(spark, path).drop("attrs").collect()))
    logtable.compact_logs(spark, path)
    after = logtable.read_stored(spark, path)
    assert sorted(map(tuple, after.select(*[c for c in after.columns if c not in ("attrs", "day", "batch", "request_key", "record_index")]).collect())) == before
    day_dir = os.path.join(path, "day=2026-10-01")
    withdrawn = logtable.unused_folders(spark, path)
    batches = [d for d in os.listdir(day_dir) if d.startswith("batch=") and f"day=2026-10-01/{d}" not in withdrawn]
    assert len(batches) == 1
    rows = spark.read.parquet(os.path.join(day_dir, batches[0])).collect()
    keys = [(r["service"], r["timestamp"], r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_append_during_compaction_and_expiry_stays(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "logs")
    logtable.append_logs(frame(spark, event(D1, id_=1)), path)
    publish, late = logtable._exchange, iter([2, 3])

    def interrupted(*args):
        logtable.append_logs(frame(spark, event(D1, id_=next(late))), path)
        publish(*args)

    monkeypatch.setattr(logtable, "_exchange", interrupted)
    logtable.compact_logs(spark, path)
    assert logtable.read_logs(spark, path).count() == 2
    logtable.expire_logs(spark, path, D1 + dt.timedelta(days=30, seconds=5))
    assert [int(r["id"]) for r in logtable.read_logs(spark, path).collect()] == [3]


def test_crash_before_publishing_changes_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "logs")
    logtable.append_logs(frame(spark, event(D1), event(D2)), path)
    monkeypatch.setattr(logtable, "_publish", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
    for job in (lambda: logtable.compact_logs(spark, path), lambda: logtable.append_logs(frame(spark, event(D1)), path)):
        with pytest.raises(KeyboardInterrupt):
            job()
        assert logtable.read_logs(spark, path).count() == 2
    assert len(logtable.unused_folders(spark, path)) == 1


def test_batches_written_again(spark, scratch):
    path = os.path.join(scratch, "logs")
    logtable.append_logs(frame(spark, event(D1), event(D2)), path, batch_id="b")
    logtable.append_logs(frame(spark, event(D1)), path, batch_id="b")
    assert logtable.read_logs(spark, path).count() == 1
    logtable.compact_logs(spark, path)
    logtable.append_logs(frame(spark, event(D1)), path, batch_id="b")
    assert logtable.read_logs(spark, path).count() == 1


def test_compaction_keeps_where_events_came_from(spark, scratch):
    path = os.path.join(scratch, "logs")
    marked = frame(spark, event(D1)).withColumn("request_key", F.lit("k")).withColumn("record_index", F.lit(3))
    logtable.append_logs(marked, path)
    logtable.compact_logs(spark, path)
    row = logtable.read_stored(spark, path).first()
    assert (row["request_key"], row["record_index"]) == ("k", 3)


def test_far_future_events_survive_upkeep(spark, scratch):
    path = os.path.join(scratch, "logs")
    far = frame(spark, event(D1)).withColumn("timestamp", F.timestamp_micros(F.lit(316_530_000_000_000_000)))
    logtable.append_logs(far.union(frame(spark, event(D1))), path)
    logtable.expire_logs(spark, path, dt.datetime(2027, 1, 1))
    assert logtable.read_logs(spark, path).select(F.year("timestamp")).first()[0] == 12000
    assert logtable.scan_logs(spark, path, start=0, end=2**62).count() == 1
