"""Throughput figures and their record."""

from __future__ import annotations

import os

from logframe import jobs
from logframe.plans import throughput
from logframe.session import checkpoint_root
from tests.compare import rows_of_spark


def test_every_format_is_measured_and_kept(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = {r.format: r for r in jobs.ingest_throughput(spark, tables).collect()}
    assert list(rows) == ["rest", "otlp_json", "otlp_protobuf"]
    for name, r in rows.items():
        assert r.events == getattr(jobs, f"ingest_{name}")(spark, tables).count()
        assert r.seconds > 0 and abs(r.events_per_second * r.seconds - r.events) < 1e-6
    assert sum(r.requests for r in rows.values()) == jobs.table(spark, tables, "gateway_requests").count()
    path = f"{checkpoint_root(spark)}/ingest-throughput"
    kept = throughput.read_record(spark, path).where("scale = 'sf0.001'").select("format", "events")
    assert rows_of_spark(kept) == sorted((r.format, r.events) for r in rows.values())


def test_a_new_run_leaves_other_scales(spark, scratch):
    figures = lambda events: spark.createDataFrame([("rest", 9, events, 1.0, float(events))], throughput.FIGURES)
    for scale, events in (("small", 1), ("large", 2), ("small", 3)):
        throughput.record(figures(events), scratch, scale)
    assert rows_of_spark(throughput.read_record(spark, scratch).select("scale", "events")) == [("large", 2), ("small", 3)]


def test_no_requests_give_three_rows(spark, scratch):
    empty = spark.createDataFrame([], jobs.schema.GATEWAY_REQUESTS_SCHEMA)
    assert [(r.requests, r.events) for r in throughput.measure_ingest(lambda: empty).collect()] == [(0, 0)] * 3
