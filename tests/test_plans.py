"""Physical plans: column pruning, pushed filters and no Python on the
JSON paths."""

from __future__ import annotations

from logframe import jobs
from logframe.plans import panels
from logframe.sources import rest, wire


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panels_read_only_their_columns(spark, sf001):
    text = plan(panels.top_services(jobs.table(spark, sf001, "logs")))
    assert "ReadSchema: struct<service:string>" in text
    text = plan(panels.http_status_counts(jobs.table(spark, sf001, "logs")))
    assert "GreaterThan(response_status,0)" in text


def test_json_paths_have_no_python(spark, sf001):
    messages = jobs.table(spark, sf001, "topic_messages")
    requests = jobs.table(spark, sf001, "gateway_requests")
    for df in (wire.decode_events(messages)[0], rest.ingest_rest(requests)):
        assert "Python" not in plan(df)


def test_registered_views(spark, sf001):
    assert "logs" in jobs.register_tables(spark, sf001)
    assert spark.sql("SELECT count(*) AS n FROM logs").first()["n"] == jobs.table(spark, sf001, "logs").count()


def test_each_request_is_judged_once_to_count_rejects(spark, sf001):
    text = plan(jobs.rejects_by_reason(spark, sf001))
    assert text.count("ArrowEvalPython [") == 1


def test_records_are_built_once_to_flatten_requests(spark, sf001):
    text = plan(jobs.flatten_otlp(spark, sf001))
    assert "Filter (size(" not in text
