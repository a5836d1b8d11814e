"""Every log-table job against its SQL restatement, run by DuckDB."""

from __future__ import annotations

import pytest

from logframe import jobs
from logframe.plans.reference_sql import MESSAGE_PATTERNS, QUERIES, ROWS_WITHOUT_ATTRS
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, sf001, name):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    want = rows_of_duck(duck(sf001), QUERIES[name])
    ok, why = same_rows(got, want)
    assert ok, why


@pytest.mark.parametrize("name", sorted(ROWS_WITHOUT_ATTRS))
def test_row_job_matches_sql(spark, sf001, name):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001).drop("attrs"))
    want = rows_of_duck(duck(sf001), ROWS_WITHOUT_ATTRS[name])
    ok, why = same_rows(got, want)
    assert ok, why


def test_message_patterns_match_sql(spark, sf001):
    patterns = jobs.message_patterns(spark, sf001)
    ok, why = same_rows(rows_of_spark(patterns.drop("example")), rows_of_duck(duck(sf001), MESSAGE_PATTERNS))
    assert ok, why
    # every example is a message of its level
    messages = jobs.table(spark, sf001, "logs").selectExpr("log_level", "message as example")
    assert patterns.join(messages, ["log_level", "example"], "left_anti").count() == 0
