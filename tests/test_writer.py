"""Repeated writes of a batch, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logframe.plans.writer import duplicate_writes
from logframe.schema import EVENT_SCHEMA
from tests.test_logtable import D1, event


def test_only_later_writes_repeat(spark):
    first, second = dt.datetime(2026, 10, 1, 11), dt.datetime(2026, 10, 1, 12)

    def written(batch, at, *events):
        return (spark.createDataFrame(list(events), EVENT_SCHEMA).withColumn("writer", F.lit("w"))
                .withColumn("batch_id", F.lit(batch).cast("bigint")).withColumn("ingested_at", F.lit(at)))

    a, b = event(D1, id_=1)[:-1], event(D1, id_=2)
    rows = (written(1, first, (*a, {"x": "1", "y": "2"}), b, b)
            .union(written(1, second, (*a, {"y": "2", "x": "1"}), b, event(D1, id_=3)))
            .union(written(2, first, b, b)).union(written(3, second, b)))
    got = [tuple(r) for r in duplicate_writes(rows).collect()]
    assert got == [("w", 1, 6, 2, 2, first, second)]
