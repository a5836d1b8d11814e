"""Alerts on saved views: made-up rows in any portions against a walk over every
minute, and notices that are given once."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from logframe.schema import DASHBOARD_VIEWS_SCHEMA, LOG_SCHEMA
from logframe.streaming import alerts

START = dt.datetime(2026, 10, 5, 23, 30, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def view(ident, services=None, hours=6):
    return (ident, "v", services, None, None, None, None, None, None, START, START + dt.timedelta(hours=hours))


def log(minutes, level, service="a", written=None):
    at = START + minutes * MINUTE
    return (at, Decimal(0), level, "m", service, "", "", "", "", "", "", "", 0, 0.0, {}, START + (minutes if written is None else written) * MINUTE)


def walk(rows, services):
    """Alerts from judging one minute after the other."""
    rows = [r for r in rows if START <= r[0] < START + dt.timedelta(hours=6) and (services is None or r[4] in services)]
    out, run = [], []
    for i in range(400):
        m = START + i * MINUTE
        levels = [r[2] for r in rows if m - 10 * MINUTE <= r[0] < m]
        rate = 100.0 * sum(x in ("ERROR", "FATAL") for x in levels) / len(levels) if levels else 0.0
        if rate > 20:
            run.append((m, rate))
            continue
        if len(run) >= 5:
            out.append((run[0][0], m, max(r for _, r in run)))
        run = []
    return out


def utc(at):
    return at.replace(tzinfo=dt.timezone.utc)


def found(df):
    return sorted((r.view_id, utc(r.started_at), utc(r.ended_at), r.peak_pct) for r in df.collect())


VIEWS = [view(1), view(2, ["a"]), view(3, ["b"]), view(4, []), view(5, hours=0)]


def test_any_portions_give_the_alerts_of_a_walk(spark, scratch):
    rng = random.Random(3)
    rows = [log(i + rng.choice([0, 0.5, 0.999]), "FATAL" if rng.random() < (0.6 if i // 25 % 3 == 1 else 0.08) else rng.choice(["INFO", "error"]),
                rng.choice("aab")) for i in range(300) for _ in range(rng.choice([0, 1, 3]))]
    rows += [log(340, "ERROR", "b"), log(-1, "ERROR"), log(360, "ERROR")]
    views = spark.createDataFrame(VIEWS, DASHBOARD_VIEWS_SCHEMA)
    want = sorted((v[0], *alert) for v in VIEWS[:3] for alert in walk(rows, v[2]))
    assert len(want) > 5
    assert found(alerts.alerts_of(alerts.minute_counts(spark.createDataFrame(rows, LOG_SCHEMA), views))) == want
    rng.shuffle(rows)
    for portion in range(3):  # each file is a batch of its own; the stream stops and goes on
        spark.createDataFrame(rows[portion::3], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/logs")
        alerts.run_alerts_stream(spark, f"{scratch}/logs", views, f"{scratch}/out")
    assert found(alerts.read_alerts(spark, f"{scratch}/out")) == want


def notices(spark, out):
    return sorted((r.kind, (utc(r.at) - START) // MINUTE) for r in alerts.read_notices(spark, out).collect())


def test_notices_come_once_and_in_time(spark, scratch):
    views = spark.createDataFrame([view(1)], DASHBOARD_VIEWS_SCHEMA)

    def feed(batch_id, *rows):
        alerts.update_batch(spark.createDataFrame(list(rows), LOG_SCHEMA), batch_id, views, scratch)

    feed(0, log(0, "ERROR"), log(4, "ERROR"))
    assert notices(spark, scratch) == []  # breached from minute 1, but not yet for five minutes
    feed(1, log(5, "ERROR"))
    for _ in range(2):  # the second time is a replay of the same batch
        feed(2, log(6, "ERROR"))
        assert notices(spark, scratch) == [("started", 1)]
    feed(3, log(30, "INFO"))
    assert notices(spark, scratch) == [("ended", 17), ("started", 1)]
    feed(4, log(40, "INFO"))
    feed(5)
    assert notices(spark, scratch) == [("ended", 17), ("started", 1)]
    feed(6, log(16, "ERROR", written=41))  # late: the alert lasted longer
    assert notices(spark, scratch) == [("ended", 17), ("ended", 27), ("started", 1)]
    assert [(a[1] - START) // MINUTE for a in found(alerts.read_alerts(spark, scratch))] == [1]
