"""Event-time conversion and bucketing, all in UTC and integer arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch value whose microseconds still fit a Spark timestamp.
_MAX_MILLIS = 9223372036854775
TWO_POW_63 = 9223372036854775808
# Microseconds from the epoch to 0001-01-01 00:00:00 UTC, the zero time.
ZERO_TIME_MICROS = -62135596800000000


def cut_to_millis(ts: Column) -> Column:
    """Truncate a timestamp down to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def millis_to_time(ms: Column, arrival: Column) -> Column:
    """Epoch milliseconds to a timestamp; 0 or NULL means the arrival time,
    cut to milliseconds; values beyond the timestamp range give NULL."""
    return (F.when(ms.isNull() | (ms == 0), cut_to_millis(arrival))
            .when(ms <= _MAX_MILLIS, F.timestamp_millis(ms.cast("bigint"))))


def nanos_to_time(ns: Column, arrival: Column) -> Column:
    """Epoch nanoseconds (unsigned) to a timestamp cut to milliseconds; 0
    means the arrival time; 2^63 or more gives NULL."""
    return (F.when(ns.isNull() | (ns == 0), cut_to_millis(arrival))
            .when(ns < F.lit(Decimal(TWO_POW_63)).cast("decimal(20,0)"),
                  F.timestamp_millis(F.floor(ns / F.lit(1000000)).cast("bigint"))))


def bucket_start(ts: Column, seconds: int = 60) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` counted from the epoch."""
    width = int(seconds) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


_DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_clock(ts: Column) -> tuple[Column, Column, Column, Column, Column]:
    """(date text, hour, minute, second, microsecond) of a timestamp in UTC,
    by integer arithmetic, so no session time zone is involved."""
    micros = F.unix_micros(ts)
    rem = F.pmod(micros, F.lit(_DAY_MICROS))
    return (utc_day(ts).cast("string"), (rem / 3_600_000_000).cast("int"),
            F.pmod((rem / 60_000_000).cast("bigint"), F.lit(60)),
            F.pmod((rem / 1_000_000).cast("bigint"), F.lit(60)),
            F.pmod(rem, F.lit(1_000_000)))


def is_zero_time(ts: Column) -> Column:
    """NULL or the zero time 0001-01-01 00:00:00."""
    return ts.isNull() | (F.unix_micros(ts) == F.lit(ZERO_TIME_MICROS))


def viewer_time_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' in UTC."""
    day, h, m, s, us = utc_clock(ts)
    return F.format_string("%s %02d:%02d:%02d.%03d", day, h, m, s, (us / 1000).cast("int"))


def as_utc(value) -> dt.datetime:
    """A time as an aware UTC datetime; naive values and ISO text are taken as UTC."""
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        out = dt.datetime.fromisoformat(str(value))
    if out.tzinfo is None:
        return out.replace(tzinfo=dt.timezone.utc)
    return out.astimezone(dt.timezone.utc)


def expires(ts: Column, as_of, days: int = 30) -> Column:
    """Retention: a row expires when its time cut down to whole seconds,
    plus ``days`` days, is at or before ``as_of``."""
    limit = F.lit(as_utc(as_of) - dt.timedelta(days=days))
    return F.date_trunc("second", ts) <= limit
