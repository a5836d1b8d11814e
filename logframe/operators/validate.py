"""Event validation: the first failed check names the error.

Checks run in a fixed order: blank message, blank service, an unknown
non-empty level, and a missing or zero timestamp. Trimming is only for the
check; the stored values are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions.levels import is_valid_level
from logframe.operators.rows import keep
from logframe.functions.text import quote_escaped, is_blank
from logframe.functions.times import is_zero_time

MESSAGE_REQUIRED = "message is required"
SERVICE_REQUIRED = "source.service is required"
TIMESTAMP_REQUIRED = "timestamp is required"
LEVEL_INVALID = "logLevel is invalid: "


def validation_error(message: Column, service: Column, log_level: Column,
                     timestamp: Column) -> Column:
    """The first failing check's message, or NULL for a valid event."""
    level = F.coalesce(log_level, F.lit(""))
    return (F.when(is_blank(F.coalesce(message, F.lit(""))), F.lit(MESSAGE_REQUIRED))
            .when(is_blank(F.coalesce(service, F.lit(""))), F.lit(SERVICE_REQUIRED))
            .when((level != "") & ~is_valid_level(level),
                  F.concat(F.lit(LEVEL_INVALID), quote_escaped(level)))
            .when(is_zero_time(timestamp), F.lit(TIMESTAMP_REQUIRED)))


def event_error(df: DataFrame | None = None) -> Column:
    """The validation error of the event columns of the frame in scope."""
    return validation_error(F.col("message"), F.col("service"), F.col("log_level"), F.col("timestamp"))


def label_events(df: DataFrame, column: str = "error") -> DataFrame:
    """Every row with one more column: its validation error or NULL."""
    return df.withColumn(column, event_error(df))


def validate_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejects); rejects carry an ``error`` column.

    Both outputs come from one labelled plan; callers that write both should
    persist or write the labelled frame once (see :func:`label_events`).
    """
    labelled = label_events(df)
    valid = keep(labelled, F.col("error").isNull()).drop("error")
    rejects = keep(labelled, F.col("error").isNotNull())
    return valid, rejects
