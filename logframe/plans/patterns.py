"""Message patterns: what log messages have in common when numbers and ids are
left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions.text import trim_unicode

# A whole run of ASCII letters and digits with a digit in it. The look-behind
# lets a match start at a run's first character only, which keeps long runs of
# letters from being tried at every position.
_ID = "(?<![0-9A-Za-z])[A-Za-z]*+[0-9][0-9A-Za-z]*+"


def message_pattern(message: Column) -> Column:
    """The message's first line with every number or id as '#'."""
    return F.regexp_replace(F.substring_index(trim_unicode(message), "\n", 1), _ID, "#")


def message_patterns(logs: DataFrame) -> DataFrame:
    """One row per level and pattern: its rows, the number of services that log
    it, its first and last time, and one whole message as an example."""
    per_service = (logs.withColumn("pattern", message_pattern(F.col("message"))).groupBy("log_level", "pattern", "service")
                   .agg(F.count("*").alias("rows"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                        F.any_value("message").alias("example")))
    return per_service.groupBy("log_level", "pattern").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("services"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.any_value("example").alias("example"))
