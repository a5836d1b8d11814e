"""Upstreams: the services that other services' error messages name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions.levels import ERROR_LEVELS
from logframe.functions.text import trim_unicode
from logframe.functions.times import bucket_start

# Names of at most this many bytes in all are sent to every task.
BROADCAST_BYTES = 8 * 1024 * 1024

_WORD = "[0-9A-Za-z_-]"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD}++"), 0)


def _names(services: DataFrame) -> DataFrame:
    """Each service name with the part it is looked up by: its longest word, or
    its first character when it has none."""
    longest = F.array_max(F.transform(_words(F.col("upstream")), lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
    names = services.select(trim_unicode(F.col("service")).alias("upstream")).filter(F.col("upstream") != "").distinct()
    names = names.withColumn("part", F.coalesce(longest, F.substring("upstream", 1, 1)))
    size = names.agg(F.sum(F.octet_length("upstream") + F.octet_length("part"))).first()[0]
    return F.broadcast(names) if (size or 0) <= BROADCAST_BYTES else names


def _holds_name() -> Column:
    """True when the message holds the name with no word character beside it.
    A name that is one word was found as a whole word already."""
    literal = F.concat(F.lit(r"\Q"), F.replace(F.col("upstream"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.when(F.col("upstream").rlike(f"^{_WORD}+$"), True).otherwise(
        F.regexp(F.col("message"), F.concat(F.lit(f"(?<!{_WORD})"), literal, F.lit(f"(?!{_WORD})"))))


def failing_upstreams(logs: DataFrame) -> DataFrame:
    """One row per UTC hour and service that errors of other services name: how
    many errors, of how many services, and its own errors in that hour.

    A name counts where no ASCII letter, digit, '-' or '_' touches it, so each
    of its words is a whole word of the message. Names are joined to messages by
    one of their words, and only names of several words are searched for in the
    text; no message is compared with all names."""
    errors = (logs.filter(F.col("log_level").isin(ERROR_LEVELS))
              .select(bucket_start(F.col("timestamp"), 3600).alias("hour_start"), trim_unicode(F.col("service")).alias("service"), "message"))
    others = F.regexp_extract_all(F.col("message"), F.lit(f"(?s)[^0-9A-Za-z_\\s-]"), 0)
    parts = errors.withColumn("part", F.explode(F.array_distinct(F.concat(_words(F.col("message")), others))))
    named = (parts.join(_names(logs), "part").filter((F.col("service") != F.col("upstream")) & _holds_name())
             .groupBy("hour_start", "upstream", "service").agg(F.count("*").alias("errors"))
             .groupBy("hour_start", "upstream").agg(F.sum("errors").alias("errors"), F.count("*").alias("services")))
    own = errors.groupBy("hour_start", F.col("service").alias("upstream")).agg(F.count("*").alias("own_errors"))
    return named.join(own, ["hour_start", "upstream"], "left").fillna(0, ["own_errors"])
