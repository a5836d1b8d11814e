"""Removing rows that replayed writes stored again from the log table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.schema import EVENT_COLUMNS
from logframe.sources import logtable
from logframe.sources.fs import written_once

_PLAIN = [c for c in EVENT_COLUMNS if c != "attrs"]


def _entries() -> Column:
    """Attributes as a list whose order doesn't depend on how they were written."""
    return F.sort_array(F.map_entries("attrs"))


def keep_first_writes(rows: DataFrame, suspects: DataFrame) -> DataFrame:
    """``rows`` without those whose event also has a row with an earlier
    ``ingested_at``. Only events whose hash is in ``suspects`` (``event``) can
    have any; their rows are compared column by column."""
    keyed = rows.withColumns({"entries": _entries(), "event": F.xxhash64(*_PLAIN, _entries())})
    same = ["event", *_PLAIN, "entries"]
    first = (keyed.join(suspects, "event", "left_semi").groupBy(*same).agg(F.min("ingested_at").alias("first"))
             .withColumnsRenamed({c: f"of_{c}" for c in same}))
    match = F.lit(True)
    for c in same:
        match &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    later = F.coalesce(F.col("ingested_at") > F.col("first"), F.lit(False))
    return keyed.join(first, match, "left").where(~later).select(*rows.columns)


def deduplicate_logs(spark: SparkSession, path: str) -> list[str]:
    """Remove each stored row whose event an earlier write had stored already;
    returns the days that were rewritten.

    Events are equal when all their columns are, attributes in any order. Equal
    rows of the earliest write all stay: one write may hold an event twice. A
    first pass shuffles a hash and a time for each row. Only days in which a
    hash was written at different times are read again, and the new version of
    all of them shows at once. Running it again changes nothing."""
    hashes = logtable.read_stored(spark, path).select("day", "ingested_at", F.xxhash64(*_PLAIN, _entries()).alias("event"))
    repeated = hashes.groupBy("day", "event").agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    with written_once(repeated.where("first < last").select("day", "event"), "repeated-events") as suspects:
        days = sorted(str(r["day"]) for r in suspects.select(F.col("day").cast("string").alias("day")).distinct().collect())
        if days:
            logtable.rewrite_days(spark, path, days, lambda rows: keep_first_writes(rows, suspects.select("event")))
    return days
