"""Recovering rejected requests whose only fault is a level name the service
doesn't know.

Rejects lie in one folder for each ingest batch. A replay first writes down which
batches it takes and how it names levels, then stores the recovered events under
an id of its own and last the requests that stay rejected. A replay that stopped
half-way is done again from its note and replaces what it had written, so every
request is replayed once however often this runs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.schema import EVENT_COLUMNS
from logframe.session import spread
from logframe.sources import gateway, logtable
from logframe.sources.fs import Files, written_once

#: Levels that other logging libraries use, under the names the service knows.
LEVEL_NAMES = {"WARNING": "WARN", "TRACE": "INFO", "UNSPECIFIED": "INFO"}

NOTES, LEFT = "_replays", "still_rejected"


def _take_new_batches(files: Files, base: str, levels: dict[str, str]) -> list[str]:
    """Note down the reject batches that no replay has taken yet; returns the
    names of all notes."""
    while True:
        notes = [n for n in files.list_files(f"{base}/{NOTES}") if n.endswith(".json")]
        taken = {batch for n in notes for batch in json.loads(files.read_text(f"{base}/{NOTES}/{n}"))["batches"]}
        new = [b for b in files.list_dirs(f"{base}/rejects") if b not in taken]
        if not new:
            return notes
        files.publish(f"{base}/{NOTES}/{len(notes):08d}.json", json.dumps({"batches": new, "levels": levels}))


def replay_rejects(spark: SparkSession, out: str, levels: dict[str, str] | None = None) -> int:
    """Ingest the rejects kept under ``out`` again, with the level names of
    ``levels`` (upper case) replaced before they are checked; returns the number
    of events recovered.

    Events of requests that pass now are appended to ``<out>/logs``. A request is
    still taken whole or not at all; those that stay rejected are kept in
    ``<out>/still_rejected`` with their reason. ``out`` is a folder that the
    gateway's batch job or stream has written."""
    files, base, recovered = Files(spark), out.rstrip("/"), 0
    for note in _take_new_batches(files, base, LEVEL_NAMES if levels is None else levels):
        name = f"replay-{note.removesuffix('.json')}"
        left = f"{base}/{LEFT}/batch={name}"
        if files.exists(f"{left}/_SUCCESS"):
            continue
        plan = json.loads(files.read_text(f"{base}/{NOTES}/{note}"))
        rejects = spark.read.parquet(*[f"{base}/rejects/{b}" for b in plan["batches"]]).drop("reason", "details")
        judged = gateway.ingest_requests(spread(rejects), plan["levels"])
        with written_once(judged.rest, "replayed-rest") as rest, written_once(judged.otlp, "replayed-otlp") as otlp:
            again = gateway.Ingest(rest, otlp)
            recovered += logtable.append_logs(again.events, f"{base}/logs", batch_id=name)
            again.rejects.write.mode("overwrite").parquet(left)
    return recovered


def read_recovered(spark: SparkSession, out: str) -> DataFrame:
    """The events that replays stored under ``out``, with request key and record
    position, as long as no compaction has merged them with other rows."""
    stored = logtable.read_stored(spark, f"{out.rstrip('/')}/logs")
    return stored.filter(F.col("batch").startswith("replay-")).select("request_key", "record_index", *EVENT_COLUMNS)


def read_still_rejected(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/{LEFT}").drop("batch")
