"""The day-partitioned Parquet log table: append, scan, expiry, compaction.

Layout: ``<table>/day=YYYY-MM-DD/batch=<folder id>/part-*.parquet``, and under
``<table>/_versions`` one small file for each version, which lists the folders
that hold the table's rows. Readers take the folders of the newest version.
Writers first write new folders, which no version lists yet, and then publish
the next version in one step, so an append, an expiry or a compaction over any
number of days shows all at once or not at all. A writer that finds the version
taken starts from the newer one: it withdraws only the folders it has read, so
rows appended in the meantime stay.

A version also names the batches whose rows a compaction or expiry has taken
over, so that such a batch, written again, isn't stored twice. Folders that no
version lists are left to the operator (:func:`unused_folders`).
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.times import as_utc, expires, utc_day
from logframe.operators.validate import event_error
from logframe.schema import (EVENT_COLUMNS, LOG_COLUMNS, LOG_SCHEMA, PROVENANCE_COLUMNS,
                             STORED_LOG_SCHEMA)
from logframe.session import prepare
from logframe.sources.fs import Files

TARGET_FILE_BYTES = 256 * 1024 * 1024
VERSIONS, STAGING = "_versions", "_staging"
_ROW_COLUMNS = LOG_COLUMNS + PROVENANCE_COLUMNS


class InvalidBatch(ValueError):
    """A batch holds at least one event that fails validation."""


class Conflict(RuntimeError):
    """Another writer changed the same days first; nothing was published."""


def _version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the newest version: ``folders`` (folder to batch
    id) and ``absorbed`` batch ids. An absent table has version 0."""
    files, base = Files(spark), f"{path.rstrip('/')}/{VERSIONS}"
    numbers = [int(f.removesuffix(".json")) for f in files.list_files(base) if f.endswith(".json")]
    if not numbers:
        return 0, {"folders": {}, "absorbed": []}
    return max(numbers), json.loads(files.read_text(f"{base}/{max(numbers):012d}.json"))


def _publish(spark: SparkSession, path: str, change) -> None:
    """Make ``change(content)`` the next version, from the newest one there is."""
    while True:
        number, content = _version(spark, path)
        if Files(spark).publish(f"{path.rstrip('/')}/{VERSIONS}/{number + 1:012d}.json", json.dumps(change(content))):
            return


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that the newest version doesn't list: withdrawn ones, and those
    of writes that failed or are still under way."""
    files, live = Files(spark), _version(spark, path)[1]["folders"]
    return [f"{day}/{batch}" for day in files.list_dirs(path) if day.startswith("day=")
            for batch in files.list_dirs(f"{path.rstrip('/')}/{day}") if f"{day}/{batch}" not in live]


def _read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_LOG_SCHEMA)
    base = path.rstrip("/")
    return spark.read.schema(STORED_LOG_SCHEMA).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders))


def _is_stored(spark: SparkSession, path: str) -> bool:
    return Files(spark).exists(f"{path.rstrip('/')}/{VERSIONS}")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a stored table, day and batch folder included. An absent
    or empty table reads as no rows."""
    prepare(spark)
    return _read_folders(spark, path, sorted(_version(spark, path)[1]["folders"]))


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """The 16 log columns of a stored table, or of a plain Parquet file of
    log rows, read with an explicit schema."""
    prepare(spark)
    if _is_stored(spark, path) or not Files(spark).exists(path):
        return read_stored(spark, path).select(*LOG_COLUMNS)
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def _bound(value) -> Column:
    """A time bound: a datetime, ISO text, or epoch microseconds, which also
    reach times that Python's datetime can't hold."""
    return F.timestamp_micros(F.lit(value)) if isinstance(value, int) else F.lit(as_utc(value))


def scan_logs(spark: SparkSession, path: str, start=None, end=None, as_of=None) -> DataFrame:
    """Rows with start <= timestamp < end; by default the hour before
    ``as_of``. On a stored table the UTC day bounds are added, so only the
    day folders the range overlaps are read."""
    prepare(spark)
    if end is None:
        if as_of is None:
            raise ValueError("give end or as_of; the wall clock is never used")
        end = as_of
    if start is None:
        start = end - 3_600_000_000 if isinstance(end, int) else as_utc(end) - dt.timedelta(hours=1)
    in_range = (F.col("timestamp") >= _bound(start)) & (F.col("timestamp") < _bound(end))
    if _is_stored(spark, path):
        days = (F.col("day") >= utc_day(_bound(start))) & (F.col("day") <= utc_day(_bound(end)))
        return read_stored(spark, path).filter(days & in_range).select(*LOG_COLUMNS)
    return spark.read.schema(LOG_SCHEMA).parquet(path).filter(in_range).select(*LOG_COLUMNS)


def _file_count(spark: SparkSession, approx_bytes: int) -> int:
    return max(1, math.ceil(approx_bytes / TARGET_FILE_BYTES))


def _sorted_by_day(df: DataFrame, partitions: int | None) -> DataFrame:
    """Group rows by day for writing, then sort each file by (service,
    timestamp, id).

    Without a partition count this is a rebalance by day: adaptive query
    execution splits a heavy day over several writers and merges light days,
    with no sampling pass over the batch. With a count, the batch is
    range-partitioned by (day, service, timestamp) into that many parts."""
    if partitions:
        grouped = df.repartitionByRange(partitions, "day", "service", "timestamp")
    else:
        grouped = df.hint("rebalance", "day")
    return grouped.sortWithinPartitions("day", "service", "timestamp", "id")


def _write_folders(rows: DataFrame, path: str, folder: str) -> list[str]:
    """Write rows that have a ``day`` under a new batch folder of each day;
    returns the folders. No reader sees them yet."""
    files, base = Files(rows.sparkSession), path.rstrip("/")
    stage, folders = f"{base}/{STAGING}/{folder}", []
    try:
        rows.write.partitionBy("day").parquet(stage)
        for day in files.list_dirs(stage):
            if day.startswith("day="):
                files.rename(f"{stage}/{day}", f"{base}/{day}/batch={folder}")
                folders.append(f"{day}/batch={folder}")
    finally:
        files.delete(stage)
    return folders


def _write_batch(rows: DataFrame, path: str, batch_id: str, partitions: int | None, invalid: bool,
                 replace: bool = False) -> int:
    """Write ``rows`` (log columns, provenance optional) as new folders, check
    what was written and publish it; ``replace`` withdraws all other rows."""
    spark = rows.sparkSession
    prepare(spark)
    if batch_id in _version(spark, path)[1]["absorbed"] and not replace:
        return 0
    files, base = Files(spark), path.rstrip("/")
    created, folder, published = not files.exists(path), f"{batch_id}-{uuid.uuid4().hex[:8]}", False
    folders: list[str] = []
    try:
        staged = rows.withColumn("day", utc_day(F.col("timestamp")))
        folders = _write_folders(_sorted_by_day(staged, partitions), path, folder)
        # Count and check what was written (four columns of it), so the check
        # covers exactly the rows that would be published.
        checks = [F.count(F.lit(1)).alias("rows")]
        if invalid:
            checks.append(F.count_if(event_error().isNotNull()).alias("invalid"))
        result = _read_folders(spark, path, folders).agg(*checks).first().asDict()
        if result.get("invalid", 0):
            raise InvalidBatch(f"{result['invalid']} invalid event(s); nothing written")
        if folders or not created:
            _publish(spark, path, lambda now: {
                "folders": {f: b for f, b in now["folders"].items() if b != batch_id and not replace}
                           | dict.fromkeys(folders, batch_id),
                "absorbed": [] if replace else now["absorbed"]})
            published = True
        return int(result["rows"])
    finally:
        if not published:
            for name in folders:
                files.delete(f"{base}/{name}")
            if created and files.exists(path):
                files.delete(path)


def _new_batch_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def append_logs(events: DataFrame, path: str, batch_id: str | None = None,
                partitions: int | None = None, replace: bool = False) -> int:
    """Append one batch of events (the 15 event columns) to the table.

    The written rows are validated before they are published; if any fails,
    the new files are removed and :class:`InvalidBatch` is raised, leaving
    the table unchanged. An empty batch writes nothing. Returns the number of
    rows appended. ``ingested_at`` is one write time for the whole batch.
    Writing again under the same ``batch_id`` replaces that batch's rows, or
    changes nothing once a compaction or expiry has rewritten them. With
    ``replace`` the batch becomes the table's whole content.
    """
    kept = EVENT_COLUMNS + [c for c in PROVENANCE_COLUMNS if c in events.columns]
    rows = (events.select(*kept)
            .withColumn("ingested_at", F.date_trunc("millisecond", F.current_timestamp())))
    return _write_batch(rows, path, batch_id or _new_batch_id(), partitions, invalid=True, replace=replace)


def import_logs(logs: DataFrame, path: str, batch_id: str | None = None,
                partitions: int | None = None) -> int:
    """Load rows that were already stored elsewhere (all 16 columns, their
    ``ingested_at`` kept) into the table as one batch, e.g. to move a table
    into this layout. Rows are not validated again."""
    return _write_batch(logs.select(*LOG_COLUMNS), path, batch_id or _new_batch_id(), partitions,
                        invalid=False)


def _by_day(folders: dict) -> dict[str, list[str]]:
    days: dict[str, list[str]] = {}
    for folder in sorted(folders):
        days.setdefault(folder.split("/")[0], []).append(folder)
    return days


def _rewrite(spark: SparkSession, path: str, old: list[str], keep: Column | None = None) -> list[str]:
    """The rows of a day's folders (those that ``keep`` holds for) as few files
    sorted by (service, timestamp, id), in a new folder."""
    rows = _read_folders(spark, path, old).select(*_ROW_COLUMNS, "day")
    size = sum(Files(spark).size(f"{path.rstrip('/')}/{f}") for f in old)
    packed = (rows.filter(keep) if keep is not None else rows).repartitionByRange(_file_count(spark, size), "service", "timestamp")
    return _write_folders(packed.sortWithinPartitions("day", "service", "timestamp", "id"), path, f"packed-{uuid.uuid4().hex[:10]}")


def _exchange(spark: SparkSession, path: str, old: list[str], new: list[str], archive: str = "") -> None:
    """Publish ``new`` folders in place of the ``old`` ones. With the id of an
    ``archive`` of the rows that go, the version names it among the batches taken
    over; nothing is published if another writer has withdrawn a folder since."""
    def change(now: dict) -> dict:
        gone = {f: b for f, b in now["folders"].items() if f in set(old)}
        if archive:
            if len(gone) < len(old):
                raise Conflict("another writer rewrote days that were being archived; run again")
            gone[""] = archive
        return {"folders": {f: b for f, b in now["folders"].items() if f not in gone} | {f: "" for f in new},
                "absorbed": sorted({*now["absorbed"], *gone.values()} - {""})}

    _publish(spark, path, change)


def _iso_day(day: dt.datetime) -> tuple[int, str]:
    return day.year, f"{day:%m-%d}"


def _folder_day(day_dir: str) -> tuple[int, str]:
    """Year and month-day of a day folder, for years of any length."""
    year, month, day = day_dir.removeprefix("day=").replace("%2B", "").lstrip("+").rsplit("-", 2)
    return int(year), f"{month}-{day}"


def absorbed_batches(spark: SparkSession, path: str) -> set[str]:
    """Ids of the batches and archives whose rows later versions have taken over."""
    return set(_version(spark, path)[1]["absorbed"])


def expire_logs(spark: SparkSession, path: str, as_of, days: int = 30, archive=None) -> dict:
    """Remove expired rows. Days wholly past retention are withdrawn as
    folders; the one day that straddles the cut is rewritten. All of it is
    published at once.

    ``archive(rows)`` is given the expired rows before they go and returns an id.
    :func:`absorbed_batches` holds that id from the moment they are gone."""
    prepare(spark)
    cut = as_utc(as_of) - dt.timedelta(days=days)
    dropped, rewritten, old, new = [], [], [], []
    for day_dir, folders in _by_day(_version(spark, path)[1]["folders"]).items():
        if _folder_day(day_dir) < _iso_day(cut):
            dropped.append(day_dir)
            old += folders
        elif _folder_day(day_dir) == _iso_day(cut):
            rewritten.append(day_dir)
            old += folders
            new += _rewrite(spark, path, folders, ~expires(F.col("timestamp"), as_of, days))
    if old:
        gone = archive(_read_folders(spark, path, old).filter(expires(F.col("timestamp"), as_of, days))) if archive else ""
        _exchange(spark, path, old, new, gone)
    return {"dropped_days": dropped, "rewritten_days": rewritten}


def rewrite_days(spark: SparkSession, path: str, days: list[str], change) -> None:
    """Put ``change(rows)`` in place of the rows of ``days`` (as ISO text), all
    days at once. Rows that arrive in the meantime stay as they are."""
    prepare(spark)
    by_day = _by_day(_version(spark, path)[1]["folders"])
    old = [f for day, folders in by_day.items() if day.removeprefix("day=").replace("%2B", "+") in days for f in folders]
    rows = change(_read_folders(spark, path, old).select(*_ROW_COLUMNS, "day"))
    _exchange(spark, path, old, _write_folders(_sorted_by_day(rows, None), path, f"packed-{uuid.uuid4().hex[:10]}"))


def compact_logs(spark: SparkSession, path: str, days=None) -> list[str]:
    """Rewrite the chosen days (all by default) as few files sorted by
    (service, timestamp, id), keeping every row and column."""
    prepare(spark)
    wanted = None if days is None else {_iso_day(as_utc(d)) for d in days}
    done = []
    for day_dir, folders in _by_day(_version(spark, path)[1]["folders"]).items():
        if wanted is None or _folder_day(day_dir) in wanted:
            _exchange(spark, path, folders, _rewrite(spark, path, folders))
            done.append(day_dir)
    return done
