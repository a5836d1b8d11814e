"""Stored events as OTLP log export requests in JSON form.

Each event becomes the JSON text of one log record in Spark. Tasks then only
join texts: every partition packs its records into bodies of a moderate size,
grouped by service within a body, and no row is shuffled. Writers and readers of
columnar files hold hundreds or thousands of rows at once, so bodies stay far
below the largest size that a receiver takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.operators.rows import keep
from logframe.operators.validate import event_error
from logframe.sources.otlp import DURATION_ALIASES, MAX_HTTP_BODY, STATUS_ALIASES, STRING_ALIASES

_FIRST, _LAST = 1_000, 9_223_286_400_000_000  # microseconds: one millisecond after 1970, and 2262-04-11
_VALUE = "struct<stringValue:string,intValue:string,doubleValue:double>"
#: Bytes of a body around its resources, and of a resource around its parts.
_OPEN, _CLOSE = b'{"resourceLogs":[', b"]}"
_SCOPE, _END = b',"scopeLogs":[{"logRecords":[', b"]}]}"
#: Bytes of a body that holds several events.
BODY_SIZE = 64 * 1024
#: Writer option: bodies of one Parquet row group, which is what a reader holds at once.
ROW_GROUP = {"parquet.block.row.count.limit": 256}


def export_error() -> Column:
    """Why an event can't be sent as a log record, or NULL."""
    at, duration = F.unix_micros("timestamp"), F.col("response_duration_ms")
    return F.coalesce(
        event_error(),
        F.when((at < _FIRST) | (at >= _LAST), "timestamp is outside the range of epoch nanoseconds"),
        F.when(F.isnan(duration) | (F.abs(duration) == float("inf")), "response_duration_ms is not finite"),
        F.when(~F.col("response_status").between(0, 65535), "response_status is outside 0 to 65535"))


def _attribute(key: Column | str, **value: Column) -> Column:
    key = F.lit(key) if isinstance(key, str) else key
    parts = [value.get(f, F.lit(None)).alias(f) for f in ("stringValue", "intValue", "doubleValue")]
    return F.struct(key.alias("key"), F.struct(*parts).cast(_VALUE).alias("value"))


def _record() -> Column:
    """A log record: level, time, message, the attributes that no column holds,
    and every column that is set under the first of its names."""
    taken = [a for names in [*STRING_ALIASES.values(), STATUS_ALIASES, DURATION_ALIASES] for a in names]
    own = F.transform(F.filter(F.map_entries("attrs"), lambda e: (e["key"] != "") & ~e["key"].isin(taken)),
                      lambda e: _attribute(e["key"], stringValue=F.coalesce(e["value"], F.lit(""))))
    columns = [F.when(F.col(c) != "", _attribute(names[0], stringValue=F.col(c)))
               for c, names in STRING_ALIASES.items() if c != "service"]
    columns += [F.when(F.col("response_status") != 0, _attribute(STATUS_ALIASES[0], intValue=F.col("response_status").cast("string"))),
                F.when(F.col("response_duration_ms") != 0, _attribute(DURATION_ALIASES[0], doubleValue=F.col("response_duration_ms")))]
    return F.to_json(F.struct(
        (F.unix_micros("timestamp") * 1000).cast("string").alias("timeUnixNano"), F.col("log_level").alias("severityText"),
        F.struct(F.col("message").alias("stringValue")).alias("body"),
        F.concat(own, F.array_compact(F.array(*columns))).alias("attributes")))


def log_records(logs: DataFrame, limit: int = MAX_HTTP_BODY) -> DataFrame:
    """Every row with ``error`` (NULL when it can be exported) and the JSON
    texts of its ``resource`` and ``record``."""
    service = F.to_json(F.struct(F.array(_attribute("service.name", stringValue=F.col("service"))).alias("attributes")))
    around = sum(map(len, (_OPEN, _CLOSE, _SCOPE, _END)))
    size = F.octet_length("resource") + F.octet_length("record") + around
    return (logs.withColumns({"error": export_error(), "resource": F.concat(F.lit('{"resource":'), service), "record": _record()})
            .withColumn("error", F.coalesce("error", F.when(size > limit, f"event is larger than {limit} bytes"))))


def export_requests(records: DataFrame, limit: int = BODY_SIZE) -> DataFrame:
    """The exportable rows of :func:`log_records` as request bodies of at most
    ``limit`` bytes: ``body`` and its number of ``records``. A larger event has a
    body of its own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resources: dict[bytes, list[bytes]] = {}
        size = count = 0

        def body() -> pa.RecordBatch:
            text = b",".join(r + _SCOPE + b",".join(found) + _END for r, found in resources.items())
            return pa.RecordBatch.from_arrays([pa.array([_OPEN + text + _CLOSE], type=pa.binary()), pa.array([count], type=pa.int32())],
                                              names=["body", "records"])

        for batch in batches:
            for resource, record in zip(batch["resource"].to_pylist(), batch["record"].to_pylist()):
                new = 0 if resource in resources else len(resource) + len(_SCOPE) + len(_END)
                more = new + len(record) + bool(count)  # with the comma before it
                if count and size + more > limit:
                    yield body()
                    resources, count = {}, 0
                if not count:
                    size, more = len(_OPEN) + len(_CLOSE), len(resource) + len(_SCOPE) + len(_END) + len(record)
                resources.setdefault(resource, []).append(record)
                size, count = size + more, count + 1
        if count:
            yield body()

    texts = keep(records.select("resource", "record", "error"), F.col("error").isNull())
    return texts.select(F.col("resource").cast("binary").alias("resource"), F.col("record").cast("binary").alias("record")).mapInArrow(
        pack, "body binary, records int")


def rejected_rows(records: DataFrame) -> DataFrame:
    """The rows that can't be exported, as stored, each with its ``error``."""
    return keep(records.drop("resource", "record"), F.col("error").isNotNull())
