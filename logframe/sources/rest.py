"""REST ingest bodies to canonical events.

A REST body is one JSON object with ``id``, ``timestamp`` (epoch ms),
``logLevel``, ``message`` and nested ``metadata`` and ``source`` objects.
Decoding is lenient in the usual way of JSON object decoders: the first JSON value is read
and trailing text ignored; member names match regardless of case; unknown
members are ignored; null gives the zero value; a repeated member keeps its
last value; a member of the wrong type fails the whole body. The parse is a
single JVM-side ``try_parse_json`` per body, so the path stays inside
whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions import jsonvalue as J
from logframe.functions.levels import normalize_level, rename_level
from logframe.functions.maps import merge_maps
from logframe.functions.times import millis_to_time
from logframe.operators.rows import keep
from logframe.operators.validate import validation_error
from logframe.schema import EVENT_COLUMNS

INVALID_JSON = "invalid json"
VALIDATION_FAILED = "validation failed"

_METADATA_STRINGS = {
    "request_id": "requestId", "client_ip": "clientIp", "user_agent": "userAgent",
    "request_method": "requestMethod", "request_path": "requestPath",
}
_SOURCE_STRINGS = {"host": "host", "service": "service", "environment": "environment"}

# The members each object of a body may have; others are ignored.
_ROOT_NAMES = ["id", "timestamp", "logLevel", "message", "metadata", "source"]
_META_NAMES = list(_METADATA_STRINGS.values()) + ["responseStatus", "responseDuration", "extra"]
_SOURCE_NAMES = list(_SOURCE_STRINGS.values()) + ["extra"]


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & F.coalesce(c, F.lit(False))
    return out


def decode_rest(df: DataFrame, body: str = "body", received_at: str = "received_at",
                levels: dict[str, str] | None = None) -> DataFrame:
    """Add ``decoded`` (bool), ``error``/``details`` and the 15 event columns.

    ``error`` is NULL for an accepted body, 'invalid json' when the body does
    not decode, else 'validation failed' with the failed check in ``details``.
    ``levels`` renames level names before they are checked.
    """
    text = F.col(body).cast("string")
    v = J.parse(text)
    staged = df.withColumn("_v", v).withColumn("_root", J.as_object(F.col("_v")))
    root = F.col("_root")
    top_ok = F.col("_v").isNotNull() & (root.isNotNull() | F.is_variant_null(F.col("_v")))
    root_map = F.coalesce(root, F.create_map().cast(J.OBJECT))
    # Each object's members are looked up once, into a small map keyed by
    # lower-case name; every field below reads that map.
    staged = staged.withColumn("_r", J.members(root_map, _ROOT_NAMES, text))
    r = F.col("_r")
    meta_ok, meta = J.obj(J.get(r, "metadata"))
    src_ok, src = J.obj(J.get(r, "source"))
    staged = staged.withColumns({"_meta_ok": meta_ok, "_src_ok": src_ok,
                                 "_meta": J.members(meta, _META_NAMES, J.text_of_member(text, "metadata")),
                                 "_src": J.members(src, _SOURCE_NAMES, J.text_of_member(text, "source"))})
    meta, src = F.col("_meta"), F.col("_src")

    checks = [top_ok, F.col("_meta_ok"), F.col("_src_ok")]
    cols = {}
    ok, cols["_id"] = J.unsigned64(J.get(r, "id"))
    checks.append(ok)
    ok, cols["_ts"] = J.unsigned64(J.get(r, "timestamp"))
    checks.append(ok)
    ok, cols["_level"] = J.string(J.get(r, "logLevel"))
    checks.append(ok)
    ok, cols["message"] = J.string(J.get(r, "message"))
    checks.append(ok)
    for out, name in _METADATA_STRINGS.items():
        ok, cols[out] = J.string(J.get(meta, name))
        checks.append(ok)
    for out, name in _SOURCE_STRINGS.items():
        ok, cols[out] = J.string(J.get(src, name))
        checks.append(ok)
    ok, cols["_status"] = J.signed64(J.get(meta, "responseStatus"))
    checks.append(ok)
    ok, cols["response_duration_ms"] = J.number(J.get(meta, "responseDuration"))
    checks.append(ok)
    ok, cols["_meta_extra"] = J.string_map(J.get(meta, "extra"))
    checks.append(ok)
    ok, cols["_src_extra"] = J.string_map(J.get(src, "extra"))
    checks.append(ok)

    staged = staged.withColumns({**cols, "decoded": _all(checks)})
    events = staged.withColumns({
        "timestamp": millis_to_time(F.col("_ts"), F.col(received_at)),
        "id": F.col("_id"),
        "log_level": rename_level(normalize_level(F.col("_level")), levels),
        "response_status": F.pmod(F.col("_status"), F.lit(65536)).cast("int"),
        "attrs": merge_maps(F.col("_src_extra"), F.col("_meta_extra")),
    })
    check = validation_error(F.col("message"), F.col("service"), F.col("log_level"), F.col("timestamp"))
    events = events.withColumn("details", F.when(F.col("decoded"), check))
    events = events.withColumn(
        "error",
        F.when(~F.col("decoded"), F.lit(INVALID_JSON))
        .when(F.col("details").isNotNull(), F.lit(VALIDATION_FAILED)))
    return events.drop("_v", "_root", "_r", "_meta_ok", "_src_ok", "_meta", "_src", "_id", "_ts", "_level",
                       "_status", "_meta_extra", "_src_extra")


def ingest_rest(requests: DataFrame) -> DataFrame:
    """Accepted REST events: request_key, record_index 0 and the 15 columns."""
    rest = requests.filter(F.col("protocol") == "rest")
    decoded = decode_rest(rest).select("request_key", F.lit(0).alias("record_index"), *EVENT_COLUMNS, "error")
    return keep(decoded, F.col("error").isNull()).drop("error")
