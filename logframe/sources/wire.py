"""Flat wire JSON: the one-event-per-message form carried on the topics.

Decoding is strict about the message as a whole: it must be
exactly one JSON object (only white space may follow), members match the
snake_case column names regardless of case, unknown members are ignored,
null gives the zero value and a wrong type rejects the message. The level
is renormalised and the event validated. Times are RFC 3339 with an offset,
converted to UTC and cut to milliseconds. Encoding is the inverse: every
column, ``attrs`` only when non-empty, times in RFC 3339 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions import jsonvalue as J
from logframe.functions.levels import normalize_level
from logframe.functions.times import utc_clock
from logframe.operators.rows import keep
from logframe.operators.validate import event_error, validation_error
from logframe.schema import EVENT_COLUMNS, EVENT_STRING_COLUMNS

UNDECODABLE = "undecodable"

_RFC3339 = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\\.([0-9]+))?"
    "(Z|[+-][0-9]{2}:[0-9]{2})\\z"
)


def _single_object(text: Column) -> tuple[Column, Column]:
    """(variant of the message, whether it is exactly one JSON value).

    The text is parsed inside '[...]': trailing text other than white space
    then fails the parse or adds elements. Trailing text that starts with
    ']' would close that wrapper early, so messages containing ']' are also
    parsed inside '{"v": ...}', which such text cannot close."""
    wrapped = J.parse(F.concat(F.lit("["), text, F.lit("]")))
    arr = wrapped.try_cast("array<variant>")
    single = F.coalesce(F.size(arr) == 1, F.lit(False))
    as_member = J.parse(F.concat(F.lit('{"v":'), text, F.lit("}"))).try_cast(J.OBJECT)
    closed = (F.instr(text, "]") == 0) | F.coalesce(F.size(as_member) == 1, F.lit(False))
    return F.try_element_at(arr, F.lit(1)), single & closed


def rfc3339_to_time(text: Column) -> Column:
    """RFC 3339 text with 'Z' or a numeric offset to a UTC timestamp cut to
    milliseconds; NULL when the text is not such a time."""
    date = F.regexp_extract(text, _RFC3339, 1)
    clock = F.regexp_extract(text, _RFC3339, 2)
    frac = F.rpad(F.substring(F.regexp_extract(text, _RFC3339, 3), 1, 3), 3, "0")
    zone = F.regexp_extract(text, _RFC3339, 4)
    number = lambda at: F.coalesce(F.substring(zone, at, 2).try_cast("int"), F.lit(0))
    hours, minutes = number(2), number(5)
    local = F.try_to_timestamp(F.concat(date, F.lit("T"), clock, F.lit("."), frac, F.lit("+00:00")),
                               F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    offset = F.when(F.startswith(zone, F.lit("-")), -1).otherwise(1) * (hours * 60 + minutes)
    return F.when(text.rlike(_RFC3339) & (hours < 24) & (minutes < 60),
                  F.timestamp_micros(F.unix_micros(local) - offset.cast("bigint") * 60_000_000))


def decode_wire(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the 15 event columns and ``reason``: NULL when accepted,
    'undecodable', or the first failed validation check."""
    text = F.col(value).cast("string")
    v, single = _single_object(text)
    staged = df.withColumn("_v", v).withColumn("_single", single)
    root = J.as_object(F.col("_v"))
    staged = staged.withColumn("_root", root)
    root_map = F.coalesce(F.col("_root"), F.create_map().cast(J.OBJECT))
    # The message's members are looked up once, into a map keyed by
    # lower-case name; every column below reads that map.
    staged = staged.withColumn("_r", J.members(root_map, EVENT_COLUMNS, text))
    root_map = F.col("_r")
    checks = [F.col(value).isNotNull(), F.col("_single"), F.col("_root").isNotNull()]
    cols = {}
    for name in EVENT_STRING_COLUMNS:
        ok, cols[name] = J.string(J.get(root_map, name))
        checks.append(ok)
    ok, cols["id"] = J.unsigned64(J.get(root_map, "id"))
    checks.append(ok)
    ok, status = J.bounded_int(J.get(root_map, "response_status"), 0, 65535)
    cols["response_status"] = status.cast("int")
    checks.append(ok)
    ok, cols["response_duration_ms"] = J.number(J.get(root_map, "response_duration_ms"))
    checks.append(ok)
    ok, cols["attrs"] = J.string_map(J.get(root_map, "attrs"))
    checks.append(ok)
    ts_member = J.get(root_map, "timestamp")
    ts_ok, ts_text = J.string(ts_member)
    parsed = rfc3339_to_time(ts_text)
    # Absent or null is the zero time (caught by validation); a string must
    # be a valid RFC 3339 time.
    checks.append(ts_ok & (J.is_null(ts_member) | parsed.isNotNull()))
    cols["timestamp"] = parsed
    decoded = F.lit(True)
    for c in checks:
        decoded = decoded & F.coalesce(c, F.lit(False))
    staged = staged.withColumns(cols).withColumn("_decoded", decoded)
    staged = staged.withColumn("log_level", normalize_level(F.col("log_level")))
    check = validation_error(F.col("message"), F.col("service"), F.col("log_level"), F.col("timestamp"))
    staged = staged.withColumn(
        "reason", F.when(~F.col("_decoded"), F.lit(UNDECODABLE)).otherwise(check))
    return staged.drop("_v", "_single", "_root", "_r", "_decoded")


def decode_events(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) of topic messages.

    events: topic, partition, offset and the 15 event columns.
    rejects: topic, partition, offset, reason and the raw value."""
    decoded = decode_wire(messages)
    events = keep(decoded.select("topic", "partition", "offset", *EVENT_COLUMNS, "reason"),
                  F.col("reason").isNull()).drop("reason")
    rejects = keep(decoded.select("topic", "partition", "offset", "reason", "value"),
                   F.col("reason").isNotNull())
    return events, rejects


def rfc3339_text(ts: Column) -> Column:
    """UTC RFC 3339 with a 'Z' suffix and fractional seconds only as needed."""
    day, h, m, s, us = utc_clock(ts)
    frac = F.regexp_replace(F.format_string("%06d", us), "0+$", "")
    return F.concat(F.format_string("%sT%02d:%02d:%02d", day, h, m, s),
                    F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                    F.lit("Z"))


def encode_error(df: DataFrame) -> Column:
    """Why a row cannot be encoded, or NULL."""
    d = F.col("response_duration_ms")
    return F.coalesce(
        event_error(df),
        F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit("response_duration_ms is not finite")),
        F.when(F.year("timestamp") > 9999, F.lit("timestamp year is after 9999")))


def encode_value(df: DataFrame) -> Column:
    """The wire JSON text of each row's event columns."""
    fields = [rfc3339_text(F.col("timestamp")).alias("timestamp")]
    fields += [F.col(c) for c in EVENT_COLUMNS if c not in ("timestamp", "attrs")]
    fields.append(F.when(F.size("attrs") > 0, F.col("attrs")).alias("attrs"))
    return F.to_json(F.struct(*fields))


def encode_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(wire, rejects): ``value`` for every encodable row; rejects keep the
    row and its ``error``."""
    labelled = events.withColumn("error", encode_error(events))
    wire = labelled.filter(F.col("error").isNull()).select(encode_value(labelled).alias("value"))
    rejects = labelled.filter(F.col("error").isNotNull())
    return wire, rejects


def export_rest(events: DataFrame) -> DataFrame:
    """Events back in the nested REST shape, with epoch-millisecond times.
    All attributes go to metadata.extra; source.extra is always NULL."""
    extra = F.when(F.size("attrs") > 0, F.col("attrs"))
    metadata = F.struct(
        F.col("request_id").alias("requestId"), F.col("client_ip").alias("clientIp"),
        F.col("user_agent").alias("userAgent"), F.col("request_method").alias("requestMethod"),
        F.col("request_path").alias("requestPath"),
        F.col("response_status").cast("bigint").alias("responseStatus"),
        F.col("response_duration_ms").alias("responseDuration"), extra.alias("extra"))
    source = F.struct(
        F.col("host"), F.col("service"), F.col("environment"),
        F.lit(None).cast("map<string,string>").alias("extra"))
    return events.select(
        F.col("id"), F.unix_millis("timestamp").alias("timestamp"), F.col("log_level").alias("logLevel"),
        F.col("message"), metadata.alias("metadata"), source.alias("source"))


def rest_json(payloads: DataFrame) -> DataFrame:
    """The JSON text of export_rest rows, as a REST client would send it."""
    return payloads.select(F.to_json(F.struct(*payloads.columns)).alias("body"))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Rejected topic messages per (topic, reason), each position once."""
    return rejects.groupBy("topic", "reason").agg(
        F.count_distinct("partition", "offset").alias("messages"))
