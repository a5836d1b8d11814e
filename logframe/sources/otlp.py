"""OTLP log export requests to canonical events.

Plan per request row, with no shuffle anywhere:

1. Route by protocol and content type; cut HTTP bodies to 8 MiB.
2. Decode the body (binary or JSON) in one Arrow-batched UDF into a nested
   value: resources, scopes and records with typed attribute lists.
3. In Spark, build each resource's attribute map once, then flatten the
   request's records in document order (``record_index``).
4. Check every record while the records are still one array per request:
   a request with a failing record is rejected whole and its first failing
   record reported; only accepted requests are exploded into events.
5. After the explode, map each record: merged attributes (record over
   resource), promoted columns by alias priority, level, time, message.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import logframe
from logframe.functions.levels import normalize_level, otlp_level, rename_level
from logframe.functions.maps import entries_to_map, first_present, merge_maps
from logframe.functions.numbers import leading_float, leading_status
from logframe.functions.times import nanos_to_time
from logframe.operators.rows import keep
from logframe.operators.validate import validation_error
from logframe.schema import EVENT_COLUMNS
from logframe.sources import otlp_codec

MAX_HTTP_BODY = 8 * 1024 * 1024
INVALID_JSON = "invalid otlp json"
INVALID_PROTOBUF = "invalid otlp protobuf"
MAPPING_FAILED = "otlp mapping failed"

# Promoted columns and the attribute names they are read from, in priority order.
STRING_ALIASES = {
    "service": ["service.name", "service"],
    "host": ["host.name", "host"],
    "environment": ["deployment.environment", "environment"],
    "request_id": ["http.request_id", "request_id", "requestId"],
    "client_ip": ["client.address", "client_ip", "clientIp"],
    "user_agent": ["user_agent.original", "user_agent", "userAgent"],
    "request_method": ["http.request.method", "request_method", "requestMethod"],
    "request_path": ["url.path", "request_path", "requestPath"],
}
STATUS_ALIASES = ["http.response.status_code", "response_status", "responseStatus"]
DURATION_ALIASES = ["http.server.request.duration", "response_duration_ms", "responseDuration"]


def _decode_udf():
    # Ship this package's code with the function, so executors need only
    # pyarrow and protobuf installed, not this package.
    cloudpickle.register_pickle_by_value(logframe)

    @F.arrow_udf(otlp_codec.DECODED_DDL)
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, routes in batches:
            yield from otlp_codec.decode_batch(bodies, routes)

    return decode


def otlp_route(protocol: Column, content_type: Column) -> Column:
    """'json', 'protobuf', or NULL for a non-OTLP request."""
    is_json = F.coalesce(F.lower(content_type).contains("json"), F.lit(False))
    return (F.when((protocol == "otlp_http") & is_json, F.lit("json"))
            .when(protocol.isin("otlp_http", "otlp_grpc"), F.lit("protobuf")))


def read_body(protocol: Column, body: Column) -> Column:
    """HTTP bodies are read up to 8 MiB; gRPC messages whole."""
    return F.when(protocol == "otlp_http", F.substring(body, 1, MAX_HTTP_BODY)).otherwise(body)


def decode_otlp(requests: DataFrame) -> DataFrame:
    """OTLP rows with ``route`` and ``otlp`` (ok, error, resources)."""
    otlp = (requests.withColumn("route", otlp_route(F.col("protocol"), F.col("content_type")))
            .filter(F.col("route").isNotNull()))
    return otlp.withColumn("otlp", _decode_udf()(read_body(F.col("protocol"), F.col("body")), F.col("route")))


def _record_array(otlp: Column) -> Column:
    """The request's records in document order, each with its resource and
    scope positions and both attribute maps (resource map built once)."""
    resources = F.transform(
        otlp["resources"],
        lambda r: F.struct(entries_to_map(r["attrs"], value="text").alias("rmap"), r["scopes"].alias("scopes")))
    nested = F.transform(
        resources,
        lambda r, ri: F.flatten(F.transform(
            r["scopes"],
            lambda s, si: F.transform(
                s["records"],
                lambda rec: F.struct(
                    ri.alias("resource_index"), si.alias("scope_index"),
                    rec["time_unix_nano"].alias("time_unix_nano"),
                    rec["severity_number"].alias("severity_number"),
                    rec["severity_text"].alias("severity_text"),
                    rec["body"].alias("body"),
                    r["rmap"].alias("resource_attrs"),
                    entries_to_map(rec["attrs"], value="text").alias("record_attrs"))))))
    return F.flatten(nested)


def with_records(decoded: DataFrame, decodable_only: bool = True) -> DataFrame:
    """OTLP requests with their ``records`` array (empty when undecodable)."""
    if decodable_only:
        decoded = keep(decoded, F.col("otlp.ok"))
    return decoded.withColumn(
        "records", F.when(F.col("otlp.ok"), F.coalesce(_record_array(F.col("otlp")), F.array()))
        .otherwise(F.array()))


def flatten_otlp(decoded: DataFrame) -> DataFrame:
    """One row per log record of every decodable request."""
    ok = keep(decoded.select("request_key", "received_at", "otlp"), F.col("otlp.ok"))
    # exploded as an expression: for a column, Spark first filters by its size, which builds all records twice
    recs = ok.select("request_key", "received_at", F.posexplode(_record_array(F.col("otlp"))).alias("record_index", "r"))
    return recs.select(
        "request_key",
        F.col("r.resource_index").cast("int").alias("resource_index"),
        F.col("r.scope_index").cast("int").alias("scope_index"),
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.time_unix_nano").alias("time_unix_nano"),
        F.col("r.severity_number").alias("severity_number"),
        F.col("r.severity_text").alias("severity_text"),
        F.col("r.body").alias("body"),
        F.col("r.resource_attrs").alias("resource_attrs"),
        F.col("r.record_attrs").alias("record_attrs"),
        "received_at")


def _merged_lookup(resource_attrs: Column, record_attrs: Column, key: str) -> Column:
    """attrs[key] of the merged map without building it: record wins."""
    return F.when(F.map_contains_key(record_attrs, key), record_attrs[key]).otherwise(resource_attrs[key])


def record_error(rec: Column, received_at: Column) -> Column:
    """Validation error of a record's event, from the record struct alone."""
    service = F.coalesce(*[F.nullif(_merged_lookup(rec["resource_attrs"], rec["record_attrs"], a), F.lit(""))
                           for a in STRING_ALIASES["service"]], F.lit(""))
    level = otlp_level(rec["severity_text"], rec["severity_number"])
    ts = nanos_to_time(rec["time_unix_nano"], received_at)
    return validation_error(rec["body"], service, level, ts)


def judge_requests(decoded: DataFrame, decodable_only: bool = True, levels: dict[str, str] | None = None) -> DataFrame:
    """Requests with ``failed_index``/``failed_error`` of the first failing
    record (NULL when every record passes) and ``record_count``. ``levels``
    renames the levels that records state as text before they are checked."""
    recs = with_records(decoded, decodable_only)
    if levels:
        recs = recs.withColumn("records", F.transform("records", lambda r: r.withField(
            "severity_text", F.when(r["severity_text"] != "", rename_level(normalize_level(r["severity_text"]), levels)))))
    checked = F.transform(
        F.col("records"),
        lambda r, i: F.struct(i.alias("i"), record_error(r, F.col("received_at")).alias("e")))
    first = F.try_element_at(F.filter(checked, lambda x: x["e"].isNotNull()), F.lit(1))
    return (recs.withColumn("_first", first)
            .withColumn("failed_index", F.col("_first.i").cast("int"))
            .withColumn("failed_error", F.col("_first.e"))
            .withColumn("record_count", F.size("records"))
            .drop("_first"))


def promote(attrs: Column) -> dict[str, Column]:
    """Promoted columns read from a merged attribute map."""
    cols = {name: first_present(attrs, aliases) for name, aliases in STRING_ALIASES.items()}
    cols["response_status"] = F.coalesce(*[leading_status(F.nullif(attrs[a], F.lit("")))
                                           for a in STATUS_ALIASES], F.lit(0))
    cols["response_duration_ms"] = F.coalesce(*[leading_float(F.nullif(attrs[a], F.lit("")))
                                                for a in DURATION_ALIASES], F.lit(0.0))
    return cols


def map_records(records: DataFrame) -> DataFrame:
    """Events of flattened records: request_key, record_index, 15 columns."""
    attrs = merge_maps(F.col("resource_attrs"), F.col("record_attrs"))
    staged = records.withColumn("attrs", attrs)
    cols = promote(F.col("attrs"))
    cols.update({
        "timestamp": nanos_to_time(F.col("time_unix_nano"), F.col("received_at")),
        "id": F.lit(0).cast("decimal(20,0)"),
        "log_level": otlp_level(F.col("severity_text"), F.col("severity_number")),
        "message": F.col("body"),
    })
    return staged.withColumns(cols).select("request_key", "record_index", *EVENT_COLUMNS)


def accepted_events(judged: DataFrame) -> DataFrame:
    """Events of the requests whose records all pass."""
    ok = keep(judged.select("request_key", "received_at", "records", "failed_index"),
              F.col("failed_index").isNull())
    flat = ok.select("request_key", "received_at", F.posexplode("records").alias("record_index", "r"))
    flat = flat.select("request_key", "received_at", F.col("record_index").cast("int").alias("record_index"),
                       "r.time_unix_nano", "r.severity_number", "r.severity_text", "r.body",
                       "r.resource_attrs", "r.record_attrs")
    return map_records(flat)


def ingest_otlp(requests: DataFrame, route: str | None = None) -> DataFrame:
    """Accepted events of OTLP requests; ``route`` limits to 'json' or
    'protobuf' requests."""
    decoded = decode_otlp(requests)
    if route is not None:
        decoded = decoded.filter(F.col("route") == route)
    return accepted_events(judge_requests(decoded))


def ingest_otlp_json(requests: DataFrame) -> DataFrame:
    return ingest_otlp(requests, "json")


def ingest_otlp_protobuf(requests: DataFrame) -> DataFrame:
    return ingest_otlp(requests, "protobuf")


def reject_failed_requests(requests: DataFrame) -> DataFrame:
    """Decodable OTLP requests with a failing record, and the first one."""
    judged = judge_requests(decode_otlp(requests)).select(
        "request_key", "protocol", "received_at",
        F.col("failed_index").alias("record_index"), F.col("failed_error").alias("error"))
    return keep(judged, F.col("record_index").isNotNull())


# The mapping steps one at a time, over flattened records.

def normalized_levels(records: DataFrame) -> DataFrame:
    """Each record's canonical level from its severity text or number."""
    return records.select(
        "request_key", "record_index", "severity_text", "severity_number",
        otlp_level(F.col("severity_text"), F.col("severity_number")).alias("log_level"))


def resolved_times(records: DataFrame) -> DataFrame:
    """Each record's event time; zero means the request's arrival time."""
    return records.select(
        "request_key", "record_index", "time_unix_nano", "received_at",
        nanos_to_time(F.col("time_unix_nano"), F.col("received_at")).alias("timestamp"))


def merged_attributes(records: DataFrame) -> DataFrame:
    """Resource attributes overlaid by record attributes."""
    return records.select("request_key", "record_index",
                          merge_maps(F.col("resource_attrs"), F.col("record_attrs")).alias("attrs"))


def promoted_attributes(records: DataFrame) -> DataFrame:
    """The promoted columns read from each record's merged attributes."""
    merged = merged_attributes(records)
    cols = promote(F.col("attrs"))
    return merged.select("request_key", "record_index",
                         *[cols[c].alias(c) for c in EVENT_COLUMNS if c in cols])


def _surviving(entries: Column) -> Column:
    """Entries with a non-empty key that no later entry repeats."""
    placed = F.transform(F.coalesce(entries, F.array()), lambda e, i: F.struct(e["key"], F.struct(i.alias("i"), e.alias("e"))))
    last = F.map_values(F.map_from_entries(F.filter(placed, lambda p: p["key"] != "")))
    return F.transform(F.sort_array(last), lambda p: p["e"])


def attribute_rows(decoded: DataFrame) -> DataFrame:
    """One row per attribute list and surviving key of every decodable
    request, resource lists first, then record lists in document order,
    with value text and kind. Each request is decoded and exploded once."""
    def item(list_name, resource_index, record_index, kv):
        return F.struct(F.lit(list_name).alias("list"), resource_index.cast("int").alias("resource_index"),
                        record_index.cast("int").alias("record_index"), kv.alias("kv"))

    resources = F.col("otlp.resources")
    resource_items = F.flatten(F.transform(
        resources, lambda r, ri: F.transform(_surviving(r["attrs"]),
                                             lambda kv: item("resource", ri, F.lit(None), kv))))
    records = F.flatten(F.transform(
        resources, lambda r, ri: F.flatten(F.transform(
            r["scopes"], lambda sc: F.transform(
                sc["records"], lambda rec: F.struct(ri.alias("ri"), rec["attrs"].alias("attrs")))))))
    record_items = F.flatten(F.transform(
        records, lambda x, i: F.transform(_surviving(x["attrs"]),
                                          lambda kv: item("record", x["ri"], i, kv))))
    ok = keep(decoded, F.col("otlp.ok"))
    items = ok.select("request_key", F.explode(F.concat(resource_items, record_items)).alias("a"))
    return items.select(
        "request_key", "a.list", "a.resource_index", "a.record_index",
        F.col("a.kv.key").alias("key"), F.col("a.kv.text").alias("value"), F.col("a.kv.kind").alias("kind"))
