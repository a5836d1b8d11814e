"""The ingest gateway as a batch or micro-batch job.

Every request row is judged once: REST bodies by the JSON decoder, OTLP
bodies by the OTLP decoder, routed by protocol and content type. From that
one per-request frame come three outputs that always agree:

* events: the accepted events, with the request key and record position;
* outcomes: one receipt per request (result, status, error, records);
* rejects: the rejected requests with reason, details and body.

A request is accepted whole or rejected whole. Nothing here shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.operators.rows import keep
from logframe.schema import EVENT_COLUMNS
from logframe.session import spread
from logframe.sources import logtable, otlp
from logframe.sources.fs import written_once
from logframe.sources.rest import decode_rest

OUTCOME_COLUMNS = ["request_key", "protocol", "received_at", "result", "status", "error",
                   "detail", "accepted_records"]


def judge_rest(requests: DataFrame, levels: dict[str, str] | None = None) -> DataFrame:
    """REST requests, one row each, with outcome and event columns."""
    d = decode_rest(requests.filter(F.col("protocol") == "rest"), levels=levels)
    return d.withColumns({
        "status": F.when(F.col("error").isNull(), F.lit(201)).otherwise(F.lit(400)),
        "detail": F.col("details"),
        "accepted_records": F.when(F.col("error").isNull(), F.lit(1)).otherwise(F.lit(0)),
    })


def judge_otlp(requests: DataFrame, levels: dict[str, str] | None = None) -> DataFrame:
    """OTLP requests, one row each, with outcome columns and records."""
    judged = otlp.judge_requests(otlp.decode_otlp(requests), decodable_only=False, levels=levels)
    error = (F.when(~F.col("otlp.ok"), F.col("otlp.error"))
             .when(F.col("failed_index").isNotNull(), F.lit(otlp.MAPPING_FAILED)))
    return judged.withColumns({
        "error": error,
        "status": F.when(error.isNull(), F.lit(200)).otherwise(F.lit(400)),
        "detail": F.when(F.col("otlp.ok"), F.col("failed_error")),
        "accepted_records": F.when(error.isNull(), F.col("record_count")).otherwise(F.lit(0)),
    })


def _outcomes(judged: DataFrame) -> DataFrame:
    return judged.select(
        "request_key", "protocol", "received_at",
        F.when(F.col("status") < 300, F.lit("ok")).otherwise(F.lit("error")).alias("result"),
        F.col("status").cast("int").alias("status"), "error", "detail",
        F.col("accepted_records").cast("int").alias("accepted_records"))


def rejects_of(judged: DataFrame) -> DataFrame:
    """Rejected requests of a judged frame, as received, with reason and details."""
    return keep(judged.select("request_key", "protocol", "content_type", "received_at", F.col("error").alias("reason"),
                              F.col("detail").alias("details"), "body"), F.col("reason").isNotNull())


@dataclass
class Ingest:
    """The three outputs of judging a set of requests."""
    rest: DataFrame
    otlp: DataFrame

    def rest_events(self) -> DataFrame:
        """Events of the accepted REST requests."""
        return keep(self.rest.select("request_key", F.lit(0).alias("record_index"), *EVENT_COLUMNS, "error"),
                    F.col("error").isNull()).drop("error")

    def otlp_events(self) -> DataFrame:
        """Events of the accepted OTLP requests."""
        return otlp.accepted_events(keep(
            self.otlp.select("request_key", "received_at", "records", "failed_index", "error"),
            F.col("error").isNull()))

    @property
    def events(self) -> DataFrame:
        return self.rest_events().unionByName(self.otlp_events())

    @property
    def outcomes(self) -> DataFrame:
        return _outcomes(self.rest).unionByName(_outcomes(self.otlp))

    @property
    def rejects(self) -> DataFrame:
        return rejects_of(self.rest).unionByName(rejects_of(self.otlp))

    def persist(self) -> "Ingest":
        """Keep the judged requests for the three outputs of one run."""
        return Ingest(self.rest.persist(), self.otlp.persist())

    def unpersist(self) -> None:
        self.rest.unpersist()
        self.otlp.unpersist()


def ingest_requests(requests: DataFrame, levels: dict[str, str] | None = None) -> Ingest:
    """Judge every request row once; see :class:`Ingest`. ``levels`` renames
    level names before they are checked."""
    return Ingest(judge_rest(requests, levels), judge_otlp(requests, levels))


def request_outcomes(requests: DataFrame) -> DataFrame:
    return ingest_requests(requests).outcomes.drop("detail")


def rejects_by_reason(outcomes: DataFrame) -> DataFrame:
    """Rejected requests per (protocol, error, detail)."""
    return (keep(outcomes, F.col("result") == "error")
            .groupBy("protocol", "error", "detail").agg(F.count(F.lit(1)).alias("requests")))


COUNTERS = ["rest_requests_ok", "rest_requests_error", "otlp_requests_ok",
            "otlp_requests_error", "otlp_records_accepted"]


def counter_values(outcomes: DataFrame) -> DataFrame:
    """The five gateway counters as one wide row (partial aggregation)."""
    rest = F.col("protocol") == "rest"
    ok = F.col("result") == "ok"
    return outcomes.agg(
        F.count_if(rest & ok).alias("rest_requests_ok"),
        F.count_if(rest & ~ok).alias("rest_requests_error"),
        F.count_if(~rest & ok).alias("otlp_requests_ok"),
        F.count_if(~rest & ~ok).alias("otlp_requests_error"),
        F.coalesce(F.sum(F.when(~rest, F.col("accepted_records"))), F.lit(0)).cast("bigint")
        .alias("otlp_records_accepted"))


def counters_long(wide: DataFrame) -> DataFrame:
    """Counter rows (counter, value) from the wide counter row."""
    return wide.select([F.col(c).cast("bigint").alias(c) for c in COUNTERS]).unpivot(
        ids=[], values=COUNTERS, variableColumnName="counter", valueColumnName="value")


def gateway_counters(outcomes: DataFrame) -> DataFrame:
    return counters_long(counter_values(outcomes))


def write_ingest(ingest: Ingest, out: str, batch_id: str) -> int:
    """Write one judged set of requests: events appended to ``<out>/logs``,
    outcomes and rejects to ``<out>/outcomes`` and ``<out>/rejects`` under
    ``batch=<batch_id>``. Writing the same batch id again replaces that
    batch's earlier output, so a replayed micro-batch is idempotent.
    Returns the number of events appended."""
    base = out.rstrip("/")
    for name, frame in (("outcomes", ingest.outcomes), ("rejects", ingest.rejects)):
        frame.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
    return logtable.append_logs(ingest.events, f"{base}/logs", batch_id=batch_id)


def run_ingest(requests: DataFrame, out: str, batch_id: str = "all") -> int:
    """Judge and write every request once (see :func:`write_ingest`)."""
    ingest = ingest_requests(spread(requests))
    with written_once(ingest.rest, "judged-rest") as rest, written_once(ingest.otlp, "judged-otlp") as judged:
        return write_ingest(Ingest(rest, judged), out, batch_id)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The accepted events written under ``out``, with request key and
    record position."""
    stored = logtable.read_stored(spark, f"{out.rstrip('/')}/logs")
    return stored.select("request_key", "record_index", *EVENT_COLUMNS)


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/outcomes").drop("batch")


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/rejects").drop("batch")
