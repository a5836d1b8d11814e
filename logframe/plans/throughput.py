"""Ingest throughput: accepted events per second for each request format."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.session import work_path
from logframe.sources import gateway, logtable
from logframe.sources.otlp import otlp_route

FIGURES = "format string, requests long, events long, seconds double, events_per_second double"
FORMATS = ["rest", "otlp_json", "otlp_protobuf"]


def _format():
    route = otlp_route(F.col("protocol"), F.col("content_type"))
    return F.when(F.col("protocol") == "rest", "rest").otherwise(F.concat(F.lit("otlp_"), route))


def measure_ingest(read_requests) -> DataFrame:
    """One row per format: its requests, their accepted events, and how long it
    took from reading the requests to having every event in a log table.

    ``read_requests`` opens the requests anew for each format, and each has its
    own table, so no format gains from another's work."""
    figures = []
    for name in FORMATS:
        start = time.monotonic()
        requests = read_requests().where(_format() == name)
        judged = gateway.ingest_requests(requests)
        accepted = judged.rest_events() if name == "rest" else judged.otlp_events()
        events = logtable.append_logs(accepted, work_path(requests.sparkSession, f"throughput-{name}"))
        seconds = time.monotonic() - start
        figures.append((name, requests.count(), events, seconds, events / seconds))
    return requests.sparkSession.createDataFrame(figures, FIGURES)


def record(figures: DataFrame, path: str, scale: str) -> None:
    """Keep a run's figures under the name of its scale, beside all earlier ones."""
    (figures.coalesce(1).withColumns({"scale": F.lit(scale), "measured_at": F.current_timestamp(), "run": F.lit(uuid.uuid4().hex)})
     .write.mode("append").parquet(path))


def read_record(spark: SparkSession, path: str) -> DataFrame:
    """The newest run's figures for every scale that was ever measured."""
    runs = spark.read.schema(f"{FIGURES}, scale string, measured_at timestamp, run string").parquet(path)
    newest = F.dense_rank().over(Window.partitionBy("scale").orderBy(F.desc("measured_at"), "run"))
    return runs.withColumn("n", newest).where("n = 1").drop("n", "run")
