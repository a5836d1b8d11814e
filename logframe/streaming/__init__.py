"""Structured Streaming jobs: topic fan-in, topic to log table, the gateway
as a stream, running counters and live trends.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch under its own batch id, so a batch replayed after a crash
replaces its own earlier output and a restart resumes after the last
committed batch. No job uses a watermark: late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logframe.session import prepare
from logframe.sources.fs import Files


def open_stream(spark: SparkSession, schema: StructType, source: str | DataFrame, files_per_trigger: int) -> DataFrame:
    """``source`` as a stream: a streaming DataFrame with the columns of
    ``schema`` is taken as it is, whatever it reads from. A folder is watched
    for Parquet files, at most ``files_per_trigger`` per micro-batch; the name
    of one file watches its folder for that name only."""
    prepare(spark)
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if Files(spark).is_file(source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a stream. Without ``every`` it processes what is present at start;
    this call waits for that and raises its errors. With an interval such as
    "10 seconds" the query keeps running, one micro-batch per interval, and is
    returned at once for the caller to await or stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
