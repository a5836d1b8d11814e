"""logframe: log ingestion and log analytics as Spark DataFrame jobs.

Raw REST and OpenTelemetry (OTLP) ingest requests, or flat JSON messages
read from ingestion topics, become one validated event schema. Accepted
events land in a day-partitioned Parquet log table; rejected input is set
aside with a reason. Dashboard panels, rankings, upkeep reports and
counters are plain functions from DataFrame to DataFrame.
"""

__version__ = "0.1.0"
