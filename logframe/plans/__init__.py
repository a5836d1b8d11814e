"""Aggregations over the log table: panels, rankings, upkeep and counters."""
