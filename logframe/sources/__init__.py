"""Decoders and table readers/writers: REST, OTLP, wire JSON, log table."""
