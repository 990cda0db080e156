"""Readers with declared schemas, file ingest and versioned sinks."""
