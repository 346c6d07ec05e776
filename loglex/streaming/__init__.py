"""Structured Streaming jobs over a log topic: decode, ingest to Parquet, running counts."""
