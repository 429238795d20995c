"""Structured Streaming versions of the ingest jobs.

Every job reads its input table as a file stream, processes what is
available (``availableNow``), and writes through sinks that make restarts
safe: Parquet file sinks (exactly-once through their commit log) or
``foreachBatch`` writers that overwrite one folder per batch id, so a replayed
batch replaces its own earlier output.
"""
