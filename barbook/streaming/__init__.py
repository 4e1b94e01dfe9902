"""Structured Streaming jobs: the ingest, the daily report, price alerts and delivery matching.

All read files as they land in a folder and write each micro-batch idempotently,
so a restart from the checkpoint replays at most the last uncommitted batch
without loss or doubling."""
