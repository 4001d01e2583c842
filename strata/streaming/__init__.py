"""Structured Streaming versions of ingestion, snapshot tracking and the feature table.

Each function takes a streaming DataFrame and starts a query whose sink is written idempotently
per micro-batch (or is a state-store aggregation), so a restart from the checkpoint replays a batch
without losing or duplicating rows.
"""
