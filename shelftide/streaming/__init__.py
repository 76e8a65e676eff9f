"""Structured Streaming queries that incrementally update a store's tables.

No query uses a watermark, because backfilled data may arrive weeks late and must still be processed. Each
micro-batch is a single idempotent commit, so a restart neither loses nor
duplicates rows. Only one query or job may write to a store at a time.
"""
