"""Continuous ingestion and incremental state with Structured Streaming.

Sources are folders where page or raw-table files land.  Appending streams
use the file sink, whose metadata log gives exactly-once output across
restarts, or write a folder per micro-batch that a replay replaces.  The newest
snapshot per record is a versioned table with one row per key, so merging rows
again changes nothing.  Running counts keep one partition per micro-batch.
"""
