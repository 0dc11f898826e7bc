"""Structured Streaming jobs: incremental loads, live summaries and upserts.

Every job takes a streaming DataFrame (files landing in a folder, or a
Kafka topic) plus a checkpoint location, and returns the started
``StreamingQuery``. Sources track progress in the checkpoint and sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers that are
idempotent per batch, so a stop and restart neither loses nor repeats input.
"""
