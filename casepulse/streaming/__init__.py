"""Structured Streaming versions of the ingestion, alerting and aggregation jobs.

All queries keep their progress in a checkpoint folder, so a stopped query resumes where it
left off: sinks are Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writers that are idempotent per batch id.
"""
