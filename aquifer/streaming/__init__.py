"""Structured Streaming jobs: decode, tap, score and keep keyed tables current.

Every job checkpoints its progress, so a stopped query resumes where it left
off. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
upserts into keyed tables that are idempotent under replay.
"""
