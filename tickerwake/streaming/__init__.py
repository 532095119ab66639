"""Structured Streaming jobs that keep the job tables current as landed rows arrive.

Every job reads a landed table as a file stream, checkpoints its progress and
writes each micro-batch with an idempotent upsert or a per-batch partition, so
a restart neither loses nor repeats rows.
"""
