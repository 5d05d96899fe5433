"""Structured Streaming jobs: topic landing, trade table load, running and
windowed averages, counter relay, ordered relay and archive, frame ingest.

Every job reads a streaming DataFrame, keeps its progress in a checkpoint
folder and writes each micro-batch idempotently (a retried batch replaces its
own output), so a stopped job resumes without losing or repeating records.
"""
