"""Structured Streaming jobs: continuous landing, fact appends and feed monitoring.

Each job keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped; sinks are either Spark's exactly-once file sink
or idempotent per-batch writes.
"""
