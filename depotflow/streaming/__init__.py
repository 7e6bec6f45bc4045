"""Structured Streaming jobs: export requests and the activity log as streams.

Sinks are keyed by micro-batch: each batch writes ``.../batch=<epoch>`` with
overwrite, so a batch replayed after a restart replaces its own earlier
attempt, and the checkpoint makes the source resume where it stopped.
"""
