"""Structured Streaming versions of the counting jobs.

Each job reads records as they arrive, keeps its running aggregates in the
query's checkpointed state store, and after every micro-batch writes the
changed rows to an output table. Output is written per batch id with
overwrite, so a batch replayed after a failure replaces its own earlier
attempt instead of adding to it; together with the checkpoint this makes a
stopped job resume without losing or double counting records.
"""
