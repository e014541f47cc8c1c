"""tally: batch and streaming analytics on Spark for prose text, follower graphs,
TCP flow logs and airline flight records.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst prunes columns, pushes filters into the scan and plans
partial (map-side) aggregation. Readers and writers for the raw text formats
live in :mod:`tally.sources`; the jobs live in :mod:`tally.plans`; streaming
variants live in :mod:`tally.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
