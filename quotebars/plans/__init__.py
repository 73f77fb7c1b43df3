"""Named queries. Each takes a session and a data directory (see `sources.dataset`) and returns a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir`, then read and return the output.
"""
