"""Batch jobs. Each takes `(spark, source_dir, output_dir=None)` and returns its result as a DataFrame.

A job reads from a `Lake`, applies operators, writes any persistent outputs and logs a summary. The `sql`
directory contains equivalent DuckDB reference queries that the tests use to verify job results.
"""
