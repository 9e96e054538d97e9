"""Runnable jobs, with one package per subject area.

A job is a function ``(spark, data_dir, **options)`` that reads the warehouse tables in ``data_dir`` and returns its
result. Jobs that write output accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``
for each run. The ``.sql`` file next to a job is the equivalent DuckDB query, which the tests use to verify its result.
"""
