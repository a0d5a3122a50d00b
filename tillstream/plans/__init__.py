"""End-to-end jobs, grouped by domain.

Each job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs
that write tables also take a dedicated ``work_dir`` and resume when rerun with the same one. If it
is omitted, they use a new directory under ``spark.checkpoint.dir``.

The ``.sql`` files next to the jobs contain equivalent DuckDB queries used by the tests.
"""
