"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads the input tables in ``data_dir`` and returns its result.
Jobs that write output also take ``out_dir``, which defaults to a new directory under the session's
shared directory, and write only to a subdirectory named after the job. Jobs share stores or queues
only when they are given the same ``stores_dir`` or ``queues_dir``.
Each ``x_sql`` module holds the DuckDB reference queries used to test module ``x``.
"""
