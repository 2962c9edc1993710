"""Structured Streaming jobs.

Each ``start_*`` function accepts any stream with the expected schema and resumes from its
checkpoint. Functions that take ``(spark, data_dir)`` run a backfill: they replay a stored table
through one of these jobs in several batches and return the resulting table.
"""
