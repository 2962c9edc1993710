"""Spark jobs that turn lists of companies into a searchable table of website embeddings."""

__version__ = "0.1.0"
