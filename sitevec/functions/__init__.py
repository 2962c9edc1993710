"""Column expressions using only Spark built-ins; none triggers a job or starts a Python worker."""
