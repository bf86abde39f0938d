"""End-to-end jobs.  Each takes ``(spark, folder, ...)`` and returns a DataFrame."""
