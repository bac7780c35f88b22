"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
