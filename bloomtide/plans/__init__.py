"""Batch jobs. Every entry point takes ``(spark, data_dir)`` and returns a DataFrame."""
