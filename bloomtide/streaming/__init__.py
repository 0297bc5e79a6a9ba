"""Streaming jobs that incrementally update tables from incoming responses and rows.

Rows can arrive months late and must still be counted, so no watermark could safely evict state from
Spark's state store. Each job instead keeps its state in the warehouse, partitioned by day or month and
sorted by key. A micro-batch looks up the affected keys and appends their new rows. Every entry point
processes the available data and returns its table; calling it again with the same ``out_dir`` resumes it.
"""
