"""Operators that prepare text for training language models.

Document operators require the columns ``doc_id`` and ``text``. They return one row per input row, with
``doc_id``, the result columns, and the original row in a ``document`` struct. Nesting preserves all input
columns and avoids name collisions with the results, while Spark can still prune unused columns.
"""
