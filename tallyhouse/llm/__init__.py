"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Spark partitions, shuffles and joins
the data; within each task, NumPy and Arrow process a few megabytes of text at a time.
"""
