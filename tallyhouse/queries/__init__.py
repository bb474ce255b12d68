"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is an :class:`~tallyhouse.sources.archive.Archive`. A query that wraps a job runs it
against a new warehouse under the session's shared folder and returns the published output. Where
the result can be expressed exactly in SQL, a ``.sql`` file next to the query defines it.
"""
