"""Structured Streaming jobs.

These are called like the batch jobs. Each processes the data that has arrived since its last run on the same target
and returns its stored result. Setting ``every`` to a trigger interval, such as '10 minutes', keeps it running instead.
``files_per_batch`` (``dumps_per_batch`` for dump streams) limits the input per commit and does not affect the result.
"""
