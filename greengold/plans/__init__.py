"""Batch jobs, organized by domain.

Every job is a function ``job(spark, source, target=None, **options)`` that returns its result as a
DataFrame. ``source`` holds the input tables and ``target`` the output tables; see
:class:`greengold.sources.store.Store`. Time-dependent jobs take the run time as ``as_of``.
"""
