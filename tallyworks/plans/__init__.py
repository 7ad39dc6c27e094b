"""Runnable jobs: each reads a data directory, applies operators and returns a DataFrame.

Every job takes ``(spark, data_dir)``. Jobs that write also take an `output` directory, which
defaults to a new directory in the session's scratch space. The ``*_sql`` modules provide equivalent
single-node SQL queries that the tests use as reference implementations.
"""
