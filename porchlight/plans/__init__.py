"""Batch jobs, organized into one package per domain.

Jobs take and return DataFrames. Each package's ``queries`` module binds them to a data directory as functions of
``(spark, data_dir)``, and its ``sql`` directory holds DuckDB reference implementations of some of them for the tests.
"""
