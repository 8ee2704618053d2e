"""Predefined queries over a folder of monitoring tables, each a function of ``(spark, data_dir)``.

Queries that run a full job write its output to a new path in the shared folder. The ``..._sql``
modules provide independent DuckDB SQL reference implementations for the tests.
"""
