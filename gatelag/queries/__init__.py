"""Predefined queries over a data folder. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A data folder contains the Parquet tables described in ``gatelag.sources.tables``. Queries that write data take
an ``output`` folder, which defaults to scratch space. Each module has a companion ``*_sql`` module with DuckDB
reference queries for the results that can be expressed in SQL; the tests compare the Spark results against them.
"""
