"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the underlying job to choose the location. The
``*_sql`` modules contain the equivalent DuckDB reference queries used by the tests.
"""
