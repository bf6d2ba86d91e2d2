"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables or models also
take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.

Most modules have a companion ``_sql`` module with a reference implementation in plain DuckDB SQL.
The tests compare their results.
"""
