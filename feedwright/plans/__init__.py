"""Predefined queries over a directory of feed tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. It reads ``<data_dir>/<table>.parquet``
and writes any output to a new directory under ``spark.checkpoint.dir``. Each area has a companion
``<area>_sql`` module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
