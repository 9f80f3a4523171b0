"""Predefined queries over the shop's tables in a data directory, using the default thresholds.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables also accept ``output``, which
defaults to a new directory under ``spark.checkpoint.dir``. Streaming jobs process their input table as a backlog.

The ``*_sql`` modules provide independent reference implementations in DuckDB SQL, which the tests compare against.
"""
