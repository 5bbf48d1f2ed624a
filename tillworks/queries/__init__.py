"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables described in :mod:`tillworks.queries.inputs`. Queries that
write output use a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains
equivalent DuckDB SQL queries, and the tests compare the results of both implementations.
"""
