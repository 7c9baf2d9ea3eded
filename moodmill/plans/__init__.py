"""Predefined jobs that run on a directory of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide DuckDB reference queries that the tests compare the jobs against.
"""
