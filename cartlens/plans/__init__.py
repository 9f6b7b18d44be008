"""Runnable jobs.

A job takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.

The ``*_sql`` modules define equivalent queries in plain DuckDB SQL. The tests compare each
job's output with its reference query.
"""
