"""Runnable jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the input
tables as ``<name>.parquet``. Jobs that write output also accept ``out_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
