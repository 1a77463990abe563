"""Predefined jobs and reports over a folder of help desk Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
use a new folder under ``spark.checkpoint.dir`` and never modify ``data_dir``.
"""
