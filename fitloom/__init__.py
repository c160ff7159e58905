"""Supervised learning on large tables with PySpark: ingest, clean, profile, split, fit, select and audit.

Every job is a function ``job(spark, data_dir, ..., output_dir=None)`` that reads the tables described in
``fitloom.tables`` from ``data_dir``, writes its results under ``output_dir`` and returns the primary result.
"""
