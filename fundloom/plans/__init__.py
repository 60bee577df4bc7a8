"""Spark jobs, organized into one package per domain.

In each package, `queries.py` contains the entry points that take `(spark, data_dir)`. The other modules contain
the logic as DataFrame transformations. `sql/` reproduces the results in SQL for cross-checking.
"""
