"""Scalar and aggregate functions.

All modules except `arrow` and `solvers` use only Spark built-ins. Their functions take and return Spark SQL
expression strings for `selectExpr`, `where` or `expr`, so a whole parser needs one JVM call instead of hundreds.
"""
