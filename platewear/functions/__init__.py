"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings for ``selectExpr`` or ``expr``. This lets a table with
seventy derived columns be declared in one call instead of thousands of Python-JVM round trips.
"""
