"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write files also take an ``output`` directory and write to their own subdirectory of it.
The default is a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
independent DuckDB reference queries that the tests compare the jobs against.
"""
