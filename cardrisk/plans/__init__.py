"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying
job to choose the location. The ``*_sql`` modules implement the exact (non-approximate) queries in
DuckDB SQL, and the tests compare the results of both implementations.
"""
