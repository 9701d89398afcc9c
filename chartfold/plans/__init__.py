"""Predefined queries and jobs over a folder of source tables.

Each takes ``(spark, folder)`` and returns a DataFrame. Jobs that write data also take ``output``, which
defaults to a scratch folder that exists for the lifetime of the Spark application.

The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent check.
"""
