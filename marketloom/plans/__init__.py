"""Ready-to-run queries and batch jobs.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs also take
``out_dir``, which defaults to a new subdirectory of the cluster's shared directory.

The ``*_sql`` modules contain equivalent DuckDB SQL that the tests use as a reference.
"""
