"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new
scratch directory; call the functions in ``jobs`` and ``streaming`` to choose the output paths.

Each module has a matching ``*_sql`` module with reference implementations in DuckDB SQL. The tests
compare their results.
"""
