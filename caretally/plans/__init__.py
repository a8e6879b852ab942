"""Named queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
scratch directory and return the data read back from it. Where a query can be expressed in SQL, an
adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
