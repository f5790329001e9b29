"""Built-in queries over a folder of Parquet tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries expressible in plain SQL have a matching `_SQL` constant with a DuckDB reference implementation. It reads the
tables as views, uses a naive approach (windows, joins, all-pairs comparisons), and is only run by the tests.
"""
