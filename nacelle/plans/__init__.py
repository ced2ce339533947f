"""Named queries: each reads the tables of a data folder and returns a DataFrame.

Every query function takes ``(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` per table. Where a query's result can be stated in plain
SQL, the module carries that SQL as a constant, written for DuckDB over the
same tables registered as views under their names; the tests compare the two.
"""
