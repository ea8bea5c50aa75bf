"""Built-in queries over a folder of input tables.

Each query takes a Spark session and the folder path and returns a DataFrame. Queries that write
tables use a new warehouse under ``spark.checkpoint.dir`` and return the data read back from it.
The input folder is never modified.

The ``.sql`` files alongside the queries are reference implementations in plain DuckDB
SQL. The tests compare the results of both.
"""
