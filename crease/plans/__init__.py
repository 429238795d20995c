"""End-to-end queries and jobs over the cricket tables.

Every query is a pure function of DataFrames (composable, lazy) plus a
``*_job(spark, tables_dir, ...)`` wrapper that reads the tables of a warehouse
folder and applies it. Constants ending in ``_SQL`` state the same result in
DuckDB SQL over views named after the tables; the tests compare the two.
"""
