"""Named queries over a directory of input tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. Queries that write output also accept a ``work_dir``,
which defaults to a new directory in the shared scratch space that is kept for the lifetime of the application. The
``*_sql`` modules provide equivalent DuckDB SQL queries for independent verification.
"""
