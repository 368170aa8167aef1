"""Read-only reporting queries over the tables.

Each module defines DataFrame transformations first, followed by ``(spark, data_dir)`` wrappers
that read the input tables from a data directory. A companion ``_sql`` module implements the same
reports in DuckDB SQL as an independent check.
"""
