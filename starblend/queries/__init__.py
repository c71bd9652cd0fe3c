"""Predefined queries: functions of `(spark, data_dir)` over a directory containing the nine Parquet tables.

Each module has a sibling `*_sql` module with reference implementations in plain DuckDB SQL. The SQL is
written for clarity rather than scale, and the tests compare every query against it.
"""
