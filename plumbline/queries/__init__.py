"""Predefined queries: functions that take ``(spark, data_dir)`` and read Parquet tables from it.

Each runs one job with fixed settings and returns its result. Queries that write data use a new
subdirectory of the cluster's checkpoint directory. The ``*_sql`` modules provide independent
reference implementations in DuckDB SQL, which the tests compare against.
"""
