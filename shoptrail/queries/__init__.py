"""Predefined queries over a directory of the shop's tables. Each takes ``(spark, data_dir)``.

Where a result can be expressed in SQL, a ``..._SQL`` constant next to the query holds a reference
implementation in DuckDB's dialect, written for clarity rather than scale. The tests compare each query against it.

Queries that write a table do so in a new directory under ``spark.checkpoint.dir``. To choose the
output path, call the underlying job or sink directly.
"""
