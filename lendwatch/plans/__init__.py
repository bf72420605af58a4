"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that persist output also take ``root``, the datamart to write to. If it is omitted, they use a
temporary datamart scoped to the application. Each ``x_sql`` module is a plain DuckDB SQL reference
implementation of module ``x``, which the tests compare results against.
"""
