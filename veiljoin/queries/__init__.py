"""Predefined jobs over a folder of standard tables.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``, writes only to scratch
space, and returns a DataFrame. Where the result can be expressed in SQL, a DuckDB reference query
is defined next to the job: a private job must return exactly what its plaintext equivalent does.
"""
