"""Predefined queries over a directory of ``<name>.parquet`` tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new
store in the checkpoint directory and return what the job wrote; ``data_dir`` is never modified.

Where a result can be expressed in SQL, the constant after the query holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two.
"""
