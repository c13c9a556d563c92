"""Batch jobs.

Each job is a function `(spark, data_dir)` that returns a DataFrame. Jobs that write output also take `out_dir`, and all
other settings are keyword arguments. Most modules have a companion `_sql` module with a reference implementation in
plain DuckDB SQL; the tests check that both produce the same results.
"""
