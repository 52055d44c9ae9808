"""Batch jobs: the workflow and its related checks, reports and dashboard queries.

A *job* is a function that takes a session and `data_dir`, the directory of input tables, and
returns a DataFrame. Jobs write output tables under `out_dir`, by default a new directory in the
session's `spark.checkpoint.dir`. The `*_sql` modules contain the equivalent DuckDB SQL queries.
"""
