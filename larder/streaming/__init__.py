"""Structured Streaming jobs that keep tables up to date as exports, edits and samples arrive.

Each entry point takes `(spark, data_dir, out_dir)`, processes the input files that are new since
the checkpoint under `out_dir` and then stops, which suits scheduled runs. The underlying job
classes accept any stream and can also run continuously.
"""
