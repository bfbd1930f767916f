"""Batch jobs. Each reads its inputs, validates their columns and returns its result as a DataFrame.

Jobs that take a `data_dir` read each table from `<data_dir>/<table>.parquet`, which may be a file or a directory.
"""
