"""Whole jobs: read a folder of input tables and return one result DataFrame.

Each job function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet file or folder per input table, named after the table.
"""
