"""Whole jobs over a folder of input tables, and catalog publishing.

Every job function takes ``(spark, tables_dir)``: the session and the folder
holding the input tables as ``<name>.parquet``.
"""
