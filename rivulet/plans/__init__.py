"""End-to-end batch jobs and queries.

Query functions take ``(spark, tables_dir)`` where ``tables_dir`` is a folder
holding one ``<table>.parquet`` per input table, and return a DataFrame.
Job functions (``run_*``) also write their sinks.
"""
