"""Readers: folders of Parquet tables, raw text files, category lists and message streams."""
