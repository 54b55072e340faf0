"""Operators that turn a raw document collection into training data for language models.

Each module holds one operator as functions of DataFrames: removing repeated lines, near copies,
exact copies and repeated passages, judging URLs and text quality, mixing sources, sharding, and
packing token sequences. ``queries`` applies each one to a folder of tables.

A document is a row with an id and a text. Rows that repeat both are copies of one document and
get the same decision; null texts count as empty.
"""
