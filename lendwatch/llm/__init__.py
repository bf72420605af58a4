"""Operators that turn a raw text corpus into training data: filters, scans, deduplication and tokenization.

Each operator reads only the specified columns, so other input columns cannot collide with its internal ones.
Reports have one row per input row, including duplicate rows and null ids. Functions named ``drop_*``
filter the input rows and preserve all columns. Null text is treated as empty.
"""
