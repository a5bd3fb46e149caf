"""Operators that prepare text, vectors and web pages for model training.

Each module holds one operator with its query over the tables of a folder.
Operators take DataFrames and column names; queries read ``<folder>/<table>.parquet``.
"""
