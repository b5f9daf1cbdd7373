"""Preparing text for language-model training: deduplication, extraction, filtering, mixing.

Nothing else in the library imports this subpackage. Operators take and return
DataFrames; ``jobs`` reads the corpus tables under a folder and applies them.
Functions that run in Python on the executors need this package, numpy and pyarrow there.
"""
