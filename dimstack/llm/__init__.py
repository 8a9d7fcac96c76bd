"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it.  The operators take DataFrames and
column names; ``jobs`` applies them to a folder of corpus tables.
"""
