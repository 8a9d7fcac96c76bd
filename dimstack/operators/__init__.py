"""Generic ``DataFrame -> DataFrame`` operators.

They take column names as parameters and know nothing about any domain:
``tables`` (keys, dedupe, upsert, conformance), ``cumulative`` (history
arrays), ``scd`` (type 2 dimensions), ``graph`` (vertices and edges),
``facts`` (enrichment and rates), ``activity`` (date lists and masks) and
``metrics`` (monthly arrays).
"""
