"""Ordering keys that put nulls last, for picking one row out of a group.

``min`` over a struct compares field by field, and Spark orders a null field
first.  Pairing every value with its null flag, ``(value IS NULL, value)``,
turns that into "ascending, nulls last" for each column in turn, so
``min(nulls_last_key(cols))`` is the first row of a group by those columns.
As an aggregate it is combined on the map side before any shuffle, so a key
with many copies costs at most one row per map task on the wire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that sorts rows by ``columns`` ascending with nulls last.

    Field ``v<i>`` holds the value of ``columns[i]``; use :func:`key_value` to
    read it back from an aggregated key.
    """
    fields = []
    for i, name in enumerate(columns):
        c = F.col(name)
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def key_value(key: str, i: int) -> Column:
    """Value of the ``i``-th ordering column inside the key struct ``key``."""
    return F.col(key).getField(f"v{i}")
