"""Flags from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_token(col: Column | str, token: str) -> Column:
    """True if the text contains ``token`` (case-sensitive); false for null text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.instr(c, token) > 0, F.lit(False))
