"""Threshold tiers: the first label whose threshold the measure strictly exceeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tiers of points per game, highest first: above 20 is a star, above 15
# good, above 10 average; everything else, null included, is bad.
DEFAULT_TIERS: tuple[tuple[float, str], ...] = ((20, "star"), (15, "good"), (10, "average"))
DEFAULT_LABEL = "bad"


def tier(
    measure: Column | str,
    thresholds: Sequence[tuple[float, str]] = DEFAULT_TIERS,
    default: str = DEFAULT_LABEL,
) -> Column:
    """Label of the first ``(threshold, label)`` with ``measure > threshold``.

    Thresholds are tried in the order given and are strict, so a value equal
    to a threshold falls to the next tier.  A null measure gets ``default``.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    out = None
    for threshold, label in thresholds:
        cond = m > F.lit(threshold)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
