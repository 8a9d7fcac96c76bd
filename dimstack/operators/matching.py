"""Match names that are spelt differently in two sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """The text, and the text without each of its characters."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), cut))


def _blocks(names: DataFrame, name: str, distance: int) -> DataFrame:
    """One row per name and hash of what deleting up to ``distance`` characters leaves of it."""
    left = F.array(name)
    for _ in range(distance):
        left = F.array_distinct(F.flatten(F.transform(left, _without_one)))
    return names.select(name, F.explode(F.array_distinct(F.transform(left, lambda rest: F.xxhash64(rest)))).alias("_block"))


def closest_names(left: DataFrame, right: DataFrame, distance: int = 2) -> DataFrame:
    """Per name of ``left`` (its only column), the names of ``right`` that are
    closest to it, if within ``distance`` single-character edits.

    Names that both sides have need no match and are left out, as are nulls.
    Two names within n edits share what deleting at most n characters of each
    leaves, so comparing only names that share such a rest misses none.  These
    blocks stay small, however many players share a surname.
    """
    (a,), (b,) = left.columns, right.columns
    left, right = (side.where(F.col(c).isNotNull()).distinct() for side, c in ((left, a), (right, b)))
    only_left = left.join(right, F.col(a) == F.col(b), "left_anti")
    only_right = right.join(left, F.col(a) == F.col(b), "left_anti")
    pairs = _blocks(only_left, a, distance).join(_blocks(only_right, b, distance), "_block").select(a, b).distinct()
    near = pairs.withColumn("distance", F.levenshtein(a, b)).where(F.col("distance") <= distance)
    best = near.groupBy(a).agg(F.min(F.struct("distance")).alias("_best"))
    return near.join(best, a).where(F.col("distance") == F.col("_best.distance")).select(a, b, "distance")
