"""Fact tables: enrichment from a header table, flags, measures and rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.functions.text import contains_token
from dimstack.operators.tables import dedupe


def enrich_dedupe(
    detail: DataFrame,
    header: DataFrame,
    on: str,
    carry: Sequence[str],
    keys: Sequence[str],
    earliest: str,
) -> DataFrame:
    """Detail rows with header columns ``carry`` attached, orphans dropped,
    one row per ``keys``: the one with the earliest ``earliest``, then the
    first by the other detail columns ascending, nulls last.

    The header is first reduced to one row per ``on`` (earliest ``earliest``,
    then the carried columns ascending), and the detail to one row per key,
    both before the join.  Since the two choices are independent this equals
    choosing after the join, but the join sees no repeated rows.
    """
    carry = list(carry)
    h = dedupe(header.select(on, *carry), [on], [earliest, *[c for c in carry if c != earliest]])
    d = dedupe(detail, keys)
    return d.join(h, on, "inner").select(*detail.columns, *carry)


def keyword_flags(df: DataFrame, col: str, tokens: Mapping[str, str]) -> DataFrame:
    """One boolean column per ``name: token``, true when ``col`` contains the
    token (case-sensitive); null text gives false."""
    return df.withColumns({name: contains_token(col, token) for name, token in tokens.items()})


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column) -> DataFrame:
    """All dimension columns followed by all fact columns; a repeated
    dimension key multiplies its fact rows and unmatched facts are dropped.
    Spark broadcasts the dimension when its measured size is small."""
    return dim.join(fact, on, "inner").select(*[dim[c] for c in dim.columns], *[fact[c] for c in fact.columns])


def flag_rate(
    fact: DataFrame, by: Sequence[str], flag: str, measure: str | None = None, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Per group: rows, flagged rows, their ratio and optionally the sum of
    ``measure``; highest ratio first."""
    n = dict(rows="rows", flagged="flagged", ratio="ratio", total="total")
    n.update(names or {})
    aggs = [F.count(F.lit(1)).alias(n["rows"])]
    if measure:
        aggs.append(F.sum(measure).alias(n["total"]))
    aggs.append(F.count_if(F.col(flag)).alias(n["flagged"]))
    out = fact.groupBy(*by).agg(*aggs)
    out = out.withColumn(n["ratio"], F.col(n["flagged"]).cast("double") / F.col(n["rows"]))
    return out.orderBy(F.col(n["ratio"]).desc_nulls_first())


def flag_rate_by_segment(
    fact: DataFrame, by: Sequence[str], segment: str, flag: str, measure: str, names: Mapping[str, str] | None = None
) -> DataFrame:
    """:func:`flag_rate` split by ``segment``, with the sum of ``measure``."""
    return flag_rate(fact, [*by, segment], flag, measure, names)
