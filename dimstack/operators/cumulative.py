"""Cumulative dimensions: each period's snapshot holds every entity seen so
far, with its whole history as an array of structs, oldest first.

Two ways to build it, which agree on history, tier and counters:

* :func:`cumulate_dimension` advances the previous snapshot by one period
  (a full outer join of the snapshot with the period's rows);
* :func:`backfill_dimension` builds every snapshot in one pass, with no
  period loop: one aggregate per entity, then a generated period grid.

Input rows must be one per entity and period; :func:`period_rows` makes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.functions.ordering import key_value, nulls_last_key
from dimstack.functions.tiers import DEFAULT_LABEL, DEFAULT_TIERS, tier
from dimstack.operators.tables import dedupe


@dataclass(frozen=True)
class CumulativeSpec:
    """Names of a cumulative dimension's inputs and outputs.

    ``keys`` identify an entity and ``period`` is the integer period column of
    the input rows.  ``attributes`` are descriptive columns carried on the
    entity; ``stats`` go into the history structs after the period.  The tier
    is computed from the ``measure`` field of the latest struct.
    """

    keys: tuple[str, ...]
    period: str
    attributes: tuple[str, ...]
    stats: tuple[str, ...]
    measure: str
    tiers: tuple[tuple[float, str], ...] = DEFAULT_TIERS
    default_tier: str = DEFAULT_LABEL
    history: str = "history"
    tier: str = "tier"
    since_active: str = "periods_since_active"
    current: str = "current_period"
    active: str = "is_active"


def period_rows(df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """One row per entity and period: the first by the other columns ascending,
    nulls last, so repeated and namesake rows resolve the same way every run."""
    return dedupe(df, [*spec.keys, spec.period])


def stats_struct(spec: CumulativeSpec, prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in (spec.period, *spec.stats)])


def classify_tier(df: DataFrame, measure: str, name: str = "tier", thresholds=DEFAULT_TIERS, default=DEFAULT_LABEL) -> DataFrame:
    """Adds the tier of ``measure``: strict thresholds, null measure gets ``default``."""
    return df.withColumn(name, tier(measure, thresholds, default))


def _status(spec: CumulativeSpec, history: Column, current: Column) -> list[Column]:
    last = F.element_at(history, -1)
    return [
        tier(last.getField(spec.measure), spec.tiers, spec.default_tier).alias(spec.tier),
        (current - last.getField(spec.period)).cast("int").alias(spec.since_active),
        current.cast("int").alias(spec.current),
        (last.getField(spec.period) == current).alias(spec.active),
    ]


def entity_histories(rows: DataFrame, spec: CumulativeSpec, upto: int | None = None) -> DataFrame:
    """One row per entity: its history array (oldest first) and first period.

    Attributes take the value of the latest period where they are not null.
    """
    if upto is not None:
        rows = rows.where(F.col(spec.period) <= F.lit(upto))
    latest = [
        F.max(F.when(F.col(a).isNotNull(), F.struct(F.col(spec.period).alias("p"), F.col(a).alias("v"))))
        .getField("v")
        .alias(a)
        for a in spec.attributes
    ]
    return rows.groupBy(*spec.keys).agg(
        *latest,
        F.array_sort(F.collect_list(stats_struct(spec))).alias(spec.history),
        F.min(spec.period).alias("_first"),
    )


def snapshot_as_of(rows: DataFrame, spec: CumulativeSpec, period: int, with_status: bool = True) -> DataFrame:
    """The snapshot for ``period`` in closed form: what loading every period
    from the first one through ``period`` with :func:`cumulate_dimension`
    produces, computed in one aggregate."""
    h = entity_histories(rows, spec, upto=period)
    cur = F.lit(period)
    if not with_status:
        return h.select(*spec.keys, *spec.attributes, spec.history, cur.cast("int").alias(spec.current))
    return h.select(*spec.keys, *spec.attributes, spec.history, *_status(spec, F.col(spec.history), cur))


def cumulate_history(prev: DataFrame, cur: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """The next history snapshot from the previous one and the period's rows.

    Attributes take the period's non-null value, else the previous one.  The
    history starts, gains one struct, or is carried unchanged; the current
    period advances for absent entities too.
    """
    return _advance(prev, cur, spec, period, with_status=False)


def cumulate_dimension(prev: DataFrame, cur: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """:func:`cumulate_history` plus tier, periods since active and activity.

    The tier is recomputed for active entities and carried otherwise; the
    counter is 0 when active and the previous value plus one otherwise.
    """
    return _advance(prev, cur, spec, period, with_status=True)


def _advance(prev: DataFrame, cur: DataFrame, spec: CumulativeSpec, period: int, with_status: bool) -> DataFrame:
    keys = list(spec.keys)
    today = cur.where(F.col(spec.period) == F.lit(period)).select(
        *keys, *spec.attributes, *[F.col(c) for c in (spec.period, *spec.stats)], F.lit(True).alias("_today")
    )
    y_cols = [*spec.attributes, spec.history] + ([spec.tier, spec.since_active] if with_status else [])
    yesterday = prev.select(*keys, *y_cols, F.lit(True).alias("_yesterday"))
    j = today.alias("t").join(yesterday.alias("y"), keys, "full")
    t_present = F.col("t._today").isNotNull()
    y_present = F.col("y._yesterday").isNotNull()
    new = F.array(stats_struct(spec, "t."))
    history = (
        F.when(t_present & y_present, F.concat(F.col(f"y.{spec.history}"), new))
        .when(t_present, new)
        .otherwise(F.col(f"y.{spec.history}"))
    )
    attrs = [F.coalesce(F.col(f"t.{a}"), F.col(f"y.{a}")).alias(a) for a in spec.attributes]
    out = [*[F.col(k) for k in keys], *attrs, history.alias(spec.history)]
    if with_status:
        out += [
            F.when(t_present, tier(F.col(f"t.{spec.measure}"), spec.tiers, spec.default_tier))
            .otherwise(F.col(f"y.{spec.tier}"))
            .alias(spec.tier),
            F.when(t_present, F.lit(0)).otherwise(F.col(f"y.{spec.since_active}") + 1).cast("int").alias(spec.since_active),
            F.lit(period).cast("int").alias(spec.current),
            t_present.alias(spec.active),
        ]
    else:
        out.append(F.lit(period).cast("int").alias(spec.current))
    return j.select(*out)


def unnest_history(snapshot: DataFrame, keys: Sequence[str], history: str, name: str = "element") -> DataFrame:
    """One row per history element, the struct kept whole; empty or null
    histories give no rows."""
    return snapshot.select(*keys, F.explode(history).alias(name))


def flatten_history(snapshot: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """One row per history element with the struct's fields as columns."""
    return snapshot.select(*keys, F.inline(history))


def first_latest(snapshot: DataFrame, history: str, field: str) -> tuple[Column, Column]:
    """``field`` of the first and of the last history element (null when empty)."""
    first = F.try_element_at(F.col(history), F.lit(1)).getField(field)
    latest = F.try_element_at(F.col(history), F.lit(-1)).getField(field)
    return first, latest


def improvement_ratio(snapshot: DataFrame, keys: Sequence[str], history: str, field: str, name: str = "improvement") -> DataFrame:
    """Latest over first value of ``field``, a zero first value counting as 1,
    sorted descending with nulls first."""
    first, latest = first_latest(snapshot, history, field)
    first = first.cast("double")
    denominator = F.when(first == 0, F.lit(1.0)).otherwise(first)
    ratio = latest.cast("double") / denominator
    return snapshot.select(*keys, ratio.alias(name)).orderBy(F.col(name).desc_nulls_first())


def entity_period_grid(df: DataFrame, keys: Sequence[str], period: str, start: int, stop: int) -> DataFrame:
    """Each entity with every period from its first appearance (not before
    ``start``) through ``stop``; entities first seen after ``stop`` give none.

    Generated per entity with ``sequence``, so there is no join to a spine.
    """
    first = df.groupBy(*keys).agg(F.min(period).alias("_first"))
    return first.where(F.col("_first") <= F.lit(stop)).select(
        *keys, F.explode(F.sequence(F.greatest(F.col("_first"), F.lit(start)), F.lit(stop))).alias(period)
    )


def running_history(grid: DataFrame, rows: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """For every grid row, the structs of all periods up to it, oldest first."""
    h = entity_histories(rows, spec).select(*spec.keys, spec.history)
    g = grid.join(h, list(spec.keys), "inner")
    upto = F.col(spec.period)
    return g.select(
        *spec.keys,
        spec.period,
        F.filter(spec.history, lambda x: x.getField(spec.period) <= upto).alias(spec.history),
    )


def static_attributes(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """The greatest non-null value of each attribute over all of an entity's rows."""
    return df.groupBy(*keys).agg(*[F.max(a).alias(a) for a in attrs])


def backfill_dimension(df: DataFrame, spec: CumulativeSpec, start: int, stop: int) -> DataFrame:
    """All snapshots from ``start`` through ``stop`` in one pass.

    ``df`` is the raw input, repeats allowed.  Per entity and period the first
    row (other columns ascending, nulls last) supplies the stats, while the
    attributes are the greatest non-null value over all of the entity's raw
    rows, later periods included.  The tier comes from the last struct, the
    counter is the period minus that struct's period, and the entity is
    active when they are equal.

    Plan: one map-side-combined aggregate per (entity, period), one per
    entity, then ``explode(sequence(...))`` for the grid.  The grid keeps the
    entity partitioning, so later windows by entity need no further shuffle.
    """
    keys = list(spec.keys)
    others = [c for c in df.columns if c not in keys and c != spec.period]
    order_key = nulls_last_key(others)
    idx = {c: i for i, c in enumerate(others)}
    per_period = df.groupBy(*keys, spec.period).agg(
        F.min(order_key).alias("_first"), *[F.max(a).alias(a) for a in spec.attributes]
    )
    struct = F.struct(
        F.col(spec.period).alias(spec.period), *[key_value("_first", idx[s]).alias(s) for s in spec.stats]
    )
    per_entity = per_period.groupBy(*keys).agg(
        *[F.max(a).alias(a) for a in spec.attributes],
        F.array_sort(F.collect_list(struct)).alias("_all"),
        F.min(spec.period).alias("_first_period"),
    )
    grid = per_entity.where(F.col("_first_period") <= F.lit(stop)).select(
        *keys,
        *spec.attributes,
        "_all",
        F.explode(F.sequence(F.greatest(F.col("_first_period"), F.lit(start)), F.lit(stop))).alias("_cur"),
    )
    cur = F.col("_cur")
    history = F.filter("_all", lambda x: x.getField(spec.period) <= cur)
    with_history = grid.select(*keys, *spec.attributes, history.alias(spec.history), "_cur")
    return with_history.select(*keys, *spec.attributes, spec.history, *_status(spec, F.col(spec.history), cur))
