"""Type 2 slowly changing dimensions: one row per run of unchanged state.

An entity's state is a tuple of tracked columns.  A streak is a maximal run
of consecutive periods with an equal state, compared null-safely, and each
streak becomes one interval ``[start, end]``, both ends included.

:func:`scd2_backfill` builds the dimension from per-period state rows in one
pass; :func:`scd2_increment` advances a stored version by one period using
only that version and the new period's state rows.  They agree when an
entity's periods have no gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def change_flags(
    df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str], previous_prefix: str = "previous_"
) -> DataFrame:
    """Adds the previous period's value of each tracked column and ``changed``:
    1 if any differs from the previous row (a change to or from null counts),
    0 otherwise and for an entity's first row."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = {c: F.lag(c, 1).over(w) for c in tracked}
    out = df.select("*", *[prev[c].alias(previous_prefix + c) for c in tracked])
    first = F.lag(F.lit(1), 1).over(w).isNull()
    same = _same([F.col(c) for c in tracked], [F.col(previous_prefix + c) for c in tracked])
    return out.withColumn("changed", F.when(first | same, F.lit(0)).otherwise(F.lit(1)))


def streak_ids(df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str]) -> DataFrame:
    """Adds ``streak_id``: the running sum of ``changed`` over the entity's
    periods, numbering runs of equal state from 0.  Both windows share one
    partitioning and ordering, so they cost a single shuffle."""
    flagged = change_flags(df, keys, period, tracked)
    w = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("streak_id", F.sum("changed").over(w).cast("long"))


def scd2_backfill(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    start: str = "start_period",
    end: str = "end_period",
    current: str = "current_period",
) -> DataFrame:
    """One row per entity and streak up to ``as_of``: the state, first and
    last period of the run, and ``as_of`` as the version stamp.  An entity
    returning to an earlier state gets a new row, so intervals never overlap.
    """
    rows = df.where(F.col(period) <= F.lit(as_of)).select(*keys, period, *tracked)
    streaks = streak_ids(rows, keys, period, tracked)
    return streaks.groupBy(*keys, "streak_id").agg(
        *[F.first(c).alias(c) for c in tracked],
        F.min(period).cast("int").alias(start),
        F.max(period).cast("int").alias(end),
    ).select(*keys, *tracked, start, end, F.lit(as_of).cast("int").alias(current))


def state_spans(
    df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str], start: str = "start_period", end: str = "end_period"
) -> DataFrame:
    """First and last period in which each state was ever held.  A state left
    and resumed gives one span covering both, so spans may overlap."""
    return df.groupBy(*keys, *tracked).agg(
        F.min(period).cast("int").alias(start), F.max(period).cast("int").alias(end)
    )


def _open_join(scd: DataFrame, snapshot: DataFrame, keys, tracked, end: str, previous: int):
    open_rows = scd.where(F.col(end) == F.lit(previous)).withColumn("_old", F.lit(True))
    new = snapshot.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in tracked], F.lit(True).alias("_new"))
    return open_rows.join(new, list(keys), "full")


def scd2_classify(
    scd: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: int,
    start: str = "start_period",
    end: str = "end_period",
    label: str = "label",
) -> DataFrame:
    """Labels each stored row and each newcomer for the step to ``period``.

    ``historical``: closed before ``period - 1``; for rows ending at
    ``period - 1``: ``unchanged`` or ``changed`` by the new state (null-safe),
    or ``missing`` when the entity has no row in ``snapshot``; ``new``: an
    entity of ``snapshot`` with no row ending at ``period - 1``, whose start is
    ``period``.  Closed rows bypass the join.
    """
    previous = period - 1
    historical = scd.where(F.col(end) < F.lit(previous)).select(*keys, start, F.lit("historical").alias(label))
    j = _open_join(scd, snapshot, keys, tracked, end, previous)
    same = _same([F.col(c) for c in tracked], [F.col(f"_new_{c}") for c in tracked])
    lab = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("missing"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    stepped = j.select(
        *keys, F.when(F.col("_old").isNull(), F.lit(period)).otherwise(F.col(start)).cast("int").alias(start), lab.alias(label)
    )
    return historical.unionByName(stepped)


def scd2_increment(
    scd: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: int,
    start: str = "start_period",
    end: str = "end_period",
    current: str = "current_period",
) -> DataFrame:
    """The next version of the dimension, stamped ``period``.

    Rows closed before ``period - 1`` are kept.  A row ending at ``period - 1``
    is extended when the state is unchanged; when it changed, the row is kept
    and a one-period row for the new state is added; when the entity is
    missing from ``snapshot`` it stays closed.  A newcomer gets a one-period
    row.  One full outer join of the open rows with the snapshot does all of it.
    """
    previous = period - 1
    cols = [*keys, *tracked, start, end]
    historical = scd.where(F.col(end) < F.lit(previous)).select(*cols)
    j = _open_join(scd, snapshot, keys, tracked, end, previous)
    same = _same([F.col(c) for c in tracked], [F.col(f"_new_{c}") for c in tracked])
    old_row = F.struct(*[F.col(c).alias(c) for c in tracked], F.col(start).alias(start), F.col(end).alias(end))
    extended = F.struct(*[F.col(c).alias(c) for c in tracked], F.col(start).alias(start), F.lit(period).alias(end))
    fresh = F.struct(*[F.col(f"_new_{c}").alias(c) for c in tracked], F.lit(period).alias(start), F.lit(period).alias(end))
    rows = (
        F.when(F.col("_old").isNull(), F.array(fresh))
        .when(F.col("_new").isNull(), F.array(old_row))
        .when(same, F.array(extended))
        .otherwise(F.array(old_row, fresh))
    )
    stepped = j.select(*keys, F.inline(rows)).select(*cols)
    out = historical.unionByName(stepped)
    return out.select(
        *keys, *tracked, F.col(start).cast("int").alias(start), F.col(end).cast("int").alias(end),
        F.lit(period).cast("int").alias(current),
    )


def point_in_time(scd: DataFrame, keys: Sequence[str], tracked: Sequence[str], at: int, start: str = "start_period", end: str = "end_period") -> DataFrame:
    """Each entity's state as it stood in period ``at``."""
    return scd.where((F.col(start) <= F.lit(at)) & (F.lit(at) <= F.col(end))).select(*keys, *tracked)


def interval_violations(scd: DataFrame, keys: Sequence[str], start: str = "start_period", end: str = "end_period", problem: str = "problem") -> DataFrame:
    """Rows that break the interval rules of a dimension, with the first rule
    broken: ``reversed`` (end before start), ``overlap`` (shares a period with
    another row of the entity) or ``gap`` (does not start one period after the
    previous row's end, rows ordered by start).  Windows by entity only."""
    valid = F.col(end) >= F.col(start)
    order = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    marked = scd.select(
        *keys,
        start,
        end,
        F.max(F.when(valid, F.col(end))).over(before).alias("_max_end_before"),
        F.min(F.when(valid, F.col(start))).over(after).alias("_next_start"),
        F.lag(F.col(end), 1).over(order).alias("_prev_end"),
    )
    overlap = valid & (
        (F.col("_max_end_before") >= F.col(start)) | (F.col("_next_start") <= F.col(end))
    )
    gap = F.col("_prev_end").isNotNull() & (F.col(start) != F.col("_prev_end") + 1)
    label = F.when(~valid, F.lit("reversed")).when(overlap, F.lit("overlap")).when(gap, F.lit("gap"))
    return marked.select(*keys, start, label.alias(problem)).where(F.col(problem).isNotNull())
