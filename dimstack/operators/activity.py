"""Per-user activity: cumulative date lists, calendars, masks and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.functions.bits import activity_mask, bit_window


def active_users(events: DataFrame, user: str, day: str) -> DataFrame:
    """Distinct (user as text, day) pairs with a non-null user."""
    return (
        events.where(F.col(user).isNotNull())
        .select(F.col(user).cast("string").alias(user), F.col(day).alias(day))
        .distinct()
    )


def daily_active(events: DataFrame, user: str, day_col: str, day: dt.date, name: str = "active_date") -> DataFrame:
    """Distinct non-null users (as text) with a row on ``day``."""
    rows = events.where(F.col(day_col) == F.lit(day))
    return active_users(rows, user, day_col).select(user, F.col(day_col).alias(name))


def dates_snapshot(active: DataFrame, user: str, day: str, as_of: dt.date, current: str = "date_current") -> DataFrame:
    """The cumulative snapshot for ``as_of`` in closed form: every user active
    on or before it, with the distinct active days ascending.  ``active`` may
    repeat (user, day) pairs; ``collect_set`` drops them on the map side."""
    return (
        active.where(F.col(day) <= F.lit(as_of))
        .groupBy(user)
        .agg(F.array_sort(F.collect_set(day)).alias("dates_active"))
        .select(user, "dates_active", F.lit(as_of).alias(current))
    )


def cumulate_dates(prev: DataFrame, active: DataFrame, user: str, day: dt.date, current: str = "date_current") -> DataFrame:
    """The next day's snapshot from the previous one and the day's active users.

    A new user starts a list, an active user appends the day, an absent user
    keeps the list, and every row's current date advances to ``day``.  The
    append is idempotent, so replaying a day changes nothing.
    """
    t = active.select(user, F.lit(True).alias("_today"))
    y = prev.select(user, "dates_active")
    j = t.join(y, user, "full")
    dates = (
        F.when(F.col("dates_active").isNull(), F.array(F.lit(day)))
        .when(F.col("_today").isNull(), F.col("dates_active"))
        .otherwise(F.array_distinct(F.array_append("dates_active", F.lit(day))))
    )
    return j.select(user, dates.alias("dates_active"), F.lit(day).alias(current))


def activity_calendar(snapshot: DataFrame, user: str, start: dt.date, stop: dt.date, name: str = "series_date") -> DataFrame:
    """One row per user and calendar day with an active flag, generated in
    place with ``sequence`` rather than a cross join to a calendar."""
    days = F.sequence(F.lit(start), F.lit(stop), F.expr("INTERVAL 1 DAY"))
    exploded = snapshot.select(user, "dates_active", F.explode(days).alias(name))
    return exploded.select(
        user, name, F.coalesce(F.array_contains("dates_active", F.col(name)), F.lit(False)).alias("is_active")
    )


def activity_bitmask(snapshot: DataFrame, user: str, as_of: dt.date, days: int = 31, legacy: bool = False, name: str = "mask") -> DataFrame:
    """Each user's trailing ``days`` of activity as a 32-bit mask, folded
    from the date array in place (no shuffle)."""
    return snapshot.select(user, activity_mask("dates_active", as_of, days, legacy).alias(name))


def activity_flags(masks: DataFrame, mask: str, windows: dict[str, int]) -> DataFrame:
    """Adds the active-day count and one flag per ``name: n`` that is true when
    any of the ``n`` newest days is active."""
    out = masks.withColumn("active_days", F.bit_count(mask).cast("int"))
    for name, n in windows.items():
        out = out.withColumn(name, F.col(mask).bitwiseAND(F.lit(bit_window(n)).cast("long")) != 0)
    return out


def daily_activity_counts(events: DataFrame, user: str, day: str) -> DataFrame:
    """Per day: distinct non-null users and all rows."""
    return events.groupBy(day).agg(
        F.count_distinct(user).alias("active_users"), F.count(F.lit(1)).alias("requests")
    )


def rolling_active_users(events: DataFrame, user: str, day: str, window_days: int, name: str) -> DataFrame:
    """For every day from the first to the last day present, the distinct
    non-null users active on some day of the ``window_days`` ending there.

    Each distinct (user, day) is expanded into the days whose window it
    falls in, so the work is linear in the distinct pairs; days with nobody
    in their window get 0 through the day spine.
    """
    pairs = events.where(F.col(user).isNotNull()).select(user, day).distinct()
    covered = pairs.select(
        user, F.explode(F.sequence(F.col(day), F.date_add(F.col(day), window_days - 1))).alias("_d")
    )
    counts = covered.groupBy("_d").agg(F.count_distinct(user).alias(name))
    bounds = events.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    spine = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("_d")
    )
    return spine.join(counts, "_d", "left").select(
        F.col("_d").alias(day), F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    )


def approx_distinct_by(events: DataFrame, by, user: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per group."""
    return events.groupBy(by).agg(F.approx_count_distinct(user, rsd).cast("double").alias(name))


def approx_quantiles_by(values: DataFrame, by, value: str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per group; the rank error is at
    most ``1 / accuracy`` of the group size."""
    q = F.percentile_approx(value, list(probs.values()), accuracy)
    out = values.groupBy(by).agg(q.alias("_q"))
    return out.select(by, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(probs)])
