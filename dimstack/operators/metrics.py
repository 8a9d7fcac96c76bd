"""Reduced facts: one row per user, month and metric, with slot *i* of the
array holding the metric on day *i* of the month.

Up to 31 daily rows become one, and a daily load rewrites only its month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.operators.tables import upsert

METRIC_KEYS = ["user_id", "month_start", "metric_name"]


def daily_counts(events: DataFrame, user: str, day_col: str, day: dt.date, name: str = "num_hits") -> DataFrame:
    """Rows per non-null user on one day."""
    return (
        events.where(F.col(user).isNotNull() & (F.col(day_col) == F.lit(day)))
        .groupBy(user)
        .agg(F.count(F.lit(1)).alias(name))
        .select(user, F.lit(day).alias("date_current"), name)
    )


def daily_hits(events: DataFrame, user: str, day_col: str) -> DataFrame:
    """Rows per non-null user and day, for every day."""
    return (
        events.where(F.col(user).isNotNull())
        .groupBy(user, day_col)
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def _slots(n: Column, value_at) -> Column:
    return F.transform(F.sequence(F.lit(1), n), value_at)


def month_arrays(hits: DataFrame, user: str, day_col: str, last_day: dt.date, metric: str) -> DataFrame:
    """The metric table in closed form after loading every day through ``last_day``.

    One row per user and month with a hit on or before ``last_day``; the
    array runs to ``last_day``'s day in its month and to the month's end in
    earlier months, 0 where there were no hits.
    """
    h = hits.where(F.col(day_col) <= F.lit(last_day))
    month = F.trunc(day_col, "month")
    per_month = h.groupBy(user, month.alias("month_start")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day_col), F.col("hits")))).alias("_by_day")
    )
    n = F.when(F.col("month_start") == F.lit(last_day.replace(day=1)), F.lit(last_day.day)).otherwise(
        F.dayofmonth(F.last_day("month_start"))
    )
    arr = _slots(n, lambda i: F.coalesce(F.col("_by_day")[i], F.lit(0)).cast("float"))
    return per_month.select(user, "month_start", F.lit(metric).alias("metric_name"), arr.alias("metric_array"))


def append_metric_day(prev: DataFrame, daily: DataFrame, user: str, day: dt.date, metric: str, value: str = "num_hits") -> DataFrame:
    """The month's rows after loading ``day``.

    ``prev`` holds the stored rows; only those of ``day``'s month and
    ``metric`` are used.  Slot ``day`` is written with the day's value (0 for
    a user without one), missing earlier slots are zero-padded, and later
    slots are kept, so a new user gets leading zeros and replaying a day
    changes nothing.
    """
    month = day.replace(day=1)
    y = prev.where((F.col("month_start") == F.lit(month)) & (F.col("metric_name") == F.lit(metric))).select(
        user, "metric_array"
    )
    t = daily.select(user, F.col(value).alias("_v"))
    j = y.join(t, user, "full")
    slot = day.day
    size = F.coalesce(F.size("metric_array"), F.lit(0))
    n = F.greatest(F.lit(slot), size)
    arr = _slots(
        n,
        lambda i: F.when(i == F.lit(slot), F.coalesce(F.col("_v"), F.lit(0)).cast("float"))
        .when(i <= size, F.try_element_at("metric_array", i))
        .otherwise(F.lit(0.0).cast("float")),
    )
    return j.select(
        user, F.lit(month).alias("month_start"), F.lit(metric).alias("metric_name"), arr.alias("metric_array")
    )


def upsert_metric_day(table_month: DataFrame, daily: DataFrame, user: str, day: dt.date, metric: str) -> DataFrame:
    """The stored month partition merged with one day: new keys inserted,
    existing keys get a new ``metric_array``, all other columns kept."""
    updates = append_metric_day(table_month, daily, user, day, metric)
    return upsert(table_month.select(*METRIC_KEYS, "metric_array"), updates, METRIC_KEYS, ["metric_array"])
