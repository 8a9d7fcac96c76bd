"""Who uses the site: distinct users over rolling windows, from stored daily
bitmaps, and the likely owners of anonymous requests.

``user_numbers`` gives every signed-in user a number for good, and
``daily_users`` holds, for each load and day of the log, the bitmap of the
users with a request.  A load is summarised once; afterwards any window is
answered from the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.operators import bitmaps as bm
from dimstack.plans import weblog
from dimstack.sources import storage, tables

LOADED_EVENTS = tables.columns("event_date date, load_id string, user_id bigint")
USER_NUMBERS = tables.columns("user_id bigint, slice int, position bigint")
DAILY_USERS = tables.columns("event_date date, load_id string, slice int, bucket bigint, members binary")


def load_daily_users(spark: SparkSession, events: DataFrame, folder: str, users_per_slice: int = 1_000_000) -> None:
    """Number the new users of ``events`` and store the bitmaps of its loads and days, replacing those."""
    events = events.select("event_date", "load_id", "user_id").distinct()
    numbers = storage.join(folder, "user_numbers")
    known = storage.read_if_stored(spark, numbers, USER_NUMBERS)
    slices = 1 + events.agg(F.approx_count_distinct("user_id")).first()[0] // users_per_slice
    storage.write_table(bm.number_members(events, known, "user_id", slices), numbers, mode="append")
    days = bm.presence_bitmaps(events, storage.read_table(spark, numbers, USER_NUMBERS), "user_id", "event_date", "load_id")
    storage.write_table(days, storage.join(folder, "daily_users"), ["event_date", "load_id"])


def rolling_users_exact(
    spark: SparkSession, data_dir: str, longest: int = 31, warehouse: str | None = None
) -> DataFrame:
    """Per day of the log, the distinct signed-in users of each window of 1 to ``longest`` days ending that day.

    With a warehouse, loads of its ``web_events_valid`` that have no bitmaps
    yet are summarised first, and nothing else of the log is read.  Without
    one, the raw log is.
    """
    folder = warehouse or storage.run_folder(spark, "rolling_users_exact")
    path = storage.join(folder, "daily_users")
    if warehouse is None:
        load_daily_users(spark, weblog.valid_events(spark, data_dir).withColumn("load_id", F.lit("all")), folder)
    else:
        log, loads = storage.join(folder, "web_events_valid"), lambda table: set(storage.written_partitions(spark, table, "load_id"))
        new = loads(log) - loads(path)
        if new:
            events = storage.read_table(spark, log, LOADED_EVENTS)
            load_daily_users(spark, events.where(F.col("load_id").isin(list(new))), folder)
    stored = storage.read_if_stored(spark, path, DAILY_USERS)
    return bm.rolling_distinct(stored, "event_date", range(1, longest + 1)).withColumnRenamed("members", "users")


def rolling_users_sketch(spark: SparkSession, data_dir: str, longest: int = 31, warehouse: str | None = None) -> DataFrame:
    """Estimates for the windows of :func:`rolling_users_exact`, within a few
    percent, from one small sketch per day; windows without any user are left out.

    The sketches are made anew from the log and replace the stored ones.
    """
    path = storage.join(warehouse or storage.run_folder(spark, "rolling_users_sketch"), "daily_user_sketches")
    events = weblog.valid_events(spark, data_dir)
    storage.replace_table(events.groupBy("event_date").agg(F.hll_sketch_agg("user_id", 14).alias("users")), path)
    days = storage.read_table(spark, path, tables.columns("event_date date, users binary"))
    last = days.agg(F.max("event_date")).first()[0]
    ages = days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))))
    windows = ages.withColumn("window_days", F.explode(F.sequence(F.col("age") + 1, F.lit(longest))))
    merged = windows.groupBy(F.date_add("event_date", F.col("age")).alias("day"), "window_days").agg(F.hll_union_agg("users").alias("users"))
    return merged.where(F.col("day") <= F.lit(last)).select("day", "window_days", F.hll_sketch_estimate("users").alias("users_estimate"))


def anonymous_request_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request without a user, with the user last signed in on its device
    up to then (the smallest id of several at that time) and when that was.

    A device's requests are ordered day by day only, and each day starts with
    what the days before it leave, so one busy device never fills a task.
    """
    events = weblog.valid_events(spark, data_dir).select("device_id", "url", "event_ts", "event_date", "user_id")
    user = F.col("user_id")
    sign_in = F.when(user.isNotNull(), F.struct("event_ts", F.bitwise_not(user).alias("id")))  # so that the greatest is the smallest id
    known = events.where(F.col("device_id").isNotNull())
    before = Window.partitionBy("device_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy("device_id", "event_date").agg(F.max(sign_in).alias("_last"))
    days = days.select("device_id", "event_date", F.max("_last").over(before).alias("_earlier"))
    so_far = Window.partitionBy("device_id", "event_date").orderBy("event_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = known.withColumn("_today", F.max(sign_in).over(so_far)).where(user.isNull())
    owner = F.coalesce("_today", "_earlier")
    found = seen.join(days, ["device_id", "event_date"], "left").select(
        "device_id", "url", "event_ts", F.bitwise_not(owner["id"]).alias("owner_id"), owner["event_ts"].alias("owner_seen")
    )
    rest = events.where(F.col("device_id").isNull() & user.isNull()).select("device_id", "url", "event_ts")
    return found.unionByName(rest, allowMissingColumns=True)


ROLLING_USERS_EXACT_SQL = f"""WITH {weblog.VALID_EVENTS_CTE},
days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS day FROM valid_events),
windows AS (SELECT day, CAST(unnest(generate_series(1, 31)) AS INTEGER) AS window_days FROM days)
SELECT day, window_days, count(DISTINCT user_id) AS users
FROM windows LEFT JOIN active ON event_date <= day AND event_date > day - window_days
GROUP BY ALL"""


ANONYMOUS_REQUEST_OWNERS_SQL = f"""WITH {weblog.VALID_EVENTS_CTE},
signed AS (SELECT device_id, event_ts, min(user_id) AS user_id FROM valid_events WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT e.device_id, e.url, e.event_ts, s.user_id AS owner_id, s.event_ts AS owner_seen
FROM (SELECT * FROM valid_events WHERE user_id IS NULL) e
ASOF LEFT JOIN signed s ON e.device_id = s.device_id AND e.event_ts >= s.event_ts"""
