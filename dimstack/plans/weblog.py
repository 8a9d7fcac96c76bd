"""Web-request log jobs over ``web_events``.

Event times are client wall-clock text; rows whose time does not parse are
quarantined, and a valid row counts for the date written in it, however late
it arrives.  From the valid rows we build:

* ``web_events_valid``: the log stored by event date, the input of every
  daily load (a load reads only its day's partition);
* ``users_cumulated``: per day, each user's ascending list of active dates;
* activity reports: 32-bit masks of the last 31 days, daily, weekly and
  monthly active users, and per-user hit quantiles;
* ``array_metrics``: per user and month, an array of daily hit counts,
  maintained by a daily upsert.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.eventtime import event_timestamp
from dimstack.operators import activity as act
from dimstack.operators import metrics as mx
from dimstack.operators import tables as tb
from dimstack.sources import storage, tables

AS_OF = dt.date(2023, 1, 31)
METRIC_DAY = dt.date(2023, 1, 8)
LOG_END = dt.date(2023, 2, 28)
SITE_HITS = "site_hits"

VALID_EVENTS = T.StructType(
    list(tables.WEB_EVENTS.fields)
    + [T.StructField("event_ts", T.TimestampNTZType()), T.StructField("event_date", T.DateType())]
)
USERS_CUMULATED = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("dates_active", T.ArrayType(T.DateType())),
        T.StructField("date_current", T.DateType()),
    ]
)
INGESTED_FILES = tables.columns("path string, modified bigint")
DAILY_HITS = tables.columns("user_id bigint, hits bigint, event_date date")
ARRAY_METRICS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_array", T.ArrayType(T.FloatType())),
    ]
)


# ---------------------------------------------------------------- ingest


def parse_events(raw: DataFrame) -> DataFrame:
    """The raw log with ``event_ts`` (written wall-clock time, null when the
    text is not a valid time) and ``event_date``."""
    ts = event_timestamp("event_time")
    return raw.withColumn("event_ts", ts).withColumn("event_date", F.col("event_ts").cast("date"))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the log with their parsed time and date, repeats kept."""
    return parse_events(tables.web_events(spark, data_dir)).where(F.col("event_ts").isNotNull())


def ingest(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Store the rows of log files that are new since the last call: valid
    rows by event date in ``web_events_valid``, and invalid ones, with their
    original columns, in ``quarantine``.  Returns the path of the valid table.

    ``ingested_files`` lists the files read so far.  The id of a load follows
    from its files, so a load that failed half way is replaced when it is
    repeated.  Log files are written once: a changed one fails the load.
    """
    raw, valid, ledger = tables.web_events(spark, data_dir), storage.join(folder, "web_events_valid"), storage.join(folder, "ingested_files")
    files = raw.select(
        F.col("_metadata.file_path").alias("path"), F.unix_millis(F.col("_metadata.file_modification_time")).alias("modified")
    ).distinct()
    known = storage.read_if_stored(spark, ledger, INGESTED_FILES)
    new = sorted(map(tuple, files.join(known, ["path", "modified"], "left_anti").collect()))
    if not new:
        return valid
    paths, load = [path for path, _ in new], hashlib.sha1(repr(new).encode()).hexdigest()
    if not known.where(F.col("path").isin(paths)).isEmpty():
        raise ValueError(f"a file of {data_dir} changed after it was ingested")
    parsed = parse_events(raw.where(F.col("_metadata.file_path").isin(paths))).withColumn("load_id", F.lit(load))
    storage.write_table(parsed.where(F.col("event_ts").isNotNull()), valid, ["event_date", "load_id"])
    bad = parsed.where(F.col("event_ts").isNull()).select(*tables.WEB_EVENTS.fieldNames(), "load_id")
    storage.write_table(bad, storage.join(folder, "quarantine"), ["load_id"])
    storage.write_table(spark.createDataFrame(new, INGESTED_FILES), ledger, mode="append")
    return valid


def stored_events(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """The stored valid log, or one day's partition of it."""
    df = storage.read_table(spark, path, VALID_EVENTS)
    return df if day is None else df.where(F.col("event_date") == F.lit(day))


def events_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Read the raw log with its declared schema, quarantine unreadable rows,
    store the valid rows by day and return them."""
    folder = warehouse or storage.run_folder(spark, "events_ingest")
    return stored_events(spark, ingest(spark, data_dir, folder))


def first_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the first season of the season input and the first valid event day."""
    seasons = tables.player_seasons(spark, data_dir).select(
        F.col("season").alias("first_season"), F.lit(None).cast("date").alias("first_event_day")
    )
    days = valid_events(spark, data_dir).select(
        F.lit(None).cast("int").alias("first_season"), F.col("event_date").alias("first_event_day")
    )
    return seasons.unionByName(days).agg(
        F.min("first_season").alias("first_season"), F.min("first_event_day").alias("first_event_day")
    )


# ---------------------------------------------------------------- user activity


def _active(events: DataFrame) -> DataFrame:
    return act.active_users(events, "user_id", "event_date")


def daily_active_users(spark: SparkSession, data_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Distinct signed-in users with a valid row on ``day``."""
    return act.daily_active(valid_events(spark, data_dir), "user_id", "event_date", day)


def _signed_in(events: DataFrame) -> DataFrame:
    """(user as text, day) of signed-in rows, repeats kept: the snapshot's
    ``collect_set`` removes them while combining on the map side."""
    return events.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"), "event_date"
    )


def users_snapshot(spark: SparkSession, data_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """The ``users_cumulated`` snapshot for ``day`` in closed form."""
    return act.dates_snapshot(_signed_in(valid_events(spark, data_dir)), "user_id", "event_date", day)


def stage_daily_hits(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Store valid requests per (user, day), anonymous users included under a
    null ``user_id``, partitioned by day: the input of the daily loads, made
    in one pass over the log so that each load reads one small partition.
    Each (day, user) has exactly one row."""
    hits = valid_events(spark, data_dir).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    path = storage.join(folder, "daily_hits")
    storage.write_table(hits, path, ["event_date"])
    return path


def day_hits(spark: SparkSession, hits_path: str, day: dt.date) -> DataFrame:
    """One day of the staged per-user hits (empty for a day without requests)."""
    part = storage.read_partition(spark, hits_path, DAILY_HITS, "event_date", day)
    return part if part is not None else spark.createDataFrame([], DAILY_HITS)


def load_users_day(spark: SparkSession, hits: DataFrame, table: str, day: dt.date, first: dt.date | None) -> None:
    """One daily load: partition ``day - 1`` of ``users_cumulated`` and the
    users active on ``day`` give partition ``day``.

    Only the log's ``first`` day has no previous one.  For any later day a
    missing partition means that loads were skipped, and the load fails.
    """
    prev = storage.read_partition(spark, table, USERS_CUMULATED, "date_current", day - dt.timedelta(days=1))
    if prev is None:
        if first is not None and first < day:
            raise ValueError(f"users_cumulated has no snapshot of the day before {day}; load the days in order")
        prev = spark.createDataFrame([], USERS_CUMULATED)
    today = hits.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("string").alias("user_id")).distinct()
    # Today's users are distinct, so only the previous day could repeat a key; checked there, its rows are dealt once.
    prev = tb.require_unique_keys(prev, ["user_id"], "users_cumulated")
    storage.replace_partition(act.cumulate_dates(prev, today, "user_id", day), table, "date_current", day)


def events_of_day(spark: SparkSession, valid: str, day: dt.date) -> DataFrame:
    """Valid requests per user on one day, from its partition of the stored log."""
    events = storage.read_partition(spark, valid, VALID_EVENTS, "event_date", day)
    if events is None:
        events = spark.createDataFrame([], VALID_EVENTS)
    return events.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("hits"))


def users_cumulated_daily_load(
    spark: SparkSession, data_dir: str, day: dt.date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Advance ``users_cumulated`` to ``day`` from the stored previous day.

    New log files are ingested first; then only the previous snapshot and the
    day's partition of the stored log are read.  Without a warehouse, the
    previous snapshot is first built in one pass and stored in a folder of this run.
    """
    folder = warehouse or storage.run_folder(spark, "users_cumulated_daily_load")
    table, valid = storage.join(folder, "users_cumulated"), ingest(spark, data_dir, folder)
    before = day - dt.timedelta(days=1)
    if warehouse is None:
        prior = act.dates_snapshot(_signed_in(stored_events(spark, valid)), "user_id", "event_date", before)
        storage.replace_partition(prior, table, "date_current", before)
    load_users_day(spark, events_of_day(spark, valid, day), table, day, first_day(spark, valid))
    return storage.read_partition(spark, table, USERS_CUMULATED, "date_current", day)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def users_cumulated_backfill(
    spark: SparkSession, data_dir: str, stop: dt.date = LOG_END, warehouse: str | None = None
) -> DataFrame:
    """Load every day from the first valid day through ``stop`` in order,
    storing each day's partition before the next.  Resumes after the last
    stored day.  Returns all snapshots."""
    folder = warehouse or storage.run_folder(spark, "users_cumulated_backfill")
    table = storage.join(folder, "users_cumulated")
    hits = stage_daily_hits(spark, data_dir, folder)
    written = storage.written_partitions(spark, table, "date_current")
    if written:
        start = dt.date.fromisoformat(max(written)) + dt.timedelta(days=1)
    else:
        start = first_day(spark, hits)
    if start is not None:
        first = first_day(spark, hits)
        for day in _days(start, stop):
            load_users_day(spark, day_hits(spark, hits, day), table, day, first)
    return storage.read_table(spark, table, USERS_CUMULATED)


def users_snapshots(spark: SparkSession, data_dir: str, stop: dt.date = LOG_END) -> DataFrame:
    """Every ``users_cumulated`` snapshot through ``stop``, in one pass over the log."""
    last = users_snapshot(spark, data_dir, stop)
    days = last.withColumn("date_current", F.explode(F.sequence(F.element_at("dates_active", 1), F.lit(stop))))
    known = F.filter("dates_active", lambda d: d <= F.col("date_current"))
    return days.select("user_id", known.alias("dates_active"), "date_current")


def user_retention_cohorts(spark: SparkSession, data_dir: str, stop: dt.date = LOG_END, warehouse: str | None = None) -> DataFrame:
    """Users grouped by their first active day: how many of them were active
    on each later day through ``stop``, and their share.

    The snapshot of ``stop`` lists every active day of every user, so it is
    all that is read.  Without a warehouse it is first built and stored.
    """
    table = storage.join(warehouse or storage.run_folder(spark, "user_retention_cohorts"), "users_cumulated")
    if warehouse is None:
        storage.replace_partition(users_snapshot(spark, data_dir, stop), table, "date_current", stop)
    snapshot = storage.read_partition(spark, table, USERS_CUMULATED, "date_current", stop)
    if snapshot is None:
        raise ValueError(f"{table} has no snapshot of {stop}; load that day first")
    active = (
        snapshot.select(F.element_at("dates_active", 1).alias("cohort_day"), F.explode("dates_active").alias("day"))
        .groupBy("cohort_day", "day")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohorts = active.where("day = cohort_day").select("cohort_day", F.col("active_users").alias("cohort_users"))
    days = cohorts.withColumn("day", F.explode(F.sequence("cohort_day", F.lit(stop))))
    found = F.coalesce("active_users", F.lit(0))
    return days.join(active, ["cohort_day", "day"], "left").select(
        "cohort_day",
        F.date_diff("day", "cohort_day").alias("days_since"),
        "cohort_users",
        found.alias("active_users"),
        (found / F.col("cohort_users")).alias("retention"),
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each signed-in user's visits: requests with no pause of more than 30
    minutes between them.

    Requests of one half hour always belong together, so they are combined
    before anything is ordered: a user's requests never meet in one task,
    only their half hours do.
    """
    half_hour = ["user_id", "event_date", F.hour("event_ts"), F.minute("event_ts") < 30]
    parts = valid_events(spark, data_dir).where(F.col("user_id").isNotNull()).groupBy(*half_hour).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") > F.lag("last").over(by_time) + F.expr("interval 30 minutes")
    numbered = parts.withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(by_time)
    )
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests")
    ).drop("session")


def user_growth_accounting(spark: SparkSession, data_dir: str, stop: dt.date = LOG_END, warehouse: str | None = None) -> DataFrame:
    """Per day: new, retained, churned and resurrected users against the day before.

    Each day needs only its own stored snapshot, whose date lists tell who was
    active on the day and on the one before.  Without a warehouse all
    snapshots are first built in one pass.
    """
    folder = warehouse or storage.run_folder(spark, "user_growth_accounting")
    table = storage.join(folder, "users_cumulated")
    if warehouse is None:
        storage.replace_table(users_snapshots(spark, data_dir, stop), table, ["date_current"])
        start = valid_events(spark, data_dir).where(F.col("event_date") <= F.lit(stop)).agg(F.min("event_date")).first()[0]
    else:  # the loads store a snapshot for every day from the first one on
        start = min(storage.written_partitions(spark, table, "date_current"), default=None)
    today = F.array_contains("dates_active", F.col("date_current"))
    before = F.array_contains("dates_active", F.date_sub("date_current", 1))
    first = F.element_at("dates_active", 1) == F.col("date_current")
    counts = storage.read_table(spark, table, USERS_CUMULATED).groupBy(F.col("date_current").alias("day")).agg(
        F.count_if(first).alias("new_users"),
        F.count_if(today & before).alias("retained_users"),
        F.count_if(before & ~today).alias("churned_users"),
        F.count_if(today & ~before & ~first).alias("resurrected_users"),
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(stop))).alias("day"))
    return days.join(counts, "day", "left").na.fill(0)


def first_day(spark: SparkSession, hits_path: str) -> dt.date | None:
    """The first day of the staged input, from its partition folders."""
    days = storage.written_partitions(spark, hits_path, "event_date")
    return dt.date.fromisoformat(min(days)) if days else None


def _masks(spark: SparkSession, data_dir: str, as_of: dt.date, legacy: bool) -> DataFrame:
    return act.activity_bitmask(users_snapshot(spark, data_dir, as_of), "user_id", as_of, 31, legacy, "mask")


def monthly_activity_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each user's last 31 days as a 32-bit mask (``as_of`` is the highest
    bit), with active-day count and monthly and weekly activity flags."""
    flags = act.activity_flags(
        _masks(spark, data_dir, as_of, False), "mask", {"is_monthly_active": 31, "is_weekly_active": 7}
    )
    return flags.select(
        "user_id", F.col("mask").alias("datelist_int"), "active_days", "is_monthly_active", "is_weekly_active"
    )


def activity_bitmask_legacy(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The legacy mask layout (bit ``32 - age``, low 32 bits kept)."""
    m = _masks(spark, data_dir, as_of, True)
    return m.select("user_id", F.col("mask").alias("legacy_int"), (F.col("mask") > 0).alias("is_monthly_active"))


def activity_calendar(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per user and day of ``as_of``'s month up to it, with a flag."""
    snap = users_snapshot(spark, data_dir, as_of)
    return act.activity_calendar(snap, "user_id", as_of.replace(day=1), as_of)


def daily_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct signed-in users and all valid requests."""
    counts = act.daily_activity_counts(valid_events(spark, data_dir), "user_id", "event_date")
    return counts.select(F.col("event_date").alias("day"), "active_users", "requests")


def weekly_active_users(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Per day of the log, users active in the ``window_days`` ending that day."""
    out = act.rolling_active_users(valid_events(spark, data_dir), "user_id", "event_date", window_days, "weekly_active_users")
    return out.select(F.col("event_date").alias("day"), "weekly_active_users")


def monthly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct signed-in users per calendar month (about 1% error)."""
    events = valid_events(spark, data_dir).withColumn("month_start", F.trunc("event_date", "month"))
    return act.approx_distinct_by(events, "month_start", "user_id", "active_users_estimate", 0.01)


def daily_hits_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of requests per user, by day."""
    hits = mx.daily_hits(valid_events(spark, data_dir), "user_id", "event_date")
    q = act.approx_quantiles_by(hits, "event_date", "hits", {"p50_hits": 0.5, "p90_hits": 0.9})
    return q.select(F.col("event_date").alias("day"), "p50_hits", "p90_hits")


# ---------------------------------------------------------------- metric arrays


def daily_counts(spark: SparkSession, data_dir: str, day: dt.date = METRIC_DAY) -> DataFrame:
    """Valid requests per signed-in user on ``day``."""
    return mx.daily_counts(valid_events(spark, data_dir), "user_id", "event_date", day)


def metric_table(spark: SparkSession, data_dir: str, last_day: dt.date) -> DataFrame:
    """``array_metrics`` in closed form after loading every day through ``last_day``."""
    hits = mx.daily_hits(valid_events(spark, data_dir), "user_id", "event_date")
    return mx.month_arrays(hits, "user_id", "event_date", last_day, SITE_HITS)


def append_metric_day(spark: SparkSession, data_dir: str, day: dt.date = METRIC_DAY) -> DataFrame:
    """The rows of ``day``'s month after loading ``day`` onto the table as
    loaded through the day before."""
    prev = metric_table(spark, data_dir, day - dt.timedelta(days=1))
    return mx.append_metric_day(prev, daily_counts(spark, data_dir, day), "user_id", day, SITE_HITS)


def load_metric_day(spark: SparkSession, hits: DataFrame, table: str, day: dt.date, metric: str = SITE_HITS) -> None:
    """Upsert one day into ``array_metrics``: only the (month, metric)
    partition of ``day`` is read and rewritten, and replaying a day leaves it
    unchanged.  An update batch with a repeated key fails the job."""
    month = day.replace(day=1)
    prev = storage.read_partition(spark, table, ARRAY_METRICS, "month_start", month)
    if prev is None:
        prev = spark.createDataFrame([], ARRAY_METRICS)
    prev = prev.where(F.col("metric_name") == F.lit(metric))
    daily = hits.where(F.col("user_id").isNotNull()).select("user_id", F.col("hits").alias("num_hits"))
    merged = mx.upsert_metric_day(prev, daily, "user_id", day, metric)
    storage.write_table(merged.select(*ARRAY_METRICS.fieldNames()), table, ["month_start", "metric_name"])


def array_metrics_daily_upsert(
    spark: SparkSession, data_dir: str, day: dt.date = METRIC_DAY, warehouse: str | None = None
) -> DataFrame:
    """Load ``day`` of the log into the stored ``array_metrics`` table by
    upsert and return the whole table.  New log files are ingested first, and
    the load reads only its day of the stored log; it fails if days before it
    were skipped.  Without a warehouse the table as loaded through the day
    before is first built in one pass and stored."""
    folder = warehouse or storage.run_folder(spark, "array_metrics_daily_upsert")
    table = storage.join(folder, "array_metrics")
    valid = ingest(spark, data_dir, folder)
    if warehouse is None:
        hits = mx.daily_hits(stored_events(spark, valid), "user_id", "event_date")
        prior = mx.month_arrays(hits, "user_id", "event_date", day - dt.timedelta(days=1), SITE_HITS)
        storage.replace_table(prior, table, ["month_start", "metric_name"])
    else:
        _require_no_gap(spark, valid, table, day)
    load_metric_day(spark, events_of_day(spark, valid, day), table, day)
    return storage.read_table(spark, table, ARRAY_METRICS)


def _require_no_gap(spark: SparkSession, valid: str, table: str, day: dt.date) -> None:
    """Fail if a day before ``day`` was not loaded into ``array_metrics``.

    Loading a day on which nobody signed in leaves no trace at the start of
    the log or of a month, so such days may be missing there.
    """
    last = last_loaded_day(spark, table)
    start = last + dt.timedelta(days=1) if last else first_day(spark, valid)
    if start is None or start >= day:
        return
    missed = stored_events(spark, valid).where(F.col("event_date").between(F.lit(start), F.lit(day - dt.timedelta(days=1))))
    within_month = last is not None and start.month == last.month
    if within_month or not missed.where(F.col("user_id").isNotNull()).isEmpty():
        raise ValueError(f"array_metrics was last loaded through {last}; load the days before {day} first")


def metric_daily_totals(spark: SparkSession, data_dir: str, stop: dt.date = LOG_END, warehouse: str | None = None) -> DataFrame:
    """Per metric and day, the total over all users and the users above zero,
    from the stored monthly arrays.  Without a warehouse the arrays through
    ``stop`` are first built in one pass and stored."""
    table = storage.join(warehouse or storage.run_folder(spark, "metric_daily_totals"), "array_metrics")
    if warehouse is None:
        storage.replace_table(metric_table(spark, data_dir, stop), table, ["month_start", "metric_name"])
    slots = storage.read_table(spark, table, ARRAY_METRICS).select(
        "metric_name", "month_start", F.posexplode("metric_array").alias("slot", "value")
    )
    return slots.groupBy("metric_name", F.date_add("month_start", F.col("slot")).alias("day")).agg(
        F.sum(F.col("value").cast("double")).alias("total"), F.count_if(F.col("value") > 0).alias("active_users")
    )


def last_loaded_day(spark: SparkSession, table: str, metric: str = SITE_HITS) -> dt.date | None:
    """The last day of ``metric`` in ``array_metrics``: its latest month's
    start plus the longest array there, minus one."""
    if not storage.written_partitions(spark, table, "month_start"):
        return None
    stored = storage.read_table(spark, table, ARRAY_METRICS).where(F.col("metric_name") == F.lit(metric))
    last = stored.agg(F.max(F.struct("month_start", F.size("metric_array").alias("days"))).alias("last")).first()["last"]
    return last["month_start"] + dt.timedelta(days=max(last["days"], 1) - 1) if last else None


def array_metrics_month_backfill(
    spark: SparkSession, data_dir: str, stop: dt.date = LOG_END, warehouse: str | None = None
) -> DataFrame:
    """Load every day from the first valid day through ``stop`` in order,
    writing the table after each day; resumes after the last loaded day."""
    folder = warehouse or storage.run_folder(spark, "array_metrics_month_backfill")
    table = storage.join(folder, "array_metrics")
    hits = stage_daily_hits(spark, data_dir, folder)
    last = last_loaded_day(spark, table)
    start = last + dt.timedelta(days=1) if last else first_day(spark, hits)
    if start is not None:
        for day in _days(start, stop):
            load_metric_day(spark, day_hits(spark, hits, day), table, day)
    return storage.read_table(spark, table, ARRAY_METRICS)


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB statements over the raw tables that state what the jobs return.

_P = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"
VALID_EVENTS_CTE = f"""parsed AS (
  SELECT *, CASE WHEN regexp_matches(event_time, {_P})
                 THEN TRY_CAST(regexp_extract(event_time, {_P}, 1) || ' ' || regexp_extract(event_time, {_P}, 2)
                               || regexp_extract(event_time, {_P}, 3) AS TIMESTAMP) END AS event_ts
  FROM web_events),
valid_events AS (SELECT *, CAST(event_ts AS DATE) AS event_date FROM parsed WHERE event_ts IS NOT NULL),
active AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, event_date FROM valid_events WHERE user_id IS NOT NULL),
hits AS (SELECT user_id, event_date, count(*) AS h FROM valid_events WHERE user_id IS NOT NULL GROUP BY ALL)"""


def _snapshot_sql(day: str) -> str:
    return f"""SELECT user_id, list_sort(list(event_date)) AS dates_active, DATE '{day}' AS date_current
FROM active WHERE event_date <= DATE '{day}' GROUP BY user_id"""


def _mask_sql(day: str, top: int, keep: str) -> str:
    return f"""WITH {VALID_EVENTS_CTE},
users AS (SELECT DISTINCT user_id FROM active WHERE event_date <= DATE '{day}'),
ages AS (SELECT user_id, DATE '{day}' - event_date AS age FROM active
         WHERE event_date <= DATE '{day}' AND event_date > DATE '{day}' - 31),
sums AS (SELECT user_id, CAST(sum(CAST(pow(2, {top} - age) AS HUGEINT)) % 4294967296 AS BIGINT) AS mask,
                CAST(count(*) AS INTEGER) AS days, bool_or(age < 7) AS weekly
         FROM ages GROUP BY user_id)
SELECT u.user_id, {keep} FROM users u LEFT JOIN sums s USING (user_id)"""


def _month_arrays_sql(last_day: str) -> str:
    n = (
        f"CASE WHEN month_start = DATE '{last_day[:8]}01' THEN day(DATE '{last_day}') "
        "ELSE day(last_day(month_start)) END"
    )
    return f"""WITH {VALID_EVENTS_CTE},
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month_start
           FROM hits WHERE event_date <= DATE '{last_day}'),
slots AS (SELECT user_id, month_start, CAST(unnest(range(1, {n} + 1)) AS INTEGER) AS i FROM months)
SELECT s.user_id, s.month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(h.h, 0) AS FLOAT) ORDER BY s.i) AS metric_array
FROM slots s LEFT JOIN hits h ON h.user_id = s.user_id AND h.event_date = s.month_start + (s.i - 1)
GROUP BY s.user_id, s.month_start"""


EVENTS_INGEST_SQL = f"WITH {VALID_EVENTS_CTE} SELECT * FROM valid_events"

FIRST_PERIOD_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT (SELECT min(season) FROM player_seasons) AS first_season, (SELECT min(event_date) FROM valid_events) AS first_event_day"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT user_id, event_date AS active_date FROM active WHERE event_date = DATE '2023-01-31'"""

USERS_CUMULATED_DAILY_LOAD_SQL = f"WITH {VALID_EVENTS_CTE} {_snapshot_sql('2023-01-31')}"

USERS_CUMULATED_BACKFILL_SQL = f"""WITH {VALID_EVENTS_CTE},
days AS (SELECT CAST(unnest(generate_series((SELECT min(event_date) FROM valid_events), DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT a.user_id, list_sort(list(a.event_date)) AS dates_active, d.d AS date_current
FROM days d JOIN active a ON a.event_date <= d.d GROUP BY a.user_id, d.d"""

MONTHLY_ACTIVITY_REPORT_SQL = _mask_sql(
    "2023-01-31",
    31,
    "coalesce(s.mask, 0) AS datelist_int, coalesce(s.days, 0) AS active_days, coalesce(s.mask, 0) > 0 AS is_monthly_active,"
    " coalesce(s.weekly, false) AS is_weekly_active",
)

ACTIVITY_BITMASK_LEGACY_SQL = _mask_sql(
    "2023-01-31", 32, "coalesce(s.mask, 0) AS legacy_int, coalesce(s.mask, 0) > 0 AS is_monthly_active"
)

ACTIVITY_CALENDAR_SQL = f"""WITH {VALID_EVENTS_CTE},
users AS (SELECT DISTINCT user_id FROM active WHERE event_date <= DATE '2023-01-31'),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS series_date)
SELECT u.user_id, d.series_date,
       EXISTS (SELECT 1 FROM active a WHERE a.user_id = u.user_id AND a.event_date = d.series_date) AS is_active
FROM users u, days d"""

DAILY_ACTIVE_COUNTS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT event_date AS day, count(DISTINCT user_id) AS active_users, count(*) AS requests
FROM valid_events GROUP BY event_date"""

WEEKLY_ACTIVE_USERS_SQL = f"""WITH {VALID_EVENTS_CTE},
days AS (SELECT CAST(unnest(generate_series((SELECT min(event_date) FROM valid_events),
                                            (SELECT max(event_date) FROM valid_events), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, count(DISTINCT a.user_id) AS weekly_active_users
FROM days d LEFT JOIN active a ON a.event_date BETWEEN d.day - 6 AND d.day GROUP BY d.day"""

DAILY_COUNTS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT user_id, DATE '2023-01-08' AS date_current, count(*) AS num_hits
FROM valid_events WHERE user_id IS NOT NULL AND event_date = DATE '2023-01-08' GROUP BY user_id"""

APPEND_METRIC_DAY_SQL = _month_arrays_sql("2023-01-08") + " HAVING s.month_start = DATE '2023-01-01'"

ARRAY_METRICS_DAILY_UPSERT_SQL = _month_arrays_sql("2023-01-08")

ARRAY_METRICS_MONTH_BACKFILL_SQL = _month_arrays_sql("2023-02-28")

USER_SESSIONS_SQL = f"""WITH {VALID_EVENTS_CTE},
marked AS (SELECT user_id, event_ts,
                  CASE WHEN event_ts <= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
                       THEN 0 ELSE 1 END AS starts
           FROM valid_events WHERE user_id IS NOT NULL),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, starts DESC ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS requests
FROM numbered GROUP BY user_id, s"""

USER_RETENTION_COHORTS_SQL = f"""WITH {VALID_EVENTS_CTE},
firsts AS (SELECT user_id, min(event_date) AS c FROM active WHERE event_date <= DATE '2023-02-28' GROUP BY user_id),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c),
days AS (SELECT c, n, CAST(unnest(range(0, DATE '2023-02-28' - c + 1)) AS INTEGER) AS i FROM sizes),
seen AS (SELECT f.c, a.event_date - f.c AS i, count(*) AS k FROM firsts f JOIN active a USING (user_id) GROUP BY ALL)
SELECT d.c AS cohort_day, d.i AS days_since, d.n AS cohort_users, coalesce(s.k, 0) AS active_users,
       coalesce(s.k, 0) / d.n AS retention
FROM days d LEFT JOIN seen s ON s.c = d.c AND s.i = d.i"""

METRIC_DAILY_TOTALS_SQL = f"""WITH {VALID_EVENTS_CTE},
months AS (SELECT DISTINCT CAST(date_trunc('month', event_date) AS DATE) AS m FROM hits WHERE event_date <= DATE '2023-02-28'),
days AS (SELECT CAST(unnest(generate_series(m, last_day(m), INTERVAL 1 DAY)) AS DATE) AS day FROM months)
SELECT 'site_hits' AS metric_name, d.day, coalesce(sum(h.h), 0) AS total, count(h.h) AS active_users
FROM days d LEFT JOIN hits h ON h.event_date = d.day WHERE d.day <= DATE '2023-02-28' GROUP BY d.day"""
