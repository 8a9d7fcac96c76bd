"""Structured Streaming jobs over the web-request log.

The log arrives as Parquet files in a folder.  Each job keeps its progress
(offsets and aggregation state) in a checkpoint, so a restart after a stop
neither loses nor repeats rows:

* :func:`events_stream_ingest` parses and stores valid rows by event date and
  quarantines the rest, through the exactly-once Parquet file sink;
* :func:`daily_active_stream` and :func:`site_hits_stream` store each
  micro-batch's requests per (day, user) in partitions named by the day and
  the batch, and sum them.  A batch that is replayed replaces its own
  partitions, so it never counts twice.

A row counts for the day written in it, however late it arrives and whatever
dates other rows carry.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.operators import metrics as mx
from dimstack.plans import weblog
from dimstack.plans.weblog import ARRAY_METRICS, SITE_HITS, VALID_EVENTS, parse_events
from dimstack.sources import storage, tables

LOG_FILES = "web_events*.parquet"

USER_DAY_HITS = tables.columns("event_date date, batch bigint, user_id bigint, hits bigint")
DAILY_ACTIVE = tables.columns("day date, active_users bigint, requests bigint")


def event_stream(spark: SparkSession, source_dir: str, pattern: str = LOG_FILES, batch_size: int = 64 * 2**30) -> DataFrame:
    """The log files in ``source_dir`` matching ``pattern`` as a stream, in
    file order, parsed (``event_ts``, ``event_date``); ``batch_size`` bounds the
    bytes of a micro-batch."""
    raw = (
        spark.readStream.schema(tables.WEB_EVENTS)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", batch_size)
        .parquet(source_dir)
    )
    return parse_events(raw)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def events_stream_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, pattern: str = LOG_FILES, batch_size: int = 64 * 2**30
) -> DataFrame:
    """Store every valid row once, partitioned by event date, and every
    invalid row in ``quarantine``; process what has arrived and stop.  The
    file sink commits each batch with its offsets, so a restart resumes."""
    folder = warehouse or storage.run_folder(spark, "events_stream_ingest")
    parsed = event_stream(spark, data_dir, pattern, batch_size)
    valid_path = storage.join(folder, "web_events_valid")
    valid = (
        parsed.where(F.col("event_ts").isNotNull())
        .writeStream.format("parquet")
        .option("path", valid_path)
        .option("checkpointLocation", storage.join(folder, "_checkpoints", "valid"))
        .partitionBy("event_date")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        parsed.where(F.col("event_ts").isNull())
        .select(*tables.WEB_EVENTS.fieldNames())
        .writeStream.format("parquet")
        .option("path", storage.join(folder, "quarantine"))
        .option("checkpointLocation", storage.join(folder, "_checkpoints", "quarantine"))
        .trigger(availableNow=True)
        .start()
    )
    _run(valid)
    _run(quarantine)
    return storage.read_table(spark, valid_path, VALID_EVENTS)


def user_day_hits(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    pattern: str,
    batch_size: int,
    stored: Callable[[int], None] | None = None,
) -> DataFrame:
    """Process what has arrived, then return requests per (day, user) of each
    batch so far; anonymous requests have a null user.

    ``stored`` is called with the number of each batch once its counts are
    stored, and again if the batch is replayed."""
    table = storage.join(folder, "user_day_hits")

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("event_ts").isNotNull()).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("hits"))
        storage.write_table(counts.withColumn("batch", F.lit(batch_id).cast("long")), table, ["event_date", "batch"])
        if stored is not None:
            stored(batch_id)

    _run(
        event_stream(spark, data_dir, pattern, batch_size)
        .writeStream.option("checkpointLocation", storage.join(folder, "_checkpoints", "user_day_hits"))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    if not storage.written_partitions(spark, table, "event_date"):
        return spark.createDataFrame([], USER_DAY_HITS)
    return storage.read_table(spark, table, USER_DAY_HITS)


def daily_active_stream(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, pattern: str = LOG_FILES, batch_size: int = 64 * 2**30
) -> DataFrame:
    """Per day, the exact distinct signed-in users and valid requests of all
    that has streamed in; also stored as ``daily_active``."""
    folder = warehouse or storage.run_folder(spark, "daily_active_stream")
    users = user_day_hits(spark, data_dir, folder, pattern, batch_size).groupBy("event_date", "user_id").agg(F.sum("hits").alias("hits"))
    daily = users.groupBy(F.col("event_date").alias("day")).agg(
        F.count("user_id").alias("active_users"), F.sum("hits").cast("long").alias("requests")
    )
    path = storage.join(folder, "daily_active")
    storage.replace_table(daily, path)
    return storage.read_table(spark, path, DAILY_ACTIVE)


def site_hits_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    pattern: str = LOG_FILES,
    batch_size: int = 64 * 2**30,
    last_day: dt.date = weblog.LOG_END,
) -> DataFrame:
    """The ``array_metrics`` site-hit arrays of all that has streamed in, with
    slots up to ``last_day``; also stored.

    Each micro-batch replaces only the months that it has requests of.  The
    newest month of the run before is replaced too, as its arrays get longer
    when ``last_day`` has moved on; ``last_day`` must not move back.
    """
    folder = warehouse or storage.run_folder(spark, "site_hits_stream")
    path = storage.join(folder, "array_metrics")
    month = F.trunc("event_date", "month")

    def replace_months(months: list[dt.date]) -> None:
        counts = storage.read_table(spark, storage.join(folder, "user_day_hits"), USER_DAY_HITS)
        signed = counts.where(month.isin(months) & F.col("user_id").isNotNull())
        hits = signed.groupBy("user_id", "event_date").agg(F.sum("hits").alias("hits"))
        arrays = mx.month_arrays(hits, "user_id", "event_date", last_day, SITE_HITS).select(*ARRAY_METRICS.fieldNames())
        storage.write_table(arrays, path, ["month_start", "metric_name"])

    def merge(batch_id: int) -> None:
        counts = storage.read_table(spark, storage.join(folder, "user_day_hits"), USER_DAY_HITS)
        touched = counts.where(F.col("batch") == batch_id).select(month.alias("month")).distinct()
        replace_months([r["month"] for r in touched.collect()])

    newest = storage.written_partitions(spark, path, "month_start")[-1:]
    if newest:
        replace_months([dt.date.fromisoformat(newest[0])])
    user_day_hits(spark, data_dir, folder, pattern, batch_size, merge)
    return storage.read_if_stored(spark, path, ARRAY_METRICS)


__all__ = [
    "DAILY_ACTIVE",
    "USER_DAY_HITS",
    "daily_active_stream",
    "event_stream",
    "events_stream_ingest",
    "site_hits_stream",
    "user_day_hits",
]


# ---------------------------------------------------------------- expected-result SQL
#
# After the whole log has streamed through, each job's table equals the
# batch result, so the batch statements state what the streams return.
EVENTS_STREAM_INGEST_SQL = weblog.EVENTS_INGEST_SQL
DAILY_ACTIVE_STREAM_SQL = weblog.DAILY_ACTIVE_COUNTS_SQL
SITE_HITS_STREAM_SQL = weblog.ARRAY_METRICS_MONTH_BACKFILL_SQL
