"""Stored loads: partition replacement, resuming after a stop, and
streaming restarts that neither lose nor repeat rows."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from dimstack.plans import players, weblog
from dimstack.sources import storage
from dimstack.streaming import jobs as streams
from support import data_dir, normalised


def test_written_partitions_and_partition_reads(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, season int")
    storage.write_table(df, path, ["season"])
    storage.write_table(spark.createDataFrame([(3, 2021)], "v int, season int"), path, ["season"])
    assert storage.written_partitions(spark, path, "season") == ["2020", "2021"]
    part = storage.read_partition(spark, path, df.schema, "season", 2021)
    assert [tuple(r) for r in part.collect()] == [(3, 2021)]
    assert storage.read_partition(spark, path, df.schema, "season", 1999) is None


def test_replay_resumes_without_rewriting(spark, scratch):
    folder = data_dir("sf0.001")
    players.players_cumulative_replay(spark, folder, stop=2000, warehouse=scratch)
    table = os.path.join(scratch, "players")
    early = {(p, f): os.path.getmtime(os.path.join(table, p, f))
             for p in os.listdir(table) if p.startswith("current_season=")
             for f in os.listdir(os.path.join(table, p))}
    resumed = players.players_cumulative_replay(spark, folder, stop=2003, warehouse=scratch)
    fresh = players.players_cumulative_replay(spark, folder, stop=2003)
    assert normalised(resumed.collect()) == normalised(fresh.collect())
    for p in os.listdir(table):
        for f in os.listdir(os.path.join(table, p)):
            if (p, f) in early:
                assert os.path.getmtime(os.path.join(table, p, f)) == early[p, f]


def test_daily_loads_resume_and_replay(spark, scratch):
    folder = data_dir("sf0.001")
    weblog.users_cumulated_backfill(spark, folder, stop=dt.date(2023, 1, 6), warehouse=scratch)
    resumed = weblog.users_cumulated_backfill(spark, folder, stop=dt.date(2023, 1, 12), warehouse=scratch)
    fresh = weblog.users_cumulated_backfill(spark, folder, stop=dt.date(2023, 1, 12))
    assert normalised(resumed.collect()) == normalised(fresh.collect())

    metrics = os.path.join(scratch, "m")
    weblog.array_metrics_month_backfill(spark, folder, stop=dt.date(2023, 1, 9), warehouse=metrics)
    resumed = weblog.array_metrics_month_backfill(spark, folder, stop=dt.date(2023, 2, 3), warehouse=metrics)
    fresh = weblog.array_metrics_month_backfill(spark, folder, stop=dt.date(2023, 2, 3))
    assert normalised(resumed.collect()) == normalised(fresh.collect())
    replayed = os.path.join(metrics, "daily_hits")
    weblog.load_metric_day(spark, weblog.day_hits(spark, replayed, dt.date(2023, 2, 3)), os.path.join(metrics, "array_metrics"), dt.date(2023, 2, 3))
    again = storage.read_table(spark, os.path.join(metrics, "array_metrics"), weblog.ARRAY_METRICS)
    assert normalised(again.collect()) == normalised(fresh.collect())


def _split_log(spark, source: str, target: str, parts: int) -> list[str]:
    """Cut the log into ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(source, "web_events.parquet"))
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(target, f"web_events-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def test_streams_restart_without_loss_or_double_counting(spark, scratch):
    source = data_dir("sf0.001")
    staging = os.path.join(scratch, "all")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staging)
    os.makedirs(incoming)
    files = _split_log(spark, source, staging, 4)
    wh_daily, wh_hits, wh_ingest = (os.path.join(scratch, n) for n in ("daily", "hits", "ingest"))
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, incoming)
        daily = streams.daily_active_stream(spark, incoming, warehouse=wh_daily)
        hits = streams.site_hits_stream(spark, incoming, warehouse=wh_hits)
        ingested = streams.events_stream_ingest(spark, incoming, warehouse=wh_ingest)
    expect_daily = weblog.daily_active_counts(spark, source)
    assert normalised(daily.collect()) == normalised(expect_daily.collect())
    expect_hits = weblog.metric_table(spark, source, weblog.LOG_END)
    assert normalised(hits.collect()) == normalised(expect_hits.collect())
    assert ingested.count() == weblog.valid_events(spark, source).count()


def test_site_hits_replace_only_the_months_that_new_requests_touch(spark, scratch):
    incoming, wh = os.path.join(scratch, "incoming"), os.path.join(scratch, "wh")
    os.makedirs(incoming)

    def arrive(name, *requests):  # made-up requests: user and day
        users, days = zip(*requests, strict=True)
        some = pa.table({"user_id": pa.array(users, pa.int64()), "event_time": [f"{day} 10:00:00" for day in days]})
        pq.write_table(some, os.path.join(incoming, f"web_events-{name}.parquet"))

    def arrays(last_day):
        rows = streams.site_hits_stream(spark, incoming, warehouse=wh, last_day=last_day).collect()
        return {(r.user_id, r.month_start.month): r.metric_array for r in rows}

    def files(month):
        folder = os.path.join(wh, "array_metrics", f"month_start={month}", "metric_name=site_hits")
        return {f for f in os.listdir(folder) if f.endswith(".parquet")}

    arrive("1", (1, "2022-12-02"), (1, "2023-01-01"), (2, "2023-01-03"))
    assert arrays(dt.date(2023, 1, 3)) == {(1, 12): [0, 1] + [0] * 29, (1, 1): [1, 0, 0], (2, 1): [0, 0, 1]}
    december = files("2022-12-01")
    arrive("2", (1, "2023-02-01"), (None, "2023-02-01"))
    found = arrays(dt.date(2023, 2, 2))
    assert found == {(1, 12): [0, 1] + [0] * 29, (1, 1): [1] + [0] * 30, (2, 1): [0, 0, 1] + [0] * 28, (1, 2): [1, 0]}
    assert files("2022-12-01") == december
    arrive("3", (1, "2022-12-02"))  # late
    assert arrays(dt.date(2023, 2, 2)) == found | {(1, 12): [0, 2] + [0] * 29}
    assert files("2022-12-01") != december
