"""Event-time parsing, and the shape of the physical plans."""

import datetime as dt

import pytest

from dimstack.functions import event_date, event_timestamp
from dimstack.operators import activity as act
from dimstack.plans import boxscores, graph, players, weblog
from support import data_dir


def test_event_time_forms(spark):
    # Client clock texts in the forms the log carries, made up for the test.
    texts = [
        "2023-01-08 13:45:02.512000+00:00", "2023-01-08T13:45:02.512000+00:00", "2023-01-08 13:45:02.512000Z",
        "2023-01-08 13:45:02.512000", "2023-01-08 23:59:59", "2023-01-08 13:45:02-05:00",
        "2023-01-08 13:45:02+23:00", "", "N/A", "1673196252", "08/01/2023 10:15", "2023-02-30 10:00:00", "2023-01-08 24:00:00", None,
        " 2023-01-08 13:45:02", "2023-01-08 13:45", "2023-01-08 13:45:02\n",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(event_timestamp("t").alias("ts"), event_date("t").alias("d"))
    got = [(r.ts, r.d) for r in df.collect()]
    ts = dt.datetime(2023, 1, 8, 13, 45, 2, 512000)
    assert got[:4] == [(ts, dt.date(2023, 1, 8))] * 4
    assert got[4] == (dt.datetime(2023, 1, 8, 23, 59, 59), dt.date(2023, 1, 8))
    assert got[5] == got[6] == (dt.datetime(2023, 1, 8, 13, 45, 2), dt.date(2023, 1, 8))
    assert all(g == (None, None) for g in got[7:])


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [players.snapshots, boxscores.build_fact, graph.edges, graph.vertices, weblog.users_snapshot, weblog.weekly_active_users],
)
def test_no_cartesian_products_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_scd_backfill_plan(spark):
    plan = _plan(players.scd_backfill(spark, data_dir("sf0.001"), 2021))
    assert not any(word in plan for word in FORBIDDEN)


def test_bitmask_folds_without_a_shuffle(spark):
    snap = spark.createDataFrame([("1", [dt.date(2023, 1, 31)])], "user_id string, dates_active array<date>")
    plan = _plan(act.activity_bitmask(snap, "user_id", dt.date(2023, 1, 31)))
    assert "Exchange" not in plan


def test_snapshot_history_reads_need_no_shuffle(spark):
    snap = spark.createDataFrame([("a", [(1996, 1.0)])], "name string, hist array<struct<season:int,pts:float>>")
    from dimstack.operators import cumulative as cm

    first, latest = cm.first_latest(snap, "hist", "pts")
    assert "Exchange" not in _plan(snap.select(first, latest))


def test_day_filter_prunes_the_staged_log(spark, scratch):
    path = weblog.stage_daily_hits(spark, data_dir("sf0.001"), scratch)
    plan = _plan(weblog.day_hits(spark, path, dt.date(2023, 1, 8)))
    assert "event_date=2023-01-08" in plan
