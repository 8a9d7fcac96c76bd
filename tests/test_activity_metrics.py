"""Activity masks, calendars and monthly metric arrays on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from dimstack.operators import activity as act
from dimstack.operators import metrics as mx
from dimstack.operators import tables as tb

D = dt.date


def _snapshot(spark, lists):
    return spark.createDataFrame(
        [(str(i), dates, D(2023, 1, 31)) for i, dates in enumerate(lists)],
        "user_id string, dates_active array<date>, date_current date",
    )


def test_bitmasks_current_and_legacy(spark):
    snap = _snapshot(spark, [[D(2023, 1, 31)], [D(2023, 1, 1), D(2023, 1, 30)], [D(2023, 1, 24)], [D(2022, 12, 31)]])
    cur = {r.user_id: r.mask for r in act.activity_bitmask(snap, "user_id", D(2023, 1, 31)).collect()}
    old = {r.user_id: r.mask for r in act.activity_bitmask(snap, "user_id", D(2023, 1, 31), legacy=True).collect()}
    assert cur == {"0": 2147483648, "1": 1073741826, "2": 16777216, "3": 0}
    assert old == {"0": 0, "1": 2147483652, "2": 33554432, "3": 0}
    flags = act.activity_flags(act.activity_bitmask(snap, "user_id", D(2023, 1, 31)), "mask", {"m": 31, "w": 7})
    got = {r.user_id: (r.active_days, r.m, r.w) for r in flags.collect()}
    assert got == {"0": (1, True, True), "1": (2, True, True), "2": (1, True, False), "3": (0, False, False)}


def test_bit_count_equals_active_days_in_window(spark):
    days = [D(2023, 1, 31) - dt.timedelta(days=k) for k in (0, 3, 9, 30, 31, 40)]
    snap = _snapshot(spark, [days])
    row = act.activity_flags(act.activity_bitmask(snap, "user_id", D(2023, 1, 31)), "mask", {}).first()
    assert row.active_days == 4


def test_calendar_and_cumulate_dates(spark):
    snap = _snapshot(spark, [[D(2023, 1, 2)]])
    cal = act.activity_calendar(snap, "user_id", D(2023, 1, 1), D(2023, 1, 3)).orderBy("series_date").collect()
    assert [r.is_active for r in cal] == [False, True, False]
    today = spark.createDataFrame([("0",), ("9",)], "user_id string")
    nxt = {r.user_id: r.dates_active for r in act.cumulate_dates(snap, today, "user_id", D(2023, 2, 1)).collect()}
    assert nxt == {"0": [D(2023, 1, 2), D(2023, 2, 1)], "9": [D(2023, 2, 1)]}
    again = act.cumulate_dates(spark.createDataFrame([("0", nxt["0"], D(2023, 2, 1))], snap.schema), today, "user_id", D(2023, 2, 1))
    assert {r.user_id: r.dates_active for r in again.collect()}["0"] == nxt["0"]


def test_append_metric_day_pads_keeps_and_replays(spark):
    prev = spark.createDataFrame(
        [(1, D(2023, 1, 1), "hits", [2.0, 0.0]), (2, D(2023, 1, 1), "hits", [5.0, 6.0]), (1, D(2022, 12, 1), "hits", [7.0])],
        "user_id bigint, month_start date, metric_name string, metric_array array<float>",
    )
    daily = spark.createDataFrame([(1, 1), (3, 4)], "user_id bigint, num_hits bigint")
    out = {r.user_id: r.metric_array for r in mx.append_metric_day(prev, daily, "user_id", D(2023, 1, 3), "hits").collect()}
    assert out == {1: [2.0, 0.0, 1.0], 2: [5.0, 6.0, 0.0], 3: [0.0, 0.0, 4.0]}
    stored = spark.createDataFrame([(1, D(2023, 1, 1), "hits", out[1])], prev.schema)
    again = mx.append_metric_day(stored, daily.where("user_id = 1"), "user_id", D(2023, 1, 3), "hits").first()
    assert again.metric_array == [2.0, 0.0, 1.0]


def test_month_arrays_length_follows_last_day(spark):
    hits = spark.createDataFrame([(1, D(2023, 1, 3), 2), (1, D(2023, 2, 2), 5)], "user_id bigint, day date, hits bigint")
    out = {r.month_start: r.metric_array for r in mx.month_arrays(hits, "user_id", "day", D(2023, 2, 4), "hits").collect()}
    assert len(out[D(2023, 1, 1)]) == 31 and out[D(2023, 1, 1)][2] == 2.0
    assert out[D(2023, 2, 1)] == [0.0, 5.0, 0.0, 0.0]


def test_upsert_replaces_listed_columns_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, s string, v int")
    updates = spark.createDataFrame([(2, "B", 21), (3, "C", 30)], "k int, s string, v int")
    got = sorted(tuple(r) for r in tb.upsert(target, updates, ["k"], ["v"]).collect())
    assert got == [(1, "a", 10), (2, "b", 21), (3, "C", 30)]
    repeated = updates.unionByName(updates)
    with pytest.raises(PySparkException):
        tb.upsert(target, repeated, ["k"], ["v"]).collect()


def test_rolling_active_users_fills_empty_days(spark):
    ev = spark.createDataFrame(
        [(1, D(2023, 1, 1)), (2, D(2023, 1, 1)), (1, D(2023, 1, 5)), (None, D(2023, 1, 12))], "user_id bigint, day date"
    )
    got = {r.day: r.w for r in act.rolling_active_users(ev, "user_id", "day", 7, "w").collect()}
    assert len(got) == 12
    assert got[D(2023, 1, 1)] == 2 and got[D(2023, 1, 7)] == 2 and got[D(2023, 1, 8)] == 1 and got[D(2023, 1, 12)] == 0
