"""Operators against plain-Python brute force on random small inputs with
nulls, repeated rows and repeated keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimstack.operators import activity as act
from dimstack.operators import metrics as mx
from dimstack.operators import tables as tb

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small = st.one_of(st.none(), st.integers(0, 3))
rows3 = st.lists(st.tuples(st.integers(0, 3), small, small), min_size=0, max_size=25)


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


@SETTINGS
@given(rows3)
def test_dedupe_keeps_first_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int")
    got = sorted(tuple(r) for r in tb.dedupe(df, ["k"]).collect())
    best = {}
    for k, a, b in rows:
        key = (_nulls_last(a), _nulls_last(b))
        if k not in best or key < best[k][0]:
            best[k] = (key, (k, a, b))
    assert got == sorted(v[1] for v in best.values())


@SETTINGS
@given(rows3, rows3)
def test_upsert_matches_dictionary_merge(spark, target_rows, update_rows):
    target = {k: (a, b) for k, a, b in target_rows}
    updates = {k: (a, b) for k, a, b in update_rows}
    t = spark.createDataFrame([(k, *v) for k, v in target.items()], "k int, a int, b int")
    u = spark.createDataFrame([(k, *v) for k, v in updates.items()], "k int, a int, b int")
    got = sorted(tuple(r) for r in tb.upsert(t, u, ["k"], ["b"]).collect())
    merged = dict(target)
    for k, (a, b) in updates.items():
        merged[k] = (target[k][0], b) if k in target else (a, b)
    assert got == sorted((k, *v) for k, v in merged.items())


days = st.lists(st.integers(0, 45), min_size=0, max_size=12)


@SETTINGS
@given(st.lists(days, min_size=1, max_size=5))
def test_activity_mask_matches_bit_arithmetic(spark, users):
    as_of = dt.date(2023, 1, 31)
    data = [(str(i), sorted({as_of - dt.timedelta(days=d) for d in ds})) for i, ds in enumerate(users)]
    snap = spark.createDataFrame(data, "user_id string, dates_active array<date>")
    for legacy in (False, True):
        got = {r.user_id: r.mask for r in act.activity_bitmask(snap, "user_id", as_of, legacy=legacy).collect()}
        for user, dates in data:
            total = sum(2 ** ((32 if legacy else 31) - (as_of - d).days) for d in dates if 0 <= (as_of - d).days <= 30)
            assert got[user] == total % 2**32


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 9), st.integers(1, 5)), min_size=1, max_size=20))
def test_daily_appends_equal_month_arrays(spark, hits):
    per = {}
    for user, day, n in hits:
        per[(user, day)] = per.get((user, day), 0) + n
    table = spark.createDataFrame(
        [(u, dt.date(2023, 3, d), n) for (u, d), n in per.items()], "user_id bigint, day date, hits bigint"
    )
    stored = spark.createDataFrame([], "user_id bigint, month_start date, metric_name string, metric_array array<float>")
    for d in range(1, 10):
        day = dt.date(2023, 3, d)
        daily = table.where(table.day == day).select("user_id", table.hits.alias("num_hits"))
        stored = spark.createDataFrame(
            mx.upsert_metric_day(stored, daily, "user_id", day, "m").collect(), stored.schema
        )
    closed = mx.month_arrays(table, "user_id", "day", dt.date(2023, 3, 9), "m")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, closed.collect()))
