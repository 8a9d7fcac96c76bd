"""Cumulative dimension and SCD2 operators on a small hand-worked history.

Points by season: Ann 1996: 25, 1997: 20, 1999: 22; Bo 1997: 0, 1998: 12;
Cy 1999: null; Di 1998: 16, 1999: 17.
"""

import pytest
from pyspark.sql import functions as F

from dimstack.operators import cumulative as cm
from dimstack.operators import scd

SPEC = cm.CumulativeSpec(
    keys=("name",), period="season", attributes=("team",), stats=("pts",), measure="pts",
    history="hist", tier="tier", since_active="since", current="current", active="active",
)
TRACKED = ("tier", "active")
POINTS = [("Ann", 1996, 25.0), ("Ann", 1997, 20.0), ("Ann", 1999, 22.0), ("Bo", 1997, 0.0),
          ("Bo", 1998, 12.0), ("Cy", 1999, None), ("Di", 1998, 16.0), ("Di", 1999, 17.0)]


@pytest.fixture()
def rows(spark):
    data = [(n, s, p, f"T{s}") for n, s, p in POINTS]
    # An exact repeat and a later-sorting namesake row must not change anything.
    data += [("Ann", 1996, 25.0, "T1996"), ("Di", 1999, 17.0, None)]
    return spark.createDataFrame(data, "name string, season int, pts float, team string")


def states(spark, rows, stop):
    snaps = cm.backfill_dimension(rows, SPEC, 1996, stop)
    return snaps.select("name", F.col("current").alias("season"), *TRACKED)


def test_backfill_rows_tiers_and_counters(spark, rows):
    snaps = cm.backfill_dimension(rows, SPEC, 1996, 1999)
    got = {(r.name, r.current): (r.tier, r.since, r.active, len(r.hist)) for r in snaps.collect()}
    assert len(got) == 10
    assert got[("Ann", 1998)] == ("good", 1, False, 2)
    assert got[("Ann", 1999)] == ("star", 0, True, 3)
    assert got[("Bo", 1999)] == ("average", 1, False, 2)
    assert got[("Cy", 1999)] == ("bad", 0, True, 1)
    assert got[("Di", 1998)] == ("good", 0, True, 1)


def test_tier_thresholds_are_strict(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (15.0,), (10.0,), (10.01,), (None,)], "pts float")
    got = [r.t for r in cm.classify_tier(df, "pts", "t").collect()]
    assert got == ["good", "star", "average", "bad", "average", "bad"]


def test_improvement_ratio_order_and_zero_first(spark, rows):
    snap = cm.snapshot_as_of(cm.period_rows(rows, SPEC), SPEC, 1999)
    out = cm.improvement_ratio(snap, ["name"], "hist", "pts").collect()
    assert [r.name for r in out] == ["Cy", "Bo", "Di", "Ann"]
    ratios = {r.name: r.improvement for r in out}
    assert ratios["Cy"] is None and ratios["Bo"] == 12.0 and ratios["Di"] == 1.0625
    assert ratios["Ann"] == pytest.approx(0.88)


def test_incremental_loads_equal_the_backfill(spark, rows):
    season_rows = cm.period_rows(rows, SPEC)
    snap = spark.createDataFrame([], cm.backfill_dimension(rows, SPEC, 1996, 1996).schema)
    for season in range(1996, 2000):
        snap = cm.cumulate_dimension(snap, season_rows, SPEC, season)
        one_pass = cm.backfill_dimension(rows, SPEC, season, season)
        cols = ["name", "hist", "tier", "since", "current", "active"]
        assert sorted(snap.select(cols).collect()) == sorted(one_pass.select(cols).collect())


def test_flatten_recovers_the_season_rows(spark, rows):
    snap = cm.backfill_dimension(rows, SPEC, 1999, 1999)
    flat = cm.flatten_history(snap, ["name"], "hist")
    expect = cm.period_rows(rows, SPEC).select("name", "season", "pts")
    assert sorted(flat.collect()) == sorted(expect.collect())


def test_scd2_backfill_intervals(spark, rows):
    dim = scd.scd2_backfill(states(spark, rows, 1999), ["name"], "season", TRACKED, 1999)
    got = sorted((r.name, r.tier, r.active, r.start_period, r.end_period) for r in dim.collect())
    assert got == sorted([
        ("Ann", "star", True, 1996, 1996), ("Ann", "good", True, 1997, 1997),
        ("Ann", "good", False, 1998, 1998), ("Ann", "star", True, 1999, 1999),
        ("Bo", "bad", True, 1997, 1997), ("Bo", "average", True, 1998, 1998),
        ("Bo", "average", False, 1999, 1999), ("Cy", "bad", True, 1999, 1999),
        ("Di", "good", True, 1998, 1999),
    ])
    assert {r.current_period for r in dim.collect()} == {1999}


def test_state_spans_merge_a_resumed_state(spark, rows):
    spans = scd.state_spans(states(spark, rows, 1999), ["name"], "season", TRACKED)
    got = {(r.name, r.tier, r.active): (r.start_period, r.end_period) for r in spans.collect()}
    assert got[("Ann", "star", True)] == (1996, 1999)


def test_scd2_classify_and_increment(spark, rows):
    prev = scd.scd2_backfill(states(spark, rows, 1998), ["name"], "season", TRACKED, 1998)
    snap = cm.backfill_dimension(rows, SPEC, 1999, 1999)
    labels = {(r.name, r.start_period): r.label for r in scd.scd2_classify(prev, snap, ["name"], TRACKED, 1999).collect()}
    assert labels == {
        ("Ann", 1996): "historical", ("Ann", 1997): "historical", ("Ann", 1998): "changed",
        ("Bo", 1997): "historical", ("Bo", 1998): "changed", ("Di", 1998): "unchanged", ("Cy", 1999): "new",
    }
    nxt = scd.scd2_increment(prev, snap, ["name"], TRACKED, 1999)
    full = scd.scd2_backfill(states(spark, rows, 1999), ["name"], "season", TRACKED, 1999)
    assert sorted(nxt.collect()) == sorted(full.collect())
    assert scd.interval_violations(nxt, ["name"]).count() == 0


def test_increment_keeps_a_missing_entity_closed(spark, rows):
    prev = scd.scd2_backfill(states(spark, rows, 1999), ["name"], "season", TRACKED, 1999)
    snap = cm.backfill_dimension(rows, SPEC, 2000, 2000).where(F.col("name") != "Di")
    nxt = {(r.name, r.start_period): r.end_period for r in scd.scd2_increment(prev, snap, ["name"], TRACKED, 2000).collect()}
    assert nxt[("Di", 1998)] == 1999


def test_interval_violations_labels(spark):
    dim = spark.createDataFrame(
        [("a", 1, 3), ("a", 3, 5), ("b", 5, 4), ("c", 1, 2), ("c", 5, 6)],
        "name string, start_period int, end_period int",
    )
    got = {(r.name, r.start_period): r.problem for r in scd.interval_violations(dim, ["name"]).collect()}
    assert got == {("a", 1): "overlap", ("a", 3): "overlap", ("b", 5): "reversed", ("c", 5): "gap"}


def test_change_flags_count_changes_to_and_from_null(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 3, None), ("a", 4, "x")], "name string, season int, s string"
    )
    got = [r.changed for r in scd.change_flags(df, ["name"], "season", ["s"]).orderBy("season").collect()]
    assert got == [0, 1, 0, 1]
