"""Jobs run again over tables that already exist: nothing stale stays, nothing is skipped."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dimstack.plans import boxscores, graph, players, warehouse, weblog
from dimstack.sources import storage, tables
from dimstack.streaming import jobs as streams
from support import data_dir, normalised


def write(spark, folder, name, rows):
    """A small input table made up for the test, given by column names."""
    schema = tables.SCHEMAS[name]
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def hits(*rows):
    return [{"user_id": u, "event_time": f"2023-01-{d:02d} 10:00:00", "url": "/", "host": "a"} for u, d in rows]


def test_three_kinds_of_writes(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, season int")
    read = lambda: sorted(tuple(r) for r in storage.read_table(spark, path, df.schema).collect())
    storage.replace_table(df, path, ["season"])
    storage.replace_partition(df.where("v > 5"), path, "season", 2021)
    assert read() == [(1, 2020)]
    storage.write_table(spark.createDataFrame([(3, 2022)], df.schema), path, ["season"])
    assert read() == [(1, 2020), (3, 2022)]
    storage.replace_table(df.where("season = 2021"), path, ["season"])
    assert read() == [(2, 2021)]
    storage.replace_table(df.where("v > 5"), path, ["season"])
    assert read() == [] and storage.written_partitions(spark, path, "season") == []


def test_rebuilding_with_fewer_seasons_leaves_none_behind(spark, scratch):
    folder = data_dir("sf0.001")
    players.players_backfill(spark, folder, stop=2003, warehouse=scratch)
    again = players.players_backfill(spark, folder, stop=2000, warehouse=scratch)
    assert again.agg({"current_season": "max"}).first()[0] == 2000
    emptied = players.write_table(spark, folder, season=2001, min_games=10_000, warehouse=scratch)
    assert emptied.where("season = 2001").count() == 0 and emptied.count() > 0


def test_increment_needs_the_previous_version(spark, scratch):
    folder = data_dir("sf0.001")
    players.players_backfill(spark, folder, stop=2004, warehouse=scratch)
    with pytest.raises(ValueError, match="2003"):
        players.players_scd_increment(spark, folder, season=2004, warehouse=scratch)
    assert players.players_season_load(spark, folder, season=1990).count() == 0


def test_daily_loads_read_new_events_and_refuse_gaps(spark, scratch):
    log, wh = os.path.join(scratch, "log"), os.path.join(scratch, "wh")
    write(spark, log, "web_events", hits((1, 1), (2, 1), (None, 1), (1, 1)))
    day = lambda n: weblog.users_cumulated_daily_load(spark, log, dt.date(2023, 1, n), warehouse=wh)
    listed = lambda df: {r.user_id: [d.day for d in r.dates_active] for r in df.collect()}
    assert listed(day(1)) == {"1": [1], "2": [1]}
    write(spark, log, "web_events", hits((1, 2), (3, 3)))
    with pytest.raises(ValueError, match="2023-01-03"):
        day(3)
    assert listed(day(2)) == {"1": [1, 2], "2": [1]}
    assert listed(day(3)) == {"1": [1, 2], "2": [1], "3": [3]}
    weblog.array_metrics_daily_upsert(spark, log, dt.date(2023, 1, 1), warehouse=wh)
    stored = weblog.array_metrics_daily_upsert(spark, log, dt.date(2023, 1, 2), warehouse=wh)
    assert {r.user_id: r.metric_array for r in stored.collect()} == {1: [2.0, 1.0], 2: [1.0, 0.0]}


def test_growth_of_users(spark, scratch):
    write(spark, scratch, "web_events", hits((None, 1), (1, 2), (2, 2), (1, 3), (2, 4), (3, 4)))
    rows = weblog.user_growth_accounting(spark, scratch, stop=dt.date(2023, 1, 5)).orderBy("day").collect()
    # new, retained, churned, resurrected
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0), (2, 0, 0, 0), (0, 1, 1, 0), (1, 0, 1, 1), (0, 0, 2, 0)]


def test_each_file_is_ingested_once(spark, scratch):
    log, wh = os.path.join(scratch, "log"), os.path.join(scratch, "wh")
    bad = {"event_time": "N/A", "url": "/", "host": "a"}
    write(spark, log, "web_events", [bad, *hits((1, 1))])
    stored = lambda: (weblog.events_ingest(spark, log, warehouse=wh).count(), spark.read.parquet(os.path.join(wh, "quarantine")).count())
    assert stored() == stored() == (1, 1)
    write(spark, log, "web_events", [bad, *hits((1, 1), (2, 3))])  # one row is late
    assert stored() == (3, 2)
    file = next(os.path.join(at, f) for at, _, names in os.walk(log) for f in names if f.endswith(".parquet"))
    os.utime(file, (1, 1))
    with pytest.raises(ValueError, match="changed"):
        weblog.events_ingest(spark, log, warehouse=wh)


def test_metric_loads_refuse_gaps_and_read_one_stored_day(spark, scratch):
    log, wh = os.path.join(scratch, "log"), os.path.join(scratch, "wh")
    write(spark, log, "web_events", hits((1, 1), (1, 2), (1, 2), (None, 3), (1, 4)))
    day = lambda n: weblog.array_metrics_daily_upsert(spark, log, dt.date(2023, 1, n), warehouse=wh)
    values = lambda df: {r.user_id: r.metric_array for r in df.collect()}
    with pytest.raises(ValueError, match="2023-01-02"):
        day(2)
    assert values(day(1)) == {1: [1.0]}
    with pytest.raises(ValueError, match="2023-01-03"):
        day(3)
    write(spark, log, "web_events", hits((2, 2)))  # arrives before the next load
    for _ in range(2):
        assert values(day(2)) == {1: [1.0, 2.0], 2: [0.0, 1.0]}
    assert values(day(3)) == {1: [1.0, 2.0, 0.0], 2: [0.0, 1.0, 0.0]}
    assert values(day(4)) == {1: [1.0, 2.0, 0.0, 1.0], 2: [0.0, 1.0, 0.0, 0.0]}
    read = weblog.events_of_day(spark, os.path.join(wh, "web_events_valid"), dt.date(2023, 1, 2)).inputFiles()
    assert read and all("event_date=2023-01-02" in f for f in read)


def test_a_row_dated_in_the_future_makes_no_other_row_late(spark, scratch):
    log, wh = os.path.join(scratch, "log"), os.path.join(scratch, "wh")
    os.makedirs(log)
    first = [{"user_id": 9, "event_time": "2031-05-01 00:00:00", "url": "/", "host": "a"}, *hits((1, 1))]
    for n, rows in enumerate((first, hits((1, 1), (2, 1)), hits((2, 2), (None, 1)))):
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(tables.WEB_EVENTS)), os.path.join(log, f"web_events-{n}.parquet"))
        daily = streams.daily_active_stream(spark, log, warehouse=wh)
    assert {(str(r.day), r.active_users, r.requests) for r in daily.collect()} == {
        ("2023-01-01", 2, 4), ("2023-01-02", 1, 1), ("2031-05-01", 1, 1),
    }


def test_reports_read_stored_tables(spark, scratch):
    raw, wh = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    write(spark, raw, "games", [{"game_id": 1, "game_date_est": dt.date(2002, 1, 5), "season": 2001, "home_team_id": 7}])
    write(spark, raw, "teams", [{"team_id": 7, "abbreviation": "AAA"}])
    write(spark, raw, "game_details", [
        {"game_id": 1, "team_id": 7, "player_id": 50, "player_name": "x", "pts": 9},
        {"game_id": 1, "team_id": 8, "player_id": 51, "player_name": "y", "comment": "NWT - made up"},
    ])
    graph.graph_vertices_build(spark, raw, wh)
    graph.graph_edges_build(spark, raw, wh)
    boxscores.fact_game_details_load(spark, raw, wh)
    # The folder of raw tables is not read from here on.
    assert {tuple(r) for r in graph.vertex_counts(spark, "none", wh).collect()} == {("player", 2), ("team", 1), ("game", 1)}
    assert {tuple(r) for r in graph.edge_counts(spark, "none", wh).collect()} == {("plays_in", 2), ("play_against", 1)}
    assert {tuple(r) for r in graph.max_edge_property(spark, "none", wh).collect()} == {("x", 9), ("y", None)}
    assert [r.player_name for r in graph.neighbour_report(spark, "none", wh).collect()] == ["y"]
    assert graph.edge_endpoint_violations(spark, "none", wh).count() == 0
    graph.plays_on_edges(spark, raw, wh)  # no vertex stands for team 8
    found = graph.edge_endpoint_violations(spark, "none", wh).collect()
    assert [(r.subject_identifier, r.object_identifier, r.edge_type, r.missing_end) for r in found] == [("51", "8", "plays_on", "object")]
    rates = {r.dim_player_name: (r.num_games, r.bailed_num) for r in boxscores.not_with_team_rate(spark, "none", wh).collect()}
    assert rates == {"x": (1, 0), "y": (1, 1)}


def test_a_repeated_interval_in_a_stored_dimension_is_found(spark, scratch):
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    dim = players.players_scd_backfill(spark, data_dir("sf0.001"), as_of=2003, warehouse=good)
    assert players.scd_interval_violations(spark, "none", 2003, good).count() == 0
    storage.replace_table(dim.unionByName(dim.limit(1)), storage.join(bad, "players_scd"), ["current_season"])
    assert players.scd_interval_violations(spark, "none", 2003, bad).count() > 0


def test_season_rollup_and_team_edges(spark, scratch):
    games = [(1, 5, 2001), (2, 6, 2001), (3, 7, 2002)]
    write(spark, scratch, "games", [{"game_id": g, "game_date_est": dt.date(2002, 1, d), "season": s, "home_team_id": 7} for g, d, s in games])
    lines = [(1, 7, 50, 10, "10:30"), (1, 7, 50, 10, "10:30"), (2, 8, 50, None, None), (3, 7, 50, 5, "5:00"), (4, 9, 50, 1, "1:00")]
    write(spark, scratch, "game_details", [
        {"game_id": g, "team_id": t, "player_id": p, "player_name": "x", "pts": n, "min": m} for g, t, p, n, m in lines
    ])
    rollup = boxscores.fact_season_rollup(spark, scratch)
    assert normalised(rollup.collect()) == normalised([(50, 2001, 2, 10, 10.5), (50, 2002, 1, 5, 5.0)])
    edges = graph.plays_on_edges(spark, scratch).collect()
    assert {(e.subject_identifier, e.object_identifier, e.properties) for e in edges} == {
        ("50", "7", '{"seasons":[2001,2002]}'), ("50", "8", '{"seasons":[2001]}'),
    }


def test_visits_end_after_a_long_pause(spark, scratch):
    times = ["23:50:00", "23:20:00", "22:49:59.999999", "23:50:00"]  # made up, out of order
    rows = [{"user_id": 1, "event_time": f"2023-01-01 {t}", "url": "/", "host": "a"} for t in times]
    rows += [{"user_id": u, "event_time": "2023-01-02T00:20:00Z", "url": "/", "host": "a"} for u in (1, None)]
    write(spark, scratch, "web_events", rows)
    found = {(str(r.session_start)[8:], str(r.session_end)[8:], r.requests) for r in weblog.user_sessions(spark, scratch).collect()}
    assert found == {("01 22:49:59.999999", "01 22:49:59.999999", 1), ("01 23:20:00", "02 00:20:00", 4)}


def test_tiers_as_they_stood_in_the_season_of_the_game(spark, scratch):
    write(spark, scratch, "player_seasons", [{"player_name": "x", "season": s, "gp": 9, "pts": p} for s, p in ((2001, 25.0), (2002, 5.0))])
    write(spark, scratch, "games", [{"game_id": g, "game_date_est": dt.date(2002, 1, g), "season": s, "home_team_id": 7} for g, s in ((1, 2001), (2, 2002), (3, 2002))])
    write(spark, scratch, "game_details", [
        {"game_id": g, "team_id": 7, "player_id": p, "player_name": n, "pts": pts}
        for g, p, n, pts in ((1, 50, "x", 30), (2, 50, "x", 4), (3, 50, "x", None), (3, 51, "unknown", None))
    ])
    found = {tuple(r) for r in warehouse.fact_points_by_tier(spark, scratch).collect()}
    assert found == {(2001, "star", 1, 1, 30), (2002, "bad", 2, 1, 4), (2002, None, 1, 1, None)}


def test_audit_finds_faults_in_stored_tables(spark, scratch):
    folder = data_dir("sf0.001")
    warehouse.build_warehouse(spark, folder, scratch)
    report = lambda: {r.table_name: (r.row_count, r.bad_keys, r.bad_labels) for r in warehouse.warehouse_audit(spark, "none", scratch).collect()}
    before = report()
    assert len(before) == 7 and all(n > 0 for n, _, _ in before.values())
    assert all(bad == (0, 0) for name, (_, *bad) in before.items() if name != "fact_game_details" for bad in [tuple(bad)])
    path = os.path.join(scratch, "vertices")
    wrong = [("1", "arena", "{}"), ("2", "arena", "{}"), ("2", "arena", "{}"), (None, "arena", "{}")]
    storage.write_table(spark.createDataFrame(wrong, graph.VERTICES_TABLE), path, ["type"])
    assert report() == before | {"vertices": (before["vertices"][0] + 4, 2, 4)}
    # A second version of one interval, as a season's load stores it.
    dim = os.path.join(scratch, "players_scd")
    interval = spark.read.schema(players.PLAYERS_SCD_TABLE).parquet(dim).limit(1).withColumn("current_season", F.lit(2050))
    storage.write_table(interval, dim, ["current_season"])
    assert report()["players_scd"] == (before["players_scd"][0] + 1, 1, 0)
    one = warehouse.warehouse_audit(spark, "none", scratch, scd_season=2021).where("table_name = 'players_scd'").first()
    assert tuple(one)[1:] == before["players_scd"]


def _stored_plan(monkeypatch, load) -> str:
    """The plan of the partition that ``load`` stores."""
    kept = []
    monkeypatch.setattr(storage, "replace_partition", lambda df, *_: kept.append(df))
    load()
    return kept[0]._jdf.queryExecution().executedPlan().toString()


def test_daily_user_load_deals_the_snapshot_once(spark, scratch, monkeypatch):
    before, day = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    stored = spark.createDataFrame([("1", [before], before)], weblog.USERS_CUMULATED)
    storage.replace_partition(stored, scratch, "date_current", before)
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    text = _stored_plan(monkeypatch, lambda: weblog.load_users_day(spark, users, scratch, day, before))
    assert "Exchange" not in text.split("Join")[0]


def test_season_load_deals_the_snapshot_once(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([], tables.PLAYER_SEASONS)
    text = _stored_plan(monkeypatch, lambda: players.load_season(spark, rows, scratch, 1996))
    assert "Exchange" not in text.split("Join")[0]
