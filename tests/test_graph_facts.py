"""Graph, fact-column and text-function operators on small hand-worked rows."""

import json

from pyspark.sql import functions as F

from dimstack.functions import clock_minutes, contains_token
from dimstack.operators import graph as gr
from dimstack.operators import tables as tb

DETAIL = "game_id int, player_id int, team string, pts int"
LINES = [(1, 1, "A", 9), (1, 1, "A", 9), (1, 2, "A", 10), (1, 3, "B", None), (2, 1, "A", 30), (2, 2, "B", 4)]


def _props(rows):
    return {tuple(r[:5]): json.loads(r[5]) for r in rows}


def test_cooccurrence_edges(spark):
    detail = tb.dedupe(spark.createDataFrame(LINES, DETAIL), ["game_id", "player_id"])
    edges = gr.cooccurrence_edges(detail, "game_id", "player_id", "team", "pts", "player").collect()
    got = {(r.subject_identifier, r.object_identifier, r.edge_type): json.loads(r.properties) for r in edges}
    assert got == {
        ("2", "1", "shares_team"): {"num_games": 1, "subject_points": 10, "object_points": 9},
        ("2", "1", "play_against"): {"num_games": 1, "subject_points": 4, "object_points": 30},
        ("3", "1", "play_against"): {"num_games": 1, "subject_points": None, "object_points": 9},
        ("3", "2", "play_against"): {"num_games": 1, "subject_points": None, "object_points": 10},
    }


def _player_vertices(df):
    return gr.aggregate_vertices(
        df, "player_id", "player",
        {"player_name": F.max(F.concat(F.lit("p"), F.col("player_id").cast("string"))),
         "number_of_games": F.count(F.lit(1)), "total_points": F.sum("pts")},
    )


def test_player_vertices_raw_and_deduplicated(spark):
    raw = spark.createDataFrame(LINES, DETAIL)
    props = {r.identifier: json.loads(r.properties) for r in _player_vertices(raw).collect()}
    assert (props["1"]["number_of_games"], props["1"]["total_points"]) == (3, 48)
    dedup = tb.dedupe(raw, ["game_id", "player_id"])
    props = {r.identifier: json.loads(r.properties) for r in _player_vertices(dedup).collect()}
    assert (props["1"]["number_of_games"], props["1"]["total_points"]) == (2, 39)
    assert props["3"]["total_points"] is None


def test_max_edge_property_text_and_number(spark):
    detail = tb.dedupe(spark.createDataFrame(LINES, DETAIL), ["game_id", "player_id"])
    vertices = _player_vertices(detail)
    edges = gr.row_edges(detail, "player_id", "player", "game_id", "game", "plays_in", {"pts": F.col("pts")})
    text = gr.max_edge_property(vertices, edges, "player", "player_name", "pts", None, "name", "m").collect()
    num = gr.max_edge_property(vertices, edges, "player", "player_name", "pts", "int", "name", "m").collect()
    assert text[0].name == "p3" and text[0].m is None
    assert num[0].name == "p3" and num[0].m is None
    assert {r.name: r.m for r in text}["p1"] == "9"
    assert {r.name: r.m for r in num}["p1"] == 30


def test_endpoint_violations(spark):
    vertices = spark.createDataFrame([("1", "player"), ("7", "game")], "identifier string, type string").withColumn(
        "properties", F.lit("{}"))
    edges = spark.createDataFrame(
        [("1", "player", "7", "game", "plays_in", "{}"), ("1", "player", "8", "game", "plays_in", "{}"),
         ("2", "player", "9", "game", "plays_in", "{}")],
        ", ".join(f"{c} string" for c in gr.EDGE_COLUMNS),
    )
    got = sorted((r.subject_identifier, r.object_identifier, r.missing_end) for r in gr.endpoint_violations(vertices, edges).collect())
    assert got == [("1", "8", "object"), ("2", "9", "object"), ("2", "9", "subject")]


def test_clock_minutes_and_flags(spark):
    # Box-score minutes and comments as they appear in the feed, made up for the test.
    rows = [("34:30", None), (None, "DNP - rest"), ("12", "dnp"), ("n/a", "NWT, DND"), ("34.000000:12", None),
            ("", None), ("34:", None)]
    df = spark.createDataFrame(rows, "min string, comment string").select(
        clock_minutes("min").alias("m"),
        contains_token("comment", "DNP").alias("dnp"),
        contains_token("comment", "DND").alias("dnd"),
        contains_token("comment", "NWT").alias("nwt"),
    )
    got = [(None if r.m is None else round(r.m, 4), r.dnp, r.dnd, r.nwt) for r in df.collect()]
    assert got == [
        (34.5, False, False, False), (None, True, False, False), (12.0, False, False, False),
        (None, False, True, True), (34.2, False, False, False), (None, False, False, False), (None, False, False, False),
    ]


def test_dedupe_keeps_first_by_other_columns_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "z"), (1, "b", "y"), (1, "b", "x"), (2, None, None)], "k int, a string, b string")
    got = sorted(tb.dedupe(df, ["k"]).collect())
    assert [tuple(r) for r in got] == [(1, "b", "x"), (2, None, None)]


def test_number_duplicates_and_find_duplicates(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "c")], "k int, v string")
    numbered = sorted((r.k, r.v, r.row_num) for r in tb.number_duplicates(df, ["k"]).collect())
    assert numbered == [(1, "a", 1), (1, "a", 2), (1, "b", 3), (2, "c", 1)]
    assert [tuple(r) for r in tb.find_duplicates(df, ["k"], "lines").collect()] == [(1, 3)]


def test_primary_key_and_enum_violations(spark):
    df = spark.createDataFrame([("a", 1, "F"), ("a", 1, "g"), (None, 2, None), ("b", 3, "")], "n string, s int, pos string")
    keys = sorted((r.n or "", r.s, r.rows) for r in tb.primary_key_violations(df, ["n", "s"]).collect())
    assert keys == [("", 2, 1), ("a", 1, 2)]
    bad = sorted((r.pos, r.rows) for r in tb.enum_violations(df, "pos", ["F", "C", "G"]).collect())
    assert bad == [("", 1), ("g", 1)]


def test_numbering_split_across_tasks_equals_the_window(spark, scratch):
    rows = [(1, "a")] * 7 + [(1, "b"), (1, None), (2, "c"), (None, "d"), (None, "d")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(3)
    by_window = sorted((tuple(r) for r in tb.number_duplicates(df, ["k"]).collect()), key=repr)
    split = tb.number_duplicates(df, ["k"], folder=scratch, chunk=3).collect()
    assert sorted((tuple(r) for r in split), key=repr) == by_window
    ones = sorted((r for r in by_window if r[0] == 1), key=lambda r: r[2])
    assert ones == [(1, "a", i) for i in range(1, 8)] + [(1, "b", 8), (1, None, 9)]
