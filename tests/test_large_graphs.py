"""The graph jobs move little data and keep their results when groups are large."""

from dimstack.operators import graph as gr
from dimstack.plans import warehouse
from dimstack.sources import storage


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines(spark, games: int, members: int):
    rows = [(g, p, "AB"[p % 2], p) for g in range(games) for p in range(members)]
    return spark.createDataFrame(rows, "game bigint, player bigint, team string, pts int")


def test_cooccurring_members_are_sent_as_lists(spark):
    text = plan(gr.cooccurrence_edges(lines(spark, 2, 5), "game", "player", "team", "pts", "player"))
    assert "Generate" in text.split("Exchange")[0]  # pairs arise after the last shuffle


def test_group_longer_than_one_list(spark, monkeypatch):
    monkeypatch.setattr(gr, "ROSTER", 3)
    found = gr.cooccurrence_edges(lines(spark, 2, 20), "game", "player", "team", "pts", "player")
    assert found.count() == found.select("subject_identifier", "object_identifier").distinct().count() == 190
    assert {r.properties for r in found.where("subject_identifier = '7' and object_identifier = '3'").collect()} == {
        '{"num_games":2,"subject_points":14,"object_points":6}'
    }


def test_large_table_is_written_where_its_rows_are(spark, scratch):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "'a' as kind")
    storage.replace_table(rows, scratch + "/t", ["kind"], rebalance=False)
    assert len(spark.read.parquet(scratch + "/t").inputFiles()) == 4


def test_edges_of_known_ends_are_not_shuffled(spark):
    vertices = spark.createDataFrame([("1", "p", None), ("2", "p", None)], "identifier string, type string, properties string")
    edges = spark.createDataFrame([("1", "p", "2", "p", "x"), ("1", "p", "9", "p", "x")], gr.EDGE_KEYS)
    found = gr.endpoint_violations(vertices, edges)
    assert [tuple(r) for r in found.collect()] == [("1", "p", "9", "p", "x", "object")]
    assert "Exchange hashpartitioning" not in plan(found)


def test_subject_lookup_does_not_sort_edges(spark, monkeypatch):
    vertices = spark.createDataFrame([("1", "p", '{"n":1,"d":2,"l":"a"}')], "identifier string, type string, properties string")
    edges = spark.createDataFrame([("1", "p", "2", "p", "x", '{"m":3}')], gr.EDGE_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(gr.neighbour_report(vertices, edges, "p", "n", "d", "l", {"m": "m"}))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in text and "Sort " not in text


def test_audit_compares_only_keys_whose_hash_repeats(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, 2), (None, 2), (None, 3), ("c", None)], "k string, n int")
    found = warehouse.audit_table(rows, "t", ["k", "n"], {"k": ["a", "b"]})
    assert [tuple(r) for r in found.collect()] == [("t", 7, 4, 1)]
    assert "xxhash64" in plan(found)
    none = warehouse.audit_table(rows.limit(0), "t", ["k", "n"], {})
    assert [tuple(r) for r in none.collect()] == [("t", 0, 0, 0)]
