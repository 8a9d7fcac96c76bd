"""Jobs that read several of the stored tables together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.tiers import DEFAULT_LABEL, DEFAULT_TIERS
from dimstack.operators import graph as gr
from dimstack.plans import boxscores, graph, players, weblog
from dimstack.sources import storage

# Key hashes counted in one partition.
HASHES = 3_000_000

TIERS = [label for _, label in DEFAULT_TIERS] + [DEFAULT_LABEL]

# Per stored table: its schema, its primary key and the label sets of its columns.
DECLARED = {
    "players": (players.PLAYERS_TABLE, ["player_name", "current_season"], {"scoring_class": TIERS}),
    "players_scd": (players.PLAYERS_SCD_TABLE, ["player_name", "start_season"], {"scoring_class": TIERS}),
    "fact_game_details": (boxscores.FACT_TABLE, boxscores.FACT_KEY, {}),
    "vertices": (graph.VERTICES_TABLE, ["identifier", "type"], {"type": graph.VERTEX_TYPES}),
    "edges": (
        graph.EDGES_TABLE,
        gr.EDGE_KEYS,
        {
            "subject_type": graph.VERTEX_TYPES,
            "object_type": graph.VERTEX_TYPES,
            "edge_type": graph.EDGE_TYPES,
        },
    ),
    "users_cumulated": (weblog.USERS_CUMULATED, ["user_id", "date_current"], {}),
    "array_metrics": (weblog.ARRAY_METRICS, ["user_id", "month_start", "metric_name"], {}),
}


def build_warehouse(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Fill every table of a new warehouse from the raw data, each in one pass."""
    players.players_backfill(spark, data_dir, warehouse=folder)
    players.players_scd_backfill(spark, data_dir, warehouse=folder)
    boxscores.fact_game_details_load(spark, data_dir, folder)
    graph.graph_vertices_build(spark, data_dir, folder)
    graph.graph_edges_build(spark, data_dir, folder)
    users = weblog.users_snapshots(spark, data_dir)
    storage.replace_table(users, storage.join(folder, "users_cumulated"), ["date_current"])
    metrics = weblog.metric_table(spark, data_dir, weblog.LOG_END)
    storage.replace_table(metrics, storage.join(folder, "array_metrics"), ["month_start", "metric_name"])


def audit_table(df: DataFrame, name: str, keys: list[str], labels: dict[str, list[str]]) -> DataFrame:
    """One row: the table's rows, its repeated or partly null keys, and its
    rows with a label outside the declared set.

    Only a short hash of each key is shuffled.  Keys whose hash occurs once are
    good; the few others are then compared in full.
    """
    wrong = reduce(lambda a, c: a | (F.col(c).isNotNull() & ~F.col(c).isin(labels[c])), labels, F.lit(False))
    no_key = reduce(lambda a, c: a | F.col(c).isNull(), keys, F.lit(False))
    hashed = df.select(*keys, F.xxhash64(*keys).alias("_hash"))
    dealt = hashed.select("_hash").repartition(df.count() // HASHES + 1, "_hash")
    repeated = storage.staged(dealt.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated_hashes")
    bad = hashed.join(repeated, "_hash", "left_semi").unionByName(hashed.join(repeated, "_hash", "left_anti").where(no_key))
    bad = bad.groupBy(*keys).count().where((F.col("count") > 1) | no_key).agg(F.count(F.lit(1)).alias("bad_keys"))
    rows = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(wrong).alias("bad_labels"))
    return rows.crossJoin(bad).select(F.lit(name).alias("table_name"), "row_count", "bad_keys", "bad_labels")


def warehouse_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, scd_season: int | None = None
) -> DataFrame:
    """One row per stored table: rows, bad keys and bad labels.  Faults are
    reported and never fail the job.  Without a warehouse one is built first.

    A warehouse whose ``players_scd`` was advanced season by season holds one
    version of it per season; ``scd_season`` names the one to audit.  Otherwise
    all of its rows are taken as one version.
    """
    folder = warehouse or storage.run_folder(spark, "warehouse_audit")
    if warehouse is None:
        build_warehouse(spark, data_dir, folder)
    stored = {name: storage.read_table(spark, storage.join(folder, name), schema) for name, (schema, _, _) in DECLARED.items()}
    if scd_season is not None:
        stored["players_scd"] = stored["players_scd"].where(F.col("current_season") == scd_season)
    reports = [audit_table(stored[name], name, keys, labels) for name, (_, keys, labels) in DECLARED.items()]
    return reduce(DataFrame.unionByName, reports)


def fact_points_by_tier(
    spark: SparkSession, data_dir: str, as_of: int = players.LAST_SEASON, warehouse: str | None = None
) -> DataFrame:
    """Games, players and points per season and scoring tier, each player's
    tier taken as it stood in the season of the game (null if unknown)."""
    lines = boxscores.fact_rows(spark, data_dir, warehouse).groupBy("dim_season", "dim_player_name", "dim_player_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("m_pts").alias("points")
    )
    tiers = players.scd_rows(spark, data_dir, as_of, warehouse).select(
        F.col("player_name").alias("dim_player_name"), "scoring_class", "start_season", "end_season"
    )
    held = (lines["dim_player_name"] == tiers["dim_player_name"]) & lines["dim_season"].between(
        tiers["start_season"], tiers["end_season"]
    )
    return lines.join(tiers, held, "left").groupBy("dim_season", "scoring_class").agg(
        F.sum("games").alias("num_games"),
        F.count_distinct("dim_player_id").alias("players"),
        F.sum("points").alias("total_points"),
    )
