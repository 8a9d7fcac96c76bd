"""The player, team and game property graph.

Vertices: one per game (scores and winner), per player (name, lines,
points, teams) and per team (labels and founding year).  Edges: ``plays_in``
from a player to each game they have a line in, and ``shares_team`` /
``play_against`` between two players who appeared in the same game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.operators import graph as gr
from dimstack.operators import tables as tb
from dimstack.sources import storage, tables

# Closed label sets of the graph's enum columns.
VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["play_against", "shares_team", "plays_in", "plays_on"]

VERTICES_TABLE = tables.columns("identifier string, type string, properties string")
EDGES_TABLE = tables.columns(
    "subject_identifier string, subject_type string, object_identifier string, object_type string,"
    " edge_type string, properties string"
)


DETAIL_COLUMNS = ["game_id", "player_id", "player_name", "team_id", "team_abbreviation", "start_position", "pts"]


def graph_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score lines reduced to one per (game, player)."""
    return tb.dedupe(tables.game_details(spark, data_dir), ["game_id", "player_id"])


def shared_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph detail, projected to the columns the graph uses and written
    once as Parquet into a folder of this run, then read back.

    Vertices, participation edges and both sides of the co-occurrence join
    all read it, so the reduction of the raw lines (a scan and a shuffle)
    runs once per job instead of once per use, and later stages recover from
    the written table rather than the raw lines after an executor loss.
    """
    path = storage.join(storage.run_folder(spark, "graph_detail"), "graph_detail")
    storage.write_table(graph_detail(spark, data_dir).select(*DETAIL_COLUMNS), path)
    return spark.read.parquet(path)


def _game_vertices(games: DataFrame) -> DataFrame:
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return gr.row_vertices(
        games, "game_id", "game", {"pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"), "winning_team": winner}
    )


def _player_vertices(lines: DataFrame) -> DataFrame:
    return gr.aggregate_vertices(
        lines,
        "player_id",
        "player",
        {
            "player_name": F.max("player_name"),
            "number_of_games": F.count(F.lit(1)),
            "total_points": F.sum("pts"),
            "teams": F.array_sort(F.collect_set("team_id")),
        },
    )


def _team_vertices(teams: DataFrame) -> DataFrame:
    props = {c: F.col(c) for c in ("abbreviation", "nickname", "city", "arena")}
    props["year_found"] = F.col("yearfounded")
    return gr.deduped_vertices(teams, "team_id", "team", props)


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One game vertex per games row, repeats kept."""
    return _game_vertices(tables.games(spark, data_dir))


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One player vertex per player id over raw lines, repeats counted."""
    return _player_vertices(tables.game_details(spark, data_dir))


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One team vertex per team id from the repeating team feed."""
    return _team_vertices(tables.teams(spark, data_dir))


def vertices(spark: SparkSession, data_dir: str, detail: DataFrame | None = None) -> DataFrame:
    """All vertices from deduplicated sources, not yet stored."""
    detail = detail if detail is not None else graph_detail(spark, data_dir)
    games = tb.dedupe(tables.games(spark, data_dir), ["game_id"])
    return (
        _game_vertices(games)
        .unionByName(_player_vertices(detail))
        .unionByName(_team_vertices(tables.teams(spark, data_dir)))
    )


def _participation(detail: DataFrame) -> DataFrame:
    props = {c: F.col(c) for c in ("start_position", "pts", "team_id", "team_abbreviation")}
    return gr.participation_edges(detail, "player_id", "player", "game_id", "game", "plays_in", props)


def _cooccurrence(detail: DataFrame) -> DataFrame:
    return gr.cooccurrence_edges(detail, "game_id", "player_id", "team_abbreviation", "pts", "player")


def participation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``plays_in`` edge per player and game."""
    return _participation(graph_detail(spark, data_dir))


def cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-pair edges of players who appeared in one game."""
    return _cooccurrence(shared_detail(spark, data_dir))


def edges(spark: SparkSession, data_dir: str, detail: DataFrame | None = None) -> DataFrame:
    """All edges, not yet stored, from one shared graph detail."""
    detail = detail if detail is not None else shared_detail(spark, data_dir)
    return _participation(detail).unionByName(_cooccurrence(detail))


def stored(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    schema = {"vertices": VERTICES_TABLE, "edges": EDGES_TABLE}[table]
    return storage.read_table(spark, storage.join(warehouse, table), schema)


def _graph(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges: those stored in ``warehouse``, or built now."""
    if warehouse:
        return stored(spark, warehouse, "vertices"), stored(spark, warehouse, "edges")
    detail = shared_detail(spark, data_dir)
    return vertices(spark, data_dir, detail), edges(spark, data_dir, detail)


def graph_vertices_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check and store ``vertices`` partitioned by type, replacing it."""
    path = storage.join(warehouse or storage.run_folder(spark, "graph_vertices_build"), "vertices")
    v = tb.require_unique_keys(vertices(spark, data_dir), ["identifier", "type"], "vertices")
    v = tb.require_labels(v, "type", VERTEX_TYPES, "vertices")
    storage.replace_table(v, path, ["type"])
    return storage.read_table(spark, path, VERTICES_TABLE)


def graph_edges_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check and store ``edges`` partitioned by edge type, replacing it.

    Pairs of players are grouped by their key, so only a repeated or null
    (game, player) could break the table's key; checking those two columns
    first spares sorting all edges.
    """
    path = storage.join(warehouse or storage.run_folder(spark, "graph_edges_build"), "edges")
    detail = shared_detail(spark, data_dir)
    if not tb.primary_key_violations(detail, ["game_id", "player_id"]).isEmpty():
        raise ValueError(f"edges: key ({', '.join(gr.EDGE_KEYS)}) would be repeated or null")
    e = tb.require_labels(edges(spark, data_dir, detail), "edge_type", EDGE_TYPES, "edges")
    storage.replace_table(e, path, ["edge_type"], rebalance=False)
    return storage.read_table(spark, path, EDGES_TABLE)


def plays_on_edges(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One ``plays_on`` edge from each player to each team they had a line
    for, with the seasons; stored beside the other edge types, which stay."""
    path = storage.join(warehouse or storage.run_folder(spark, "plays_on_edges"), "edges")
    games = tables.games(spark, data_dir).groupBy("game_id").agg(F.min(F.struct("game_date_est", "season")).alias("first"))
    lines = tables.game_details(spark, data_dir).select("game_id", "player_id", "team_id").distinct()
    seasons = lines.join(games, "game_id").groupBy("player_id", "team_id").agg(
        F.array_sort(F.collect_set("first.season")).alias("seasons")
    )
    found = seasons.select(
        F.col("player_id").cast("string").alias("subject_identifier"),
        F.lit("player").alias("subject_type"),
        F.col("team_id").cast("string").alias("object_identifier"),
        F.lit("team").alias("object_type"),
        F.lit("plays_on").alias("edge_type"),
        F.to_json(F.struct("seasons")).alias("properties"),
    )
    storage.replace_partition(tb.require_unique_keys(found, gr.EDGE_KEYS, "edges"), path, "edge_type", "plays_on")
    return storage.read_partition(spark, path, EDGES_TABLE, "edge_type", "plays_on")


def vertex_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Vertices per type."""
    return gr.vertex_counts(stored(spark, warehouse, "vertices") if warehouse else vertices(spark, data_dir))


def edge_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Edges per edge type."""
    return gr.edge_counts(stored(spark, warehouse, "edges") if warehouse else edges(spark, data_dir))


def max_edge_property_text(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per player name, the largest ``pts`` of an outgoing edge, as text."""
    return gr.max_edge_property_text(
        *_graph(spark, data_dir, warehouse), "player", "player_name", "pts", "player_name", "max_pts"
    )


def max_edge_property(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per player name, the largest ``pts`` of an outgoing edge, as a number."""
    return gr.max_edge_property(
        *_graph(spark, data_dir, warehouse), "player", "player_name", "pts", "int", "player_name", "max_pts"
    )


def neighbour_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per player-pair edge: subject name, career games per point, and the
    pair's points and games as text."""
    return gr.neighbour_report(
        *_graph(spark, data_dir, warehouse),
        "player",
        "number_of_games",
        "total_points",
        "player_name",
        {"subject_points": "subject_points", "num_games": "num_games"},
        ratio="games_per_point",
        label="player_name",
    ).select("subject_identifier", "object_identifier", "edge_type", "player_name", "games_per_point", "subject_points", "num_games")


def closest_teammates(spark: SparkSession, data_dir: str, warehouse: str | None = None, most: int = 5) -> DataFrame:
    """Per player, the ``most`` teammates they shared the most games with.

    Reads the stored graph; without a warehouse it is first built and stored.
    An edge counts for both of its players.  Players of one name are not
    paired, since they may be one person under two ids.  Ties go to the
    smaller id.
    """
    if warehouse is None:
        warehouse = storage.run_folder(spark, "closest_teammates")
        graph_vertices_build(spark, data_dir, warehouse)
        graph_edges_build(spark, data_dir, warehouse)
    players = stored(spark, warehouse, "vertices").where("type = 'player'").select(
        F.col("identifier").cast("bigint").alias("id"), F.get_json_object("properties", "$.player_name").alias("name")
    )
    # Edges carry the smallest id of each name in place of the name.
    namesake = F.min("id").over(Window.partitionBy("name"))
    players = storage.staged(players.withColumn("namesake", namesake), "player_names")
    ends = [
        players.select(F.col("id").alias(end), F.col("namesake").alias(f"_{end}")).hint("shuffle_hash")
        for end in ("player", "mate")
    ]
    pairs = (
        stored(spark, warehouse, "edges")
        .where("edge_type = 'shares_team'")
        .select(
            F.col("subject_identifier").cast("bigint").alias("player"),
            F.col("object_identifier").cast("bigint").alias("mate"),
            F.get_json_object("properties", "$.num_games").cast("long").alias("num_games"),
        )
        .join(ends[0], "player")
        .join(ends[1], "mate")
        .where("_player <> _mate")
    )
    both = F.array(F.struct("player", "mate"), F.struct(F.col("mate").alias("player"), F.col("player").alias("mate")))
    order = Window.partitionBy("player").orderBy(F.desc("num_games"), "mate")
    first = pairs.select("num_games", F.inline(both)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = lambda end: players.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name"))
    return first.join(names("player"), "player").join(names("mate"), "mate").select(
        F.col("player").cast("string").alias("player_identifier"),
        "player_name",
        "rank",
        F.col("mate").cast("string").alias("teammate_identifier"),
        F.col("mate_name").alias("teammate_name"),
        "num_games",
    )


def edge_endpoint_violations(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Edge ends whose vertex does not exist.  Reads the stored graph; without a
    warehouse it is first built and stored."""
    if warehouse is None:
        warehouse = storage.run_folder(spark, "edge_endpoint_violations")
        graph_vertices_build(spark, data_dir, warehouse)
        graph_edges_build(spark, data_dir, warehouse)
    return gr.endpoint_violations(*_graph(spark, data_dir, warehouse))


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB statements over the raw tables that state what the jobs return.

_LINE_ORDER = ", ".join(
    f'"{c}" ASC NULLS LAST' for c in tables.GAME_DETAILS.fieldNames() if c not in ("game_id", "player_id")
)
TEAM_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in tables.TEAMS.fieldNames() if c != "team_id")
_GAME_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in tables.GAMES.fieldNames() if c != "game_id")


def dedupe_sql(name: str, table: str, keys: str, order: str) -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1)"""


_GAME_VERTEX = """SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       json_object('pts_home', pts_home, 'pts_away', pts_away,
                   'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS properties
FROM {src}"""

_PLAYER_VERTEX = """SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       json_object('player_name', max(player_name), 'number_of_games', count(*), 'total_points', sum(pts),
                   'teams', list_sort(list(DISTINCT team_id))) AS properties
FROM {src} GROUP BY player_id"""

_TEAM_VERTEX = """SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
                   'year_found', yearfounded) AS properties
FROM teams_deduped"""

_PLAYS_IN = """SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                   'team_abbreviation', team_abbreviation) AS properties
FROM graph_detail"""

_PAIRS = """SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(b.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
       CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'play_against' END AS edge_type,
       json_object('num_games', count(*), 'subject_points', sum(a.pts), 'object_points', sum(b.pts)) AS properties
FROM graph_detail a JOIN graph_detail b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY a.player_id, b.player_id, edge_type"""

GRAPH_CTE = f"""{dedupe_sql("graph_detail", "game_details", "game_id, player_id", _LINE_ORDER)},
{dedupe_sql("teams_deduped", "teams", "team_id", TEAM_ORDER)},
{dedupe_sql("games_deduped", "games", "game_id", _GAME_ORDER)},
vertices AS (
  {_GAME_VERTEX.format(src="games_deduped")}
  UNION ALL {_PLAYER_VERTEX.format(src="graph_detail")}
  UNION ALL {_TEAM_VERTEX}),
pair_edges AS ({_PAIRS}),
edges AS ({_PLAYS_IN} UNION ALL SELECT * FROM pair_edges)"""

GAME_VERTICES_SQL = _GAME_VERTEX.format(src="games")
PLAYER_VERTICES_SQL = _PLAYER_VERTEX.format(src="game_details")
TEAM_VERTICES_SQL = f"WITH {dedupe_sql('teams_deduped', 'teams', 'team_id', TEAM_ORDER)} {_TEAM_VERTEX}"
GRAPH_VERTICES_BUILD_SQL = f"WITH {GRAPH_CTE} SELECT * FROM vertices"
PARTICIPATION_EDGES_SQL = f"WITH {GRAPH_CTE} {_PLAYS_IN}"
COOCCURRENCE_EDGES_SQL = f"WITH {GRAPH_CTE} SELECT * FROM pair_edges"
GRAPH_EDGES_BUILD_SQL = f"WITH {GRAPH_CTE} SELECT * FROM edges"
VERTEX_COUNTS_SQL = f"WITH {GRAPH_CTE} SELECT type, count(*) AS vertices FROM vertices GROUP BY type"
EDGE_COUNTS_SQL = f"WITH {GRAPH_CTE} SELECT edge_type, count(*) AS edges FROM edges GROUP BY edge_type"

MAX_EDGE_PROPERTY_TEXT_SQL = f"""WITH {GRAPH_CTE}
SELECT json_extract_string(v.properties, '$.player_name') AS player_name,
       max(json_extract_string(e.properties, '$.pts')) AS max_pts
FROM vertices v JOIN edges e ON e.subject_identifier = v.identifier AND e.subject_type = v.type
WHERE v.type = 'player' GROUP BY 1"""

MAX_EDGE_PROPERTY_SQL = f"""WITH {GRAPH_CTE}
SELECT json_extract_string(v.properties, '$.player_name') AS player_name,
       max(TRY_CAST(json_extract_string(e.properties, '$.pts') AS INTEGER)) AS max_pts
FROM vertices v JOIN edges e ON e.subject_identifier = v.identifier AND e.subject_type = v.type
WHERE v.type = 'player' GROUP BY 1"""

NEIGHBOUR_REPORT_SQL = f"""WITH {GRAPH_CTE}
SELECT e.subject_identifier, e.object_identifier, e.edge_type,
       json_extract_string(v.properties, '$.player_name') AS player_name,
       CAST(json_extract_string(v.properties, '$.number_of_games') AS DOUBLE)
         / CASE WHEN CAST(json_extract_string(v.properties, '$.total_points') AS DOUBLE) = 0 THEN 1
                ELSE CAST(json_extract_string(v.properties, '$.total_points') AS DOUBLE) END AS games_per_point,
       json_extract_string(e.properties, '$.subject_points') AS subject_points,
       json_extract_string(e.properties, '$.num_games') AS num_games
FROM edges e JOIN vertices v ON v.identifier = e.subject_identifier AND v.type = e.subject_type
WHERE e.object_type = 'player'"""

EDGE_ENDPOINT_VIOLATIONS_SQL = f"""WITH {GRAPH_CTE}
SELECT subject_identifier, subject_type, object_identifier, object_type, edge_type, 'subject' AS missing_end
FROM edges e WHERE NOT EXISTS (SELECT 1 FROM vertices v WHERE v.identifier = e.subject_identifier AND v.type = e.subject_type)
UNION ALL
SELECT subject_identifier, subject_type, object_identifier, object_type, edge_type, 'object' AS missing_end
FROM edges e WHERE NOT EXISTS (SELECT 1 FROM vertices v WHERE v.identifier = e.object_identifier AND v.type = e.object_type)"""

CLOSEST_TEAMMATES_SQL = f"""WITH {GRAPH_CTE},
names AS (SELECT identifier, json_extract_string(properties, '$.player_name') AS name FROM vertices WHERE type = 'player'),
mates AS (SELECT subject_identifier AS p, object_identifier AS m, properties FROM pair_edges WHERE edge_type = 'shares_team'
          UNION ALL
          SELECT object_identifier, subject_identifier, properties FROM pair_edges WHERE edge_type = 'shares_team')
SELECT p AS player_identifier, a.name AS player_name,
       row_number() OVER (PARTITION BY p ORDER BY CAST(json_extract_string(properties, '$.num_games') AS BIGINT) DESC,
                                                  CAST(m AS BIGINT)) AS rank,
       m AS teammate_identifier, b.name AS teammate_name,
       CAST(json_extract_string(properties, '$.num_games') AS BIGINT) AS num_games
FROM mates JOIN names a ON a.identifier = p JOIN names b ON b.identifier = m
WHERE a.name <> b.name QUALIFY rank <= 5"""
