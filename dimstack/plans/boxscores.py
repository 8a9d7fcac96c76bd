"""Box-score fact jobs over ``game_details`` (one line per game, team and
player, sent with repeats) and ``games`` (one row per game, some repeated).

The fact ``fact_game_details`` keeps one line per (game, team, player) with
the game's date, season and home flag attached, absence flags from the
comment, minutes as a number and every measure renamed ``m_*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions import clock as clk
from dimstack.functions.text import contains_token
from dimstack.operators import facts as fx
from dimstack.operators import tables as tb
from dimstack.sources import storage, tables

GRAIN = ["game_id", "team_id", "player_id"]

# Absence codes in box-score comments: did not play, did not dress, not with team.
ABSENCE_TOKENS = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

# Allowed starting positions: forward, center, guard.
POSITIONS = ["F", "C", "G"]

MEASURES = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "blk", "to", "pf", "pts", "plus_minus",
]

FACT_TABLE = tables.columns(
    "dim_game_date date, dim_season int, dim_team_id bigint, dim_player_id bigint, dim_player_name string,"
    " dim_start_position string, dim_is_playing_at_home boolean, dim_did_not_play boolean,"
    " dim_did_not_dress boolean, dim_not_with_team boolean, m_minutes float, m_fgm int, m_fga int,"
    " m_fg3m int, m_fg3a int, m_ftm int, m_fta int, m_oreb int, m_dreb int, m_reb int, m_ast int,"
    " m_stl int, m_blk int, m_turnovers int, m_pf int, m_pts int, m_plus_minus int"
)

FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(game, team, player) keys on more than one line, with line counts."""
    return tb.find_duplicates(tables.game_details(spark, data_dir), GRAIN, "lines")


def number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered within its key by the other columns; highest first."""
    numbered = tb.number_duplicates(tables.game_details(spark, data_dir), GRAIN)
    return numbered.orderBy(F.col("row_num").desc(), *GRAIN)  # the grain lets equal numbers spread over tasks


def dedupe_game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one line per (game, team, player)."""
    return tb.dedupe(tables.game_details(spark, data_dir), GRAIN)


def enriched_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated lines of known games with date, season and home team."""
    return fx.enrich_dedupe(
        tables.game_details(spark, data_dir),
        tables.games(spark, data_dir),
        on="game_id",
        carry=["game_date_est", "season", "home_team_id"],
        keys=GRAIN,
        earliest="game_date_est",
    )


def enrich_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score lines with their game's date, season and home team, one per key."""
    return enriched_detail(spark, data_dir)


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three absence flags of every line's comment."""
    rows = tables.game_details(spark, data_dir).select(*GRAIN, "comment")
    return fx.keyword_flags(rows, "comment", ABSENCE_TOKENS)


def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's minutes text as fractional minutes."""
    rows = tables.game_details(spark, data_dir).select(*GRAIN, "min")
    return rows.withColumn("minutes", clk.clock_minutes("min"))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box-score fact, not yet stored."""
    d = enriched_detail(spark, data_dir)
    flags = {f"dim_{name}": contains_token("comment", tok) for name, tok in ABSENCE_TOKENS.items()}
    fact = d.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *[c.alias(n) for n, c in flags.items()],
        clk.clock_minutes("min").alias("m_minutes"),
        *[F.col(f"`{m}`").alias("m_turnovers" if m == "to" else f"m_{m}") for m in MEASURES],
    )
    return tb.conform_schema(fact, FACT_TABLE)


def fact_key_collisions_of(fact: DataFrame) -> DataFrame:
    """Fact keys (date, team, player) held by more than one row, or with a null part."""
    return tb.primary_key_violations(fact, FACT_KEY, "rows")


def fact_game_details_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store ``fact_game_details`` partitioned by season (replacing
    the seasons loaded), store the report of colliding keys next to it
    without failing, and return the stored fact."""
    folder = warehouse or storage.run_folder(spark, "fact_game_details_load")
    path = storage.join(folder, "fact_game_details")
    storage.write_table(build_fact(spark, data_dir), path, ["dim_season"])
    stored = storage.read_table(spark, path, FACT_TABLE)
    storage.replace_table(fact_key_collisions_of(stored), storage.join(folder, "fact_game_details_key_collisions"))
    return stored


def fact_rows(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The fact stored in ``warehouse``, or one built now from the raw tables."""
    if warehouse is None:
        return build_fact(spark, data_dir)
    return storage.read_table(spark, storage.join(warehouse, "fact_game_details"), FACT_TABLE)


def fact_season_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Games, points and minutes of each player and season, from the stored
    fact; without a warehouse it is first built and stored."""
    fact = fact_rows(spark, data_dir, warehouse) if warehouse else fact_game_details_load(spark, data_dir)
    return fact.groupBy("dim_player_id", "dim_season").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("m_pts").alias("total_points"),
        F.sum(F.col("m_minutes").cast("double")).alias("total_minutes"),
    )


def fact_key_collisions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows of the fact whose declared primary key repeats."""
    return fact_key_collisions_of(fact_rows(spark, data_dir, warehouse))


def join_team_dimension(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The fact widened with every column of the team table as given."""
    fact = fact_rows(spark, data_dir, warehouse)
    teams = tables.teams(spark, data_dir)
    return fx.join_dimension(fact, teams, teams["team_id"] == fact["dim_team_id"])


def not_with_team_rate(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per player name: games, games away from the team and their share."""
    names = dict(rows="num_games", flagged="bailed_num", ratio="bailed_pct")
    return fx.flag_rate(fact_rows(spark, data_dir, warehouse), ["dim_player_name"], "dim_not_with_team", names=names)


def not_with_team_rate_by_home(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """As :func:`not_with_team_rate`, split by home or away, with total points."""
    names = dict(rows="num_games", flagged="bailed_num", ratio="bailed_pct", total="total_points")
    out = fx.flag_rate_by_segment(
        fact_rows(spark, data_dir, warehouse), ["dim_player_name"], "dim_is_playing_at_home", "dim_not_with_team", "m_pts", names
    )
    return out.select(
        "dim_player_name", "dim_is_playing_at_home", "num_games", F.col("total_points").cast("long").alias("total_points"),
        "bailed_num", "bailed_pct",
    )


def enum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting positions outside F, C and G, with their line counts."""
    return tb.enum_violations(tables.game_details(spark, data_dir), "start_position", POSITIONS, "rows")


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB statements over the raw tables that state what the jobs return.

_DETAIL_OTHERS = [c for c in tables.GAME_DETAILS.fieldNames() if c not in GRAIN]
_DETAIL_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in _DETAIL_OTHERS)
_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"
_BEFORE = "split_part(min, ':', 1)"
_AFTER = "substr(min, strpos(min, ':') + 1)"
MINUTES_SQL = f"""CAST(
  (CASE WHEN regexp_matches({_BEFORE}, {_DECIMAL}) THEN CAST({_BEFORE} AS DOUBLE) END)
  + (CASE WHEN strpos(min, ':') = 0 THEN 0.0
          WHEN regexp_matches({_AFTER}, {_DECIMAL}) THEN CAST({_AFTER} AS DOUBLE) END) / 60 AS FLOAT)"""


def _flag_sql(token: str) -> str:
    return f"coalesce(strpos(comment, '{token}') > 0, false)"


DEDUPED_CTE = f"""deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {_DETAIL_ORDER}) AS rn
    FROM game_details) WHERE rn = 1)"""

ENRICHED_CTE = f"""enriched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT gd.*, g.game_date_est, g.season, g.home_team_id,
           row_number() OVER (PARTITION BY gd.game_id, gd.team_id, gd.player_id
                              ORDER BY g.game_date_est ASC NULLS LAST, {", ".join(f'gd."{c}" ASC NULLS LAST' for c in _DETAIL_OTHERS)},
                                       g.season ASC NULLS LAST, g.home_team_id ASC NULLS LAST) AS rn
    FROM game_details gd JOIN games g ON g.game_id = gd.game_id) WHERE rn = 1)"""

FACT_CTE = f"""{ENRICHED_CTE},
fact AS (
  SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id, player_id AS dim_player_id,
         player_name AS dim_player_name, start_position AS dim_start_position,
         team_id = home_team_id AS dim_is_playing_at_home,
         {_flag_sql("DNP")} AS dim_did_not_play, {_flag_sql("DND")} AS dim_did_not_dress,
         {_flag_sql("NWT")} AS dim_not_with_team, {MINUTES_SQL} AS m_minutes,
         {", ".join(f'"{m}" AS {"m_turnovers" if m == "to" else "m_" + m}' for m in MEASURES)}
  FROM enriched)"""

FIND_DUPLICATES_SQL = """SELECT game_id, team_id, player_id, count(*) AS lines
FROM game_details GROUP BY game_id, team_id, player_id HAVING count(*) > 1"""

NUMBER_DUPLICATES_SQL = f"""SELECT *, CAST(row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {_DETAIL_ORDER}) AS INTEGER) AS row_num
FROM game_details"""

DEDUPE_GAME_DETAILS_SQL = f"WITH {DEDUPED_CTE} SELECT * FROM deduped"

ENRICH_DEDUPE_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

KEYWORD_FLAGS_SQL = f"""SELECT game_id, team_id, player_id, comment, {_flag_sql("DNP")} AS did_not_play,
       {_flag_sql("DND")} AS did_not_dress, {_flag_sql("NWT")} AS not_with_team
FROM game_details"""

CLOCK_MINUTES_SQL = f"SELECT game_id, team_id, player_id, min, {MINUTES_SQL} AS minutes FROM game_details"

FACT_GAME_DETAILS_LOAD_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

FACT_KEY_COLLISIONS_SQL = f"""WITH {FACT_CTE}
SELECT dim_game_date, dim_team_id, dim_player_id, count(*) AS rows FROM fact
GROUP BY dim_game_date, dim_team_id, dim_player_id
HAVING count(*) > 1 OR dim_game_date IS NULL OR dim_team_id IS NULL OR dim_player_id IS NULL"""

JOIN_TEAM_DIMENSION_SQL = f"WITH {FACT_CTE} SELECT t.*, f.* FROM fact f JOIN teams t ON t.team_id = f.dim_team_id"

NOT_WITH_TEAM_RATE_SQL = f"""WITH {FACT_CTE}
SELECT dim_player_name, count(*) AS num_games, count(*) FILTER (WHERE dim_not_with_team) AS bailed_num,
       CAST(count(*) FILTER (WHERE dim_not_with_team) AS DOUBLE) / count(*) AS bailed_pct
FROM fact GROUP BY dim_player_name"""

NOT_WITH_TEAM_RATE_BY_HOME_SQL = f"""WITH {FACT_CTE}
SELECT dim_player_name, dim_is_playing_at_home, count(*) AS num_games, CAST(sum(m_pts) AS BIGINT) AS total_points,
       count(*) FILTER (WHERE dim_not_with_team) AS bailed_num,
       CAST(count(*) FILTER (WHERE dim_not_with_team) AS DOUBLE) / count(*) AS bailed_pct
FROM fact GROUP BY dim_player_name, dim_is_playing_at_home"""

ENUM_VIOLATIONS_SQL = """SELECT start_position, count(*) AS rows FROM game_details
WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G') GROUP BY start_position"""

_GAME_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in tables.GAMES.fieldNames() if c != "game_id")
GAMES_DEDUPED_CTE = f"""games_deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY {_GAME_ORDER}) AS rn FROM games) WHERE rn = 1)"""
