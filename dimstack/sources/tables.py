"""Declared schemas of the raw input tables, and readers that apply them.

Inputs are Parquet files named ``<table>.parquet`` inside a data folder.  They
are read with these declared schemas, so a file whose types drift fails at
read time instead of producing quietly different results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "binary": T.BinaryType(),
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def columns(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text, every column nullable."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[kind], True))
    return T.StructType(fields)


PLAYER_SEASONS = columns(
    "player_name string, age int, height string, weight int, college string, country string,"
    " draft_year string, draft_round string, draft_number string, gp int, pts float, reb float,"
    " ast float, netrtg float, oreb_pct float, dreb_pct float, usg_pct float, ts_pct float,"
    " ast_pct float, season int"
)

GAMES = columns(
    "game_date_est date, game_id bigint, game_status_text string, home_team_id bigint,"
    " visitor_team_id bigint, season int, team_id_home bigint, pts_home int, fg_pct_home float,"
    " ft_pct_home float, fg3_pct_home float, ast_home int, reb_home int, team_id_away bigint,"
    " pts_away int, fg_pct_away float, ft_pct_away float, fg3_pct_away float, ast_away int,"
    " reb_away int, home_team_wins int"
)

GAME_DETAILS = columns(
    "game_id bigint, team_id bigint, team_abbreviation string, team_city string, player_id bigint,"
    " player_name string, nickname string, start_position string, comment string, min string,"
    " fgm int, fga int, fg_pct float, fg3m int, fg3a int, fg3_pct float, ftm int, fta int,"
    " ft_pct float, oreb int, dreb int, reb int, ast int, stl int, blk int, `to` int, pf int,"
    " pts int, plus_minus int"
)

TEAMS = columns(
    "team_id bigint, league_id string, min_year int, max_year int, abbreviation string,"
    " nickname string, yearfounded int, city string, arena string, arenacapacity int,"
    " owner string, generalmanager string, headcoach string, dleagueaffiliation string"
)

WEB_EVENTS = columns(
    "url string, referrer string, user_id bigint, device_id bigint, host string, event_time string"
)

SCHEMAS: dict[str, T.StructType] = {
    "player_seasons": PLAYER_SEASONS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
    "web_events": WEB_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "player_seasons")


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "games")


def game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "game_details")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "teams")


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "web_events")
