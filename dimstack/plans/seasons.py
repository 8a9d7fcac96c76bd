"""Reports over whole seasons and careers: standings, team histories and absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.operators import tables as tb
from dimstack.plans import boxscores, graph
from dimstack.sources import storage, tables

STINTS_TABLE = tables.columns(
    "dim_player_id bigint, stint int, dim_team_id bigint, first_game date, last_game date, num_games bigint, is_current boolean"
)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team: games won and lost, points, and the place by share
    of games won.  Postponed games don't count; teams with equal shares share a place."""
    games = tb.dedupe(tables.games(spark, data_dir), ["game_id"]).where("pts_home is not null and pts_away is not null")
    side = lambda team, own, other: F.struct(
        F.col(team).alias("team_id"), F.col(own).cast("long").alias("scored"), F.col(other).cast("long").alias("conceded")
    )
    sides = F.array(side("home_team_id", "pts_home", "pts_away"), side("visitor_team_id", "pts_away", "pts_home"))
    totals = games.select("season", F.inline(sides)).groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"),
        F.sum("scored").alias("points_for"),
        F.sum("conceded").alias("points_against"),
    )
    share = (F.col("wins") / F.col("games_played")).alias("win_share")
    place = F.rank().over(Window.partitionBy("season").orderBy(F.desc("win_share")))
    names = tb.dedupe(tables.teams(spark, data_dir), ["team_id"]).select("team_id", "nickname")
    return totals.select("*", share).withColumn("standing", place).join(names, "team_id", "left").select(
        "season", "team_id", "nickname", "games_played", "wins", "losses", "win_share", "points_for", "points_against", "standing"
    )


def player_team_stints(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every player's teams in order, from the box-score fact; a player who
    returns to a team starts a new stint.  Stores and returns the table."""
    path = storage.join(warehouse or storage.run_folder(spark, "player_team_stints"), "player_team_stints")
    days = boxscores.fact_rows(spark, data_dir, warehouse).groupBy("dim_player_id", "dim_game_date", "dim_team_id").agg(
        F.count(F.lit(1)).alias("games")
    )
    career = Window.partitionBy("dim_player_id")
    order = career.orderBy("dim_game_date", "dim_team_id")
    moved = ~F.col("dim_team_id").eqNullSafe(F.lag("dim_team_id").over(order)) | F.lag("games").over(order).isNull()
    stints = days.withColumn("moved", moved.cast("int")).withColumn("stint", F.sum("moved").over(order).cast("int"))
    found = stints.groupBy("dim_player_id", "stint").agg(
        F.first("dim_team_id").alias("dim_team_id"),
        F.min("dim_game_date").alias("first_game"),
        F.max("dim_game_date").alias("last_game"),
        F.sum("games").alias("num_games"),
    )
    found = found.withColumn("is_current", F.col("stint") == F.max("stint").over(career))
    storage.replace_table(tb.require_unique_keys(found, ["dim_player_id", "stint"], "player_team_stints"), path)
    return storage.read_table(spark, path, STINTS_TABLE)


def absence_rates_all_levels(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Games, games away from the team and their share: by player and place,
    by player, by place (home or away), and overall, all in one pass.

    ``level`` names the grouping, so a player without a name is told apart from a total.
    """
    name, home = F.col("dim_player_name"), F.col("dim_is_playing_at_home")
    fact = boxscores.fact_rows(spark, data_dir, warehouse)
    away = F.count_if("dim_not_with_team")
    level = F.element_at(F.array(*map(F.lit, ("player and place", "player", "place", "all"))), (F.grouping_id() + 1).cast("int"))
    return fact.groupingSets([[name, home], [name], [home], []], name, home).agg(
        level.alias("level"), F.count(F.lit(1)).alias("num_games"), away.alias("bailed_num"), (away / F.count(F.lit(1))).alias("bailed_pct")
    )


def points_quantiles_by_span(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Median and 90th percentile of players' points per game over every span
    of seasons, with a rank error of at most one percent.

    Each season's values are summarised once in a stored sketch; a span merges
    the sketches of its seasons and reads no player rows.
    """
    path = storage.join(warehouse or storage.run_folder(spark, "points_quantiles_by_span"), "season_points_sketches")
    rows = tables.player_seasons(spark, data_dir).where("pts is not null").distinct()
    storage.replace_table(rows.groupBy("season").agg(F.kll_sketch_agg_double(F.col("pts").cast("double"), 400).alias("points")), path)
    sketches = storage.read_table(spark, path, tables.columns("season int, points binary"))
    first, last = sketches.agg(F.min("season"), F.max("season")).first()
    to = lambda a, b: F.explode(F.sequence(a, b))
    spans = sketches.withColumn("first_season", to(F.lit(first).cast("int"), F.col("season")))
    spans = spans.withColumn("last_season", to(F.col("season"), F.lit(last).cast("int")))
    merged = spans.groupBy("first_season", "last_season").agg(F.kll_merge_agg_double("points", 400).alias("points"))
    at = lambda rank: F.kll_sketch_get_quantile_double("points", F.lit(rank))
    return merged.select("first_season", "last_season", at(0.5).alias("p50_pts"), at(0.9).alias("p90_pts"))


TEAM_STANDINGS_SQL = f"""WITH {boxscores.GAMES_DEDUPED_CTE},
{graph.dedupe_sql("teams_deduped", "teams", "team_id", graph.TEAM_ORDER)},
sides AS (SELECT season, home_team_id AS team_id, pts_home AS a, pts_away AS b FROM games_deduped
          UNION ALL SELECT season, visitor_team_id, pts_away, pts_home FROM games_deduped),
totals AS (SELECT season, team_id, count(*) AS games_played, count(*) FILTER (a > b) AS wins, count(*) FILTER (a < b) AS losses,
                  sum(a) AS points_for, sum(b) AS points_against
           FROM sides WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL)
SELECT season, team_id, nickname, games_played, wins, losses, wins / games_played AS win_share, points_for, points_against,
       rank() OVER (PARTITION BY season ORDER BY wins / games_played DESC) AS standing
FROM totals LEFT JOIN teams_deduped USING (team_id)"""

PLAYER_TEAM_STINTS_SQL = f"""WITH {boxscores.FACT_CTE},
moves AS (SELECT *, dim_team_id IS DISTINCT FROM lag(dim_team_id) OVER w AS moved FROM fact
          WINDOW w AS (PARTITION BY dim_player_id ORDER BY dim_game_date, dim_team_id)),
stints AS (SELECT *, sum(CAST(moved AS INTEGER)) OVER (PARTITION BY dim_player_id ORDER BY dim_game_date, dim_team_id
                                                       ROWS UNBOUNDED PRECEDING) AS stint FROM moves)
SELECT dim_player_id, stint, any_value(dim_team_id) AS dim_team_id, min(dim_game_date) AS first_game,
       max(dim_game_date) AS last_game, count(*) AS num_games,
       stint = max(stint) OVER (PARTITION BY dim_player_id) AS is_current
FROM stints GROUP BY dim_player_id, stint"""

ABSENCE_RATES_ALL_LEVELS_SQL = f"""WITH {boxscores.FACT_CTE}
SELECT dim_player_name, dim_is_playing_at_home,
       ['player and place', 'player', 'place', 'all'][1 + grouping(dim_player_name, dim_is_playing_at_home)] AS level,
       count(*) AS num_games, count(*) FILTER (dim_not_with_team) AS bailed_num,
       count(*) FILTER (dim_not_with_team) / count(*) AS bailed_pct
FROM fact
GROUP BY GROUPING SETS ((dim_player_name, dim_is_playing_at_home), (dim_player_name), (dim_is_playing_at_home), ())"""
