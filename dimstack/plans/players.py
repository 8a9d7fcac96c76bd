"""Player dimension jobs over the season-summary feed ``player_seasons``.

The feed has one row per player name and season, with repeats and
namesakes.  From it we build:

* ``players``: a cumulative dimension, one snapshot per season, holding each
  player's season stats as an array of structs, a scoring tier, the seasons
  since they last played and whether they played that season;
* ``players_scd``: a type 2 dimension of (scoring tier, activity) intervals.

Every job takes ``(spark, data_dir)`` plus keyword parameters; jobs that store
tables take ``warehouse`` (a folder of their own is made when it is omitted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.operators import changes, matching, scd
from dimstack.operators import cumulative as cm
from dimstack.operators import tables as tb
from dimstack.operators.activity import approx_quantiles_by
from dimstack.sources import storage, tables

ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
STATS = ("gp", "pts", "reb", "ast")
TRACKED = ("scoring_class", "is_active")
FIRST_SEASON = 1996
LAST_SEASON = 2022

PLAYERS = cm.CumulativeSpec(
    keys=("player_name",),
    period="season",
    attributes=ATTRIBUTES,
    stats=STATS,
    measure="pts",
    history="season_stats",
    tier="scoring_class",
    since_active="years_since_last_season",
    current="current_season",
    active="is_active",
)

SEASON_STATS = T.ArrayType(
    T.StructType(
        [
            T.StructField("season", T.IntegerType()),
            T.StructField("gp", T.IntegerType()),
            T.StructField("pts", T.FloatType()),
            T.StructField("reb", T.FloatType()),
            T.StructField("ast", T.FloatType()),
        ]
    )
)

# Declared schema of the cumulative dimension's source rows.
SEASON_INPUT = tables.columns(
    "player_name string, height string, college string, country string, draft_year string,"
    " draft_round string, draft_number string, season int, gp int, pts float, reb float, ast float"
)

SEASON_TIERS = tables.columns(
    "player_name string, gp int, pts float, reb float, ast float, scoring_class string, season int"
)

PLAYERS_TABLE = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
    + [
        T.StructField("season_stats", SEASON_STATS),
        T.StructField("scoring_class", T.StringType()),
        T.StructField("years_since_last_season", T.IntegerType()),
        T.StructField("current_season", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

PLAYERS_SCD_TABLE = tables.columns(
    "player_name string, scoring_class string, is_active boolean, start_season int, end_season int, current_season int"
)

SCD_NAMES = dict(start="start_season", end="end_season", current="current_season")


# ---------------------------------------------------------------- inputs


def season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (player_name, season): the first by the other columns."""
    return cm.period_rows(tables.player_seasons(spark, data_dir), PLAYERS)


def snapshots(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON, stop: int = LAST_SEASON) -> DataFrame:
    """Every ``players`` snapshot from ``start`` through ``stop``, in one pass."""
    return cm.backfill_dimension(tables.player_seasons(spark, data_dir), PLAYERS, start, stop)


def latest_snapshot(spark: SparkSession, data_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """The one-pass snapshot for ``season`` alone (a one-season grid)."""
    return snapshots(spark, data_dir, season, season)


def player_states(spark: SparkSession, data_dir: str, as_of: int) -> DataFrame:
    """(player_name, season, scoring_class, is_active) for every season from a
    player's first through ``as_of``, from the one-pass snapshots."""
    s = snapshots(spark, data_dir, FIRST_SEASON, as_of)
    return s.select("player_name", F.col("current_season").alias("season"), *TRACKED)


# ---------------------------------------------------------------- tables


def scan_snapshot(spark: SparkSession, data_dir: str, season: int = 2001) -> DataFrame:
    """The season input's rows for one season, all columns, repeats kept."""
    return tb.scan_snapshot(tables.player_seasons(spark, data_dir), "season", season)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season input cast to the dimension's declared source schema."""
    return tb.conform_schema(tables.player_seasons(spark, data_dir), SEASON_INPUT)


def write_table(
    spark: SparkSession, data_dir: str, season: int = 2001, min_games: int = 41, warehouse: str | None = None
) -> DataFrame:
    """Store the season input partitioned by season, then replace one season's
    partition with its rows of at least ``min_games`` games, and read it back."""
    path = storage.join(warehouse or storage.run_folder(spark, "write_table"), "player_seasons")
    raw = tables.player_seasons(spark, data_dir)
    storage.replace_table(raw, path, ["season"])
    kept = raw.where((F.col("season") == F.lit(season)) & (F.col("gp") >= F.lit(min_games)))
    storage.replace_partition(kept, path, "season", season)
    return storage.read_table(spark, path, tables.PLAYER_SEASONS)


def replace_table(spark: SparkSession, data_dir: str, until: int = 2010, warehouse: str | None = None) -> DataFrame:
    """Store the season input as given, then rebuild the table in its place
    with fewer columns, a scoring tier and only the seasons up to ``until``."""
    path = storage.join(warehouse or storage.run_folder(spark, "replace_table"), "player_seasons")
    raw = tables.player_seasons(spark, data_dir)
    storage.replace_table(raw, path, ["season"])
    rows = cm.classify_tier(raw.where(F.col("season") <= F.lit(until)), "pts", "scoring_class")
    storage.replace_table(rows.select(*SEASON_TIERS.fieldNames()), path, ["season"])
    return storage.read_table(spark, path, SEASON_TIERS)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(player_name, season) values that repeat or hold a null."""
    return tb.primary_key_violations(tables.player_seasons(spark, data_dir), ["player_name", "season"])


# ---------------------------------------------------------------- cumulative


def classify_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season row with its scoring tier, repeats kept."""
    rows = tables.player_seasons(spark, data_dir).select("player_name", "season", "pts")
    return cm.classify_tier(rows, "pts", "scoring_class")


def static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the greatest value of each descriptive attribute."""
    return cm.static_attributes(tables.player_seasons(spark, data_dir), ["player_name"], ATTRIBUTES)


def entity_period_grid(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON, stop: int = LAST_SEASON) -> DataFrame:
    """Every player with each season from their first through ``stop``."""
    return cm.entity_period_grid(tables.player_seasons(spark, data_dir), ["player_name"], "season", start, stop)


def running_history(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON, stop: int = LAST_SEASON) -> DataFrame:
    """For every grid season, the stats structs of all seasons played so far."""
    grid = entity_period_grid(spark, data_dir, start, stop)
    return cm.running_history(grid, season_rows(spark, data_dir), PLAYERS)


def players_backfill(
    spark: SparkSession, data_dir: str, start: int = FIRST_SEASON, stop: int = LAST_SEASON, warehouse: str | None = None
) -> DataFrame:
    """Build and store every ``players`` snapshot in one pass, partitioned by
    ``current_season``, and return the stored table."""
    path = storage.join(warehouse or storage.run_folder(spark, "players_backfill"), "players")
    storage.replace_table(snapshots(spark, data_dir, start, stop), path, ["current_season"])
    return storage.read_table(spark, path, PLAYERS_TABLE)


def cumulate_history(spark: SparkSession, data_dir: str, season: int = 2001) -> DataFrame:
    """Advance the history-only dimension from ``season - 1`` to ``season``."""
    rows = season_rows(spark, data_dir)
    prev = cm.snapshot_as_of(rows, PLAYERS, season - 1, with_status=False)
    return cm.cumulate_history(prev, rows, PLAYERS, season)


def load_season(spark: SparkSession, rows: DataFrame, table: str, season: int) -> None:
    """One incremental load: read partition ``season - 1`` of the stored
    ``players`` table (empty before the first season), merge the season's
    rows, check the key and store partition ``season``."""
    prev = storage.read_partition(spark, table, PLAYERS_TABLE, "current_season", season - 1)
    if prev is None:
        prev = spark.createDataFrame([], PLAYERS_TABLE)
    # If neither side repeats a name, the snapshot doesn't; checked there, rows are dealt once.
    prev = tb.require_unique_keys(prev, ["player_name"], "players")
    rows = tb.require_unique_keys(rows.where(F.col("season") == season), ["player_name"], "players")
    snap = cm.cumulate_dimension(prev, rows, PLAYERS, season)
    storage.replace_partition(snap.select(*PLAYERS_TABLE.fieldNames()), table, "current_season", season)


def _stage_season_rows(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    path = storage.join(folder, "season_rows")
    storage.write_table(season_rows(spark, data_dir), path, ["season"])
    return spark.read.parquet(path)


def players_season_load(spark: SparkSession, data_dir: str, season: int = 2001, warehouse: str | None = None) -> DataFrame:
    """Load one season into the stored ``players`` dimension.

    The previous snapshot is read from partition ``season - 1``; when the
    warehouse does not have it yet it is first built in one pass and stored.
    Returns the stored partition ``season``.
    """
    folder = warehouse or storage.run_folder(spark, "players_season_load")
    table = storage.join(folder, "players")
    rows = season_rows(spark, data_dir)
    if str(season - 1) not in storage.written_partitions(spark, table, "current_season"):
        prev = cm.snapshot_as_of(rows, PLAYERS, season - 1)
        storage.replace_partition(prev.select(*PLAYERS_TABLE.fieldNames()), table, "current_season", season - 1)
    load_season(spark, rows.where(F.col("season") == season), table, season)
    return storage.read_partition(spark, table, PLAYERS_TABLE, "current_season", season)


def players_cumulative_replay(
    spark: SparkSession, data_dir: str, stop: int = LAST_SEASON, warehouse: str | None = None
) -> DataFrame:
    """Load seasons one after another, from the first season of the input
    through ``stop``, storing each partition before the next load.

    After a stop it resumes from the last stored season and leaves stored
    partitions as they are.  Returns the whole stored table.
    """
    folder = warehouse or storage.run_folder(spark, "players_cumulative_replay")
    table = storage.join(folder, "players")
    rows = _stage_season_rows(spark, data_dir, storage.run_folder(spark, "season_rows"))
    written = [int(v) for v in storage.written_partitions(spark, table, "current_season")]
    if written:
        start = max(written) + 1
    else:
        first = rows.agg(F.min("season")).first()[0]
        start = first if first is not None else stop + 1
    for season in range(start, stop + 1):
        load_season(spark, rows, table, season)
    return storage.read_table(spark, table, PLAYERS_TABLE)


def restate_season(
    spark: SparkSession, data_dir: str, corrected: DataFrame, season: int, warehouse: str
) -> DataFrame:
    """Replace what is known of one past season in the stored ``players`` table.

    ``corrected`` holds all rows of the season as they should have been; a
    player without a row did not play in it.  Snapshots before ``season``
    stay as they are.  That season and every later stored one are loaded
    again in order, each from the snapshot before it, so a run that stopped
    half-way can simply be repeated.  Returns the whole table.
    """
    table = storage.join(warehouse, "players")
    stored = [int(v) for v in storage.written_partitions(spark, table, "current_season")]
    if season not in stored:
        raise ValueError(f"{table} has no snapshot of season {season} to correct")
    rows = season_rows(spark, data_dir)
    later = rows.where(F.col("season") > F.lit(season))
    fixed = cm.period_rows(corrected, PLAYERS).where(F.col("season") == F.lit(season))
    path = storage.join(storage.run_folder(spark, "restated_rows"), "season_rows")
    storage.write_table(later.unionByName(fixed.select(*later.columns)), path, ["season"])
    staged = spark.read.schema(later.schema).parquet(path)
    for s in range(season, max(stored) + 1):
        load_season(spark, staged, table, s)
    return storage.read_table(spark, table, PLAYERS_TABLE)


def players_season_snapshot(spark: SparkSession, data_dir: str, season: int = 2001) -> DataFrame:
    """The incremental dimension's snapshot for ``season``, in closed form."""
    return cm.snapshot_as_of(season_rows(spark, data_dir), PLAYERS, season)


def unnest_history(spark: SparkSession, data_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """One row per player and stats struct of the ``season`` snapshot."""
    snap = latest_snapshot(spark, data_dir, season)
    return cm.unnest_history(snap, ["player_name", "current_season"], "season_stats", "stats")


def flatten_history(spark: SparkSession, data_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Per-season rows recovered from the ``season`` snapshot's history."""
    return cm.flatten_history(latest_snapshot(spark, data_dir, season), ["player_name"], "season_stats")


def first_latest(spark: SparkSession, data_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Points per game in the first and the latest stored season."""
    snap = latest_snapshot(spark, data_dir, season)
    first, latest = cm.first_latest(snap, "season_stats", "pts")
    return snap.select("player_name", first.alias("first_pts"), latest.alias("latest_pts"))


def improvement_ratio(spark: SparkSession, data_dir: str, season: int = 2001) -> DataFrame:
    """Players ranked by latest over first points per game, nulls first."""
    snap = players_season_snapshot(spark, data_dir, season)
    return cm.improvement_ratio(snap, ["player_name"], "season_stats", "pts")


def season_tier_counts(spark: SparkSession, data_dir: str, start: int = FIRST_SEASON, stop: int = LAST_SEASON) -> DataFrame:
    """Players per snapshot season and tier, and how many of them played."""
    s = snapshots(spark, data_dir, start, stop)
    return s.groupBy("current_season", "scoring_class").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("is_active")).alias("active_players")
    )


def season_points_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of points per game by season."""
    rows = season_rows(spark, data_dir).where(F.col("pts").isNotNull())
    return approx_quantiles_by(rows, "season", "pts", {"p50_pts": 0.5, "p90_pts": 0.9})


# ---------------------------------------------------------------- SCD


def change_flags(spark: SparkSession, data_dir: str, as_of: int = LAST_SEASON) -> DataFrame:
    """Each player season with the previous season's state and a change flag."""
    states = player_states(spark, data_dir, as_of)
    return scd.change_flags(states, ["player_name"], "season", TRACKED)


def streak_ids(spark: SparkSession, data_dir: str, as_of: int = LAST_SEASON) -> DataFrame:
    """Each player season numbered by its run of unchanged state."""
    states = player_states(spark, data_dir, as_of)
    return scd.streak_ids(states, ["player_name"], "season", TRACKED).select(
        "player_name", "season", *TRACKED, "streak_id"
    )


def state_spans(spark: SparkSession, data_dir: str, as_of: int = LAST_SEASON) -> DataFrame:
    """First and last season of every state a player held (spans may overlap)."""
    states = player_states(spark, data_dir, as_of)
    return scd.state_spans(states, ["player_name"], "season", TRACKED, "start_season", "end_season")


def scd_backfill(spark: SparkSession, data_dir: str, as_of: int) -> DataFrame:
    """The type 2 dimension as of ``as_of``, from the one-pass snapshots."""
    states = player_states(spark, data_dir, as_of)
    return scd.scd2_backfill(states, ["player_name"], "season", TRACKED, as_of, **SCD_NAMES)


def players_scd_backfill(spark: SparkSession, data_dir: str, as_of: int = 2021, warehouse: str | None = None) -> DataFrame:
    """Build and store ``players_scd`` as of ``as_of`` (the version stamped
    ``current_season = as_of``), checking its key, and return it."""
    path = storage.join(warehouse or storage.run_folder(spark, "players_scd_backfill"), "players_scd")
    dim = tb.require_unique_keys(scd_backfill(spark, data_dir, as_of), ["player_name", "start_season"], "players_scd")
    storage.replace_table(dim, path, ["current_season"])
    return storage.read_table(spark, path, PLAYERS_SCD_TABLE).where(F.col("current_season") == F.lit(as_of))


def _increment_inputs(spark: SparkSession, data_dir: str, season: int, folder: str) -> tuple[str, str]:
    players = storage.join(folder, "players")
    dim = storage.join(folder, "players_scd")
    storage.write_table(latest_snapshot(spark, data_dir, season), players, ["current_season"])
    storage.write_table(scd_backfill(spark, data_dir, season - 1), dim, ["current_season"])
    return players, dim


def scd_increment_from_tables(spark: SparkSession, players: str, dim: str, season: int) -> DataFrame:
    """The next ``players_scd`` version from the stored previous version and
    the stored ``players`` partition for ``season`` only."""
    prev = storage.read_table(spark, dim, PLAYERS_SCD_TABLE).where(F.col("current_season") == F.lit(season - 1))
    snap = storage.read_table(spark, players, PLAYERS_TABLE).where(F.col("current_season") == F.lit(season))
    return scd.scd2_increment(prev, snap, ["player_name"], TRACKED, season, **SCD_NAMES)


def players_scd_increment(spark: SparkSession, data_dir: str, season: int = LAST_SEASON, warehouse: str | None = None) -> DataFrame:
    """Advance the stored ``players_scd`` by one season and store the new
    version stamped ``season``.  Without a warehouse, the previous version and
    the snapshots are first built and stored in a folder of this run."""
    folder = warehouse or storage.run_folder(spark, "players_scd_increment")
    players, dim = storage.join(folder, "players"), storage.join(folder, "players_scd")
    if warehouse is None:
        players, dim = _increment_inputs(spark, data_dir, season, folder)
    for table, needed in ((dim, season - 1), (players, season)):
        if str(needed) not in storage.written_partitions(spark, table, "current_season"):
            raise ValueError(f"{table} has no partition for {needed}; store it before loading season {season}")
    nxt = scd_increment_from_tables(spark, players, dim, season)
    nxt = tb.require_unique_keys(nxt, ["player_name", "start_season"], "players_scd")
    storage.replace_partition(nxt, dim, "current_season", season)
    return storage.read_table(spark, dim, PLAYERS_SCD_TABLE).where(F.col("current_season") == F.lit(season))


def scd2_classify(spark: SparkSession, data_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Labels for the step from the ``season - 1`` version to ``season``."""
    prev = scd_backfill(spark, data_dir, season - 1)
    snap = latest_snapshot(spark, data_dir, season)
    return scd.scd2_classify(prev, snap, ["player_name"], TRACKED, season, start="start_season", end="end_season")


def _stored_scd(spark: SparkSession, warehouse: str, season: int) -> DataFrame:
    """The version of ``players_scd`` stored for ``season``."""
    dim = storage.read_table(spark, storage.join(warehouse, "players_scd"), PLAYERS_SCD_TABLE)
    return dim.where(F.col("current_season") == F.lit(season))


def scd_rows(spark: SparkSession, data_dir: str, as_of: int, warehouse: str | None = None) -> DataFrame:
    """The ``players_scd`` version for ``as_of``: the stored one, or one built now."""
    return _stored_scd(spark, warehouse, as_of) if warehouse else scd_backfill(spark, data_dir, as_of)


def scd_of_snapshots(snapshots: DataFrame, as_of: int) -> DataFrame:
    """The type 2 dimension that the ``players`` snapshots up to ``as_of`` give."""
    states = snapshots.where(F.col("current_season") <= as_of).select("player_name", F.col("current_season").alias("season"), *TRACKED)
    return scd.scd2_backfill(states, ["player_name"], "season", TRACKED, as_of, **SCD_NAMES)


def restate_intervals(
    spark: SparkSession, data_dir: str, corrected: DataFrame, season: int, warehouse: str, as_of: int = LAST_SEASON
) -> DataFrame:
    """Carry a corrected past season (see :func:`restate_season`) into the
    stored ``players_scd``, and return the intervals that this inserts, drops or changes."""
    path = storage.join(warehouse, "players_scd")

    def store(snapshots: DataFrame) -> DataFrame:
        dim = tb.require_unique_keys(scd_of_snapshots(snapshots, as_of), ["player_name", "start_season"], "players_scd")
        storage.replace_table(dim, path, ["current_season"])
        return storage.read_table(spark, path, PLAYERS_SCD_TABLE)

    snapshots = storage.read_table(spark, storage.join(warehouse, "players"), PLAYERS_TABLE)
    before = storage.staged(store(snapshots), "intervals_before")  # outlives the table's replacement
    after = store(restate_season(spark, data_dir, corrected, season, warehouse))
    return changes.table_changes(before, after, ["player_name", "start_season"], [*TRACKED, "end_season"])


def likely_same_player(seasons: DataFrame, lines: DataFrame) -> DataFrame:
    """Names of box-score ``lines`` that the season feed lacks, each with the
    feed's closest name that no line has, up to two edits away."""
    names = lambda rows, name: rows.select(F.col("player_name").alias(name))
    return matching.closest_names(names(lines, "box_name"), names(seasons, "season_name"))


def scd2_point_in_time(
    spark: SparkSession, data_dir: str, at: int = 2010, as_of: int = LAST_SEASON, warehouse: str | None = None
) -> DataFrame:
    """Each player's tier and activity as they stood in season ``at``."""
    dim = scd_rows(spark, data_dir, as_of, warehouse)
    return scd.point_in_time(dim, ["player_name"], TRACKED, at, "start_season", "end_season")


def scd_interval_violations(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON, warehouse: str | None = None
) -> DataFrame:
    """Interval-rule breaches of the dimension's version for ``season``: the
    one stored in ``warehouse``, or one advanced now from the season before."""
    if warehouse:
        dim = _stored_scd(spark, warehouse, season)
    else:
        prev = scd_backfill(spark, data_dir, season - 1)
        snap = latest_snapshot(spark, data_dir, season)
        dim = scd.scd2_increment(prev, snap, ["player_name"], TRACKED, season, **SCD_NAMES)
    return scd.interval_violations(dim, ["player_name"], "start_season", "end_season")


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return.  Tests compare the jobs with
# them; they are written from the definitions, not from the Spark plans.

_SEASON_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in tables.PLAYER_SEASONS.fieldNames() if c not in ("player_name", "season")
)
_TIER_SQL = "CASE WHEN {x} > 20 THEN 'star' WHEN {x} > 15 THEN 'good' WHEN {x} > 10 THEN 'average' ELSE 'bad' END"
_STRUCT_SQL = "{'season': r.season, 'gp': r.gp, 'pts': r.pts, 'reb': r.reb, 'ast': r.ast}"

SEASON_ROWS_CTE = f"""season_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_name, season ORDER BY {_SEASON_ORDER}) AS rn
    FROM player_seasons)
  WHERE rn = 1)"""


def _snapshots_cte(start: int, stop: int) -> str:
    """All one-pass snapshots from ``start`` through ``stop`` as CTE ``snapshots``."""
    last = "h.season_stats[-1]"
    return f"""{SEASON_ROWS_CTE},
static AS (
  SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
         max(draft_year) AS draft_year, max(draft_round) AS draft_round, max(draft_number) AS draft_number
  FROM player_seasons GROUP BY player_name),
grid AS (
  SELECT player_name, CAST(unnest(range(greatest(min(season), {start}), {stop + 1})) AS INTEGER) AS current_season
  FROM player_seasons GROUP BY player_name),
hist AS (
  SELECT g.player_name, g.current_season, list({_STRUCT_SQL} ORDER BY r.season) AS season_stats
  FROM grid g JOIN season_rows r ON r.player_name = g.player_name AND r.season <= g.current_season
  GROUP BY g.player_name, g.current_season),
snapshots AS (
  SELECT h.player_name, s.height, s.college, s.country, s.draft_year, s.draft_round, s.draft_number,
         h.season_stats, {_TIER_SQL.format(x=last + ".pts")} AS scoring_class,
         CAST(h.current_season - {last}.season AS INTEGER) AS years_since_last_season,
         h.current_season, {last}.season = h.current_season AS is_active
  FROM hist h JOIN static s ON s.player_name = h.player_name)"""


def _replay_cte(first_from_table: bool, season: int | None = None, stop: int = LAST_SEASON) -> str:
    """Season-by-season snapshots (latest non-null attributes) as CTE ``replay``:
    every season from the first through ``stop``, or only ``season``."""
    last = "season_stats[-1]"
    seasons = (
        f"unnest(range(min(season), {stop + 1}))" if season is None else f"unnest(range(greatest(min(season), {season}), {season + 1}))"
    )
    latest = ", ".join(
        f"arg_max(r.{a}, r.season) FILTER (WHERE r.{a} IS NOT NULL) AS {a}" for a in ATTRIBUTES
    )
    return f"""{SEASON_ROWS_CTE},
rgrid AS (
  SELECT player_name, CAST({seasons} AS INTEGER) AS current_season FROM season_rows GROUP BY player_name),
rhist AS (
  SELECT g.player_name, g.current_season, {latest},
         list({_STRUCT_SQL} ORDER BY r.season) AS season_stats
  FROM rgrid g JOIN season_rows r ON r.player_name = g.player_name AND r.season <= g.current_season
  GROUP BY g.player_name, g.current_season),
replay AS (
  SELECT player_name, {", ".join(ATTRIBUTES)}, season_stats,
         {_TIER_SQL.format(x=last + ".pts")} AS scoring_class,
         CAST(current_season - {last}.season AS INTEGER) AS years_since_last_season,
         current_season, {last}.season = current_season AS is_active
  FROM rhist)"""


def _states_cte(as_of: int) -> str:
    return f"""{_snapshots_cte(FIRST_SEASON, as_of)},
states AS (SELECT player_name, current_season AS season, scoring_class, is_active FROM snapshots)"""


_CHANGES = """changes AS (
  SELECT player_name, season, scoring_class, is_active,
         lag(scoring_class) OVER w AS previous_scoring_class,
         lag(is_active) OVER w AS previous_is_active,
         CAST(CASE WHEN row_number() OVER w = 1 THEN 0
                   WHEN scoring_class IS NOT DISTINCT FROM lag(scoring_class) OVER w
                    AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w THEN 0
                   ELSE 1 END AS INTEGER) AS changed
  FROM states WINDOW w AS (PARTITION BY player_name ORDER BY season))"""

_STREAKS = """streaks AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY player_name ORDER BY season
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS streak_id
  FROM changes)"""


def _scd_cte(as_of: int, name: str = "scd") -> str:
    return f"""{name} AS (
  SELECT player_name, any_value(scoring_class) AS scoring_class, any_value(is_active) AS is_active,
         CAST(min(season) AS INTEGER) AS start_season, CAST(max(season) AS INTEGER) AS end_season,
         {as_of} AS current_season
  FROM streaks WHERE season <= {as_of} GROUP BY player_name, streak_id)"""


SCAN_SNAPSHOT_SQL = "SELECT * FROM player_seasons WHERE season = 2001"

CONFORM_SCHEMA_SQL = """SELECT player_name, height, college, country, draft_year, draft_round, draft_number,
       CAST(season AS INTEGER) AS season, CAST(gp AS INTEGER) AS gp,
       CAST(pts AS FLOAT) AS pts, CAST(reb AS FLOAT) AS reb, CAST(ast AS FLOAT) AS ast
FROM player_seasons"""

WRITE_TABLE_SQL = "SELECT * FROM player_seasons WHERE season <> 2001 OR gp >= 41"

PRIMARY_KEY_VIOLATIONS_SQL = """SELECT player_name, season, count(*) AS rows
FROM player_seasons GROUP BY player_name, season
HAVING count(*) > 1 OR player_name IS NULL OR season IS NULL"""

CLASSIFY_TIER_SQL = f"""SELECT player_name, season, pts, {_TIER_SQL.format(x="pts")} AS scoring_class
FROM player_seasons"""

STATIC_ATTRIBUTES_SQL = """SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
       max(draft_year) AS draft_year, max(draft_round) AS draft_round, max(draft_number) AS draft_number
FROM player_seasons GROUP BY player_name"""

ENTITY_PERIOD_GRID_SQL = f"""SELECT player_name, CAST(unnest(range(greatest(min(season), {FIRST_SEASON}), {LAST_SEASON + 1})) AS INTEGER) AS season
FROM player_seasons GROUP BY player_name"""

RUNNING_HISTORY_SQL = f"""WITH {_snapshots_cte(FIRST_SEASON, LAST_SEASON)}
SELECT player_name, current_season AS season, season_stats FROM snapshots"""

PLAYERS_BACKFILL_SQL = f"""WITH {_snapshots_cte(FIRST_SEASON, LAST_SEASON)}
SELECT * FROM snapshots"""

CUMULATE_HISTORY_SQL = f"""WITH {_replay_cte(True, 2001)}
SELECT player_name, {", ".join(ATTRIBUTES)}, season_stats, current_season FROM replay"""

PLAYERS_SEASON_LOAD_SQL = f"""WITH {_replay_cte(True, 2001)}
SELECT * FROM replay"""

PLAYERS_CUMULATIVE_REPLAY_SQL = f"""WITH {_replay_cte(True)}
SELECT * FROM replay"""

UNNEST_HISTORY_SQL = f"""WITH {_snapshots_cte(LAST_SEASON, LAST_SEASON)}
SELECT player_name, current_season, unnest(season_stats) AS stats FROM snapshots"""

FLATTEN_HISTORY_SQL = f"""WITH {SEASON_ROWS_CTE}
SELECT player_name, season, gp, pts, reb, ast FROM season_rows WHERE season <= {LAST_SEASON}"""

FIRST_LATEST_SQL = f"""WITH {_snapshots_cte(LAST_SEASON, LAST_SEASON)}
SELECT player_name, season_stats[1].pts AS first_pts, season_stats[-1].pts AS latest_pts FROM snapshots"""

IMPROVEMENT_RATIO_SQL = f"""WITH {_replay_cte(True, 2001)}
SELECT player_name,
       CAST(season_stats[-1].pts AS DOUBLE)
         / CASE WHEN season_stats[1].pts = 0 THEN 1 ELSE CAST(season_stats[1].pts AS DOUBLE) END AS improvement
FROM replay"""

SEASON_TIER_COUNTS_SQL = f"""WITH {_snapshots_cte(FIRST_SEASON, LAST_SEASON)}
SELECT current_season, scoring_class, count(*) AS players, count(*) FILTER (WHERE is_active) AS active_players
FROM snapshots GROUP BY current_season, scoring_class"""

CHANGE_FLAGS_SQL = f"""WITH {_states_cte(LAST_SEASON)}, {_CHANGES}
SELECT * FROM changes"""

STREAK_IDS_SQL = f"""WITH {_states_cte(LAST_SEASON)}, {_CHANGES}, {_STREAKS}
SELECT player_name, season, scoring_class, is_active, streak_id FROM streaks"""

STATE_SPANS_SQL = f"""WITH {_states_cte(LAST_SEASON)}
SELECT player_name, scoring_class, is_active, CAST(min(season) AS INTEGER) AS start_season,
       CAST(max(season) AS INTEGER) AS end_season
FROM states GROUP BY player_name, scoring_class, is_active"""

PLAYERS_SCD_BACKFILL_SQL = f"""WITH {_states_cte(2021)}, {_CHANGES}, {_STREAKS}, {_scd_cte(2021)}
SELECT * FROM scd"""

PLAYERS_SCD_INCREMENT_SQL = f"""WITH {_states_cte(LAST_SEASON)}, {_CHANGES}, {_STREAKS}, {_scd_cte(LAST_SEASON)}
SELECT * FROM scd"""

SCD2_CLASSIFY_SQL = f"""WITH {_states_cte(LAST_SEASON)}, {_CHANGES}, {_STREAKS}, {_scd_cte(2021, "prev")},
snap AS (SELECT * FROM states WHERE season = {LAST_SEASON})
SELECT p.player_name, p.start_season,
       CASE WHEN p.end_season < 2021 THEN 'historical'
            WHEN s.player_name IS NULL THEN 'missing'
            WHEN p.scoring_class IS NOT DISTINCT FROM s.scoring_class
             AND p.is_active IS NOT DISTINCT FROM s.is_active THEN 'unchanged'
            ELSE 'changed' END AS label
FROM prev p LEFT JOIN snap s ON s.player_name = p.player_name AND p.end_season = 2021
UNION ALL
SELECT s.player_name, {LAST_SEASON} AS start_season, 'new' AS label
FROM snap s WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.player_name = s.player_name AND p.end_season = 2021)"""

SCD2_POINT_IN_TIME_SQL = f"""WITH {_states_cte(LAST_SEASON)}, {_CHANGES}, {_STREAKS}, {_scd_cte(LAST_SEASON)}
SELECT player_name, scoring_class, is_active FROM scd WHERE start_season <= 2010 AND 2010 <= end_season"""

SCD_INTERVAL_VIOLATIONS_SQL = f"""WITH {_states_cte(LAST_SEASON)}, {_CHANGES}, {_STREAKS}, {_scd_cte(LAST_SEASON)},
marked AS (
  SELECT a.player_name, a.start_season,
         CASE WHEN a.end_season < a.start_season THEN 'reversed'
              WHEN EXISTS (SELECT 1 FROM scd b WHERE b.player_name = a.player_name
                             AND b.start_season <> a.start_season
                             AND b.start_season <= a.end_season AND a.start_season <= b.end_season) THEN 'overlap'
              WHEN lag(a.end_season) OVER (PARTITION BY a.player_name ORDER BY a.start_season) IS NOT NULL
               AND a.start_season <> lag(a.end_season) OVER (PARTITION BY a.player_name ORDER BY a.start_season) + 1
              THEN 'gap' END AS problem
  FROM scd a)
SELECT * FROM marked WHERE problem IS NOT NULL"""

REPLACE_TABLE_SQL = f"""SELECT player_name, gp, pts, reb, ast, {_TIER_SQL.format(x="pts")} AS scoring_class, season
FROM player_seasons WHERE season <= 2010"""
