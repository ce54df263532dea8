"""Reports over silver tracking, the separation fact and the dimensions.

All are grouped aggregations or per-key windows on high-cardinality keys
(player, play, frame), so partial aggregation runs before every shuffle and no
single game, however large, lands in one task.  Dimension sides are reduced to
the few columns and distinct keys needed and go through a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import exact_value, md5_key, mean_rounded
from ..operators.proximity import planar_distance
from ..operators.ranking import top_k_per_group
from .dimensions import DIM_GAME_SQL, DIM_PLAY_SQL, DIM_PLAYER_SQL
from .facts import FACT_CTE
from .silver import SILVER_CTE, sql_exact_mean_rounded, sql_round_half_up

LIVE = "ACTIVO"
HUDDLE = "HUDDLE"

def _avg2(c: str) -> Column:
    return F.round(F.avg(c), 2)


def _millis(ts: Column) -> Column:
    return F.unix_millis(ts)


# -- separation fact reports ---------------------------------------------------

def receiver_separation_profile(fact: DataFrame) -> DataFrame:
    return fact.groupBy("offensive_player_sk", "game_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_distinct("play_id").alias("plays"),
        _avg2("separation_yards").alias("avg_separation_yards"),
        F.min("separation_yards").alias("min_separation_yards"),
        F.max("separation_yards").alias("max_separation_yards"),
    )


def defender_coverage_profile(fact: DataFrame) -> DataFrame:
    return fact.groupBy("defensive_player_sk").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_distinct("offensive_player_sk").alias("receivers"),
        F.count_distinct("play_sk").alias("plays"),
        F.count_distinct("game_id").alias("games"),
        _avg2("separation_yards").alias("avg_separation_yards"),
    )


def closest_approach_per_play(fact: DataFrame) -> DataFrame:
    """Smallest separation of each receiver in each play and when it first occurred.

    The earliest minimum is the minimum of (distance, time, defender) structs:
    one aggregation with partial aggregation, no window sort.
    """
    best = (
        fact.where(F.col("separation_yards").isNotNull())
        .groupBy("game_id", "play_id", "offensive_player_sk")
        .agg(F.min(F.struct("separation_yards", "timestamp", "defensive_player_sk")).alias("m"))
    )
    return best.select(
        "game_id", "play_id", "offensive_player_sk",
        F.col("m.separation_yards").alias("min_separation_yards"),
        F.col("m.timestamp").alias("at_time"),
        F.col("m.defensive_player_sk").alias("defensive_player_sk"),
    )


def approx_separation_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per game from a fixed-size sketch per game."""
    q = (
        fact.where(F.col("separation_yards").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.percentile_approx("separation_yards", [0.5, 0.9], accuracy).alias("q"),
        )
    )
    return q.select("game_id", "frames", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# -- speed and workload ----------------------------------------------------------

BOARD_COLUMNS = ["game_id", "player_id", "timestamp", "play_id", "play_status", "team", "position", "x_coord", "y_coord",
                 "speed_mph", "heart_rate_bpm", "stamina_pct"]


def player_board(silver_rows: DataFrame) -> DataFrame:
    """Each player's latest sample in each game; of samples at one time, that of the greatest play id."""
    latest = F.max(F.struct(*BOARD_COLUMNS[2:])).alias("latest")
    return silver_rows.where(F.col("timestamp").isNotNull()).groupBy("game_id", "player_id").agg(latest).select("game_id", "player_id", "latest.*")


def top_speed_leaderboard(silver: DataFrame, k: int = 10) -> DataFrame:
    per_player = (
        silver.where((F.col("play_status") == LIVE) & F.col("player_id").isNotNull())
        .groupBy("position", "player_id")
        .agg(F.max("speed_mph").alias("max_speed_mph"))
    )
    ranked = top_k_per_group(
        per_player, ["position"], [F.col("max_speed_mph").desc_nulls_last(), F.col("player_id").asc()], k
    )
    return ranked.select("position", "rank", "player_id", "max_speed_mph")


def team_speed_profile(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("play_status") == LIVE)
        .groupBy("team", "position")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct("player_id").alias("players"),
            mean_rounded(F.col("speed_mph"), 2).alias("avg_speed_mph"),
            F.max("speed_mph").alias("max_speed_mph"),
        )
    )


def live_vs_huddle_workload(silver: DataFrame) -> DataFrame:
    return silver.groupBy("player_id", "game_id", "play_status").agg(
        F.count(F.lit(1)).alias("samples"),
        mean_rounded(F.col("speed_mph"), 2).alias("avg_speed_mph"),
        F.round(F.avg("heart_rate_bpm"), 0).alias("avg_heart_rate"),
        F.max("heart_rate_bpm").alias("peak_heart_rate"),
    )


def approx_speed_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50 / p90 / p99 of live speed per position from a fixed-size sketch."""
    q = (
        silver.where((F.col("play_status") == LIVE) & F.col("speed_mph").isNotNull())
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("samples"),
             F.percentile_approx("speed_mph", [0.5, 0.9, 0.99], accuracy).alias("q"))
    )
    return q.select("position", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_distinct_players(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players and plays per game from HyperLogLog++ sketches (fixed memory per game)."""
    return (
        silver.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.approx_count_distinct("player_id", rsd).cast("double").alias("players_estimate"),
            F.approx_count_distinct("play_id", rsd).cast("double").alias("plays_estimate"),
        )
    )


def player_distance_covered(silver: DataFrame) -> DataFrame:
    """Distance between consecutive positions of a player within each play.

    ``lag`` over (game, play, player) ordered by time: one shuffle on the three
    keys, one sort; the step counts as live when both samples are live.
    """
    located = silver.where(F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull()).select(
        "game_id", "play_id", "player_id", "timestamp", "x_coord", "y_coord", "play_status"
    )
    w = Window.partitionBy("game_id", "play_id", "player_id").orderBy("timestamp")
    steps = located.select(
        "game_id", "player_id",
        planar_distance(F.col("x_coord"), F.col("y_coord"), F.lag("x_coord").over(w), F.lag("y_coord").over(w))
        .alias("step"),
        ((F.col("play_status") == LIVE) & (F.lag("play_status").over(w) == LIVE)).alias("live"),
    )
    return steps.groupBy("player_id", "game_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance_yards"),
        F.coalesce(F.sum(F.when(F.col("live"), F.col("step"))), F.lit(0.0)).alias("live_distance_yards"),
    )


# -- timing and sensor coverage ----------------------------------------------------

def _agreed_status(col: str = "play_status", nulls_disagree: bool = False) -> Column:
    """The value all rows of a group share (min == max needs no distinct pass)."""
    agree = F.min(col) == F.max(col)
    if nulls_disagree:
        agree = agree & (F.count(col) == F.count(F.lit(1)))
    return F.when(agree, F.min(col))


def play_duration_summary(silver: DataFrame) -> DataFrame:
    """Start, end, frames, samples and players of each play.

    Times are counted per frame first, and players and statuses as distinct rows, a
    few dozen a play.  Counting both in one aggregation would sort every sample three
    times over, in memory that grows with the samples of a task.
    """
    play = ["game_id", "play_id"]
    timing = silver.groupBy(*play, "timestamp").agg(F.count(F.lit(1)).alias("n")).groupBy(*play).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count("timestamp").alias("frames"),
        F.sum("n").alias("samples"),
    )
    tracked = silver.select(*play, "player_id", "play_status").distinct().groupBy(*play).agg(
        _agreed_status().alias("play_status"),
        F.count_distinct("player_id").alias("players"),
    )
    t, p = timing.alias("t"), tracked.alias("p")
    same_play = F.col("t.game_id").eqNullSafe(F.col("p.game_id")) & F.col("t.play_id").eqNullSafe(F.col("p.play_id"))
    return t.join(p, same_play).select(
        "t.game_id", "t.play_id", "play_status", "first_time", "last_time",
        (_millis(F.col("last_time")) - _millis(F.col("first_time"))).alias("duration_ms"),
        "frames", "samples", "players",
    )


def frame_player_counts(silver: DataFrame, expected: int = 22) -> DataFrame:
    return (
        silver.groupBy("game_id", "play_id", "timestamp")
        .agg(F.count_distinct("player_id").alias("players"))
        .where(F.col("players") != expected)
    )


def sensor_gaps(silver: DataFrame, max_gap_ms: int = 1500) -> DataFrame:
    w = Window.partitionBy("game_id", "play_id", "player_id").orderBy("timestamp")
    pairs = silver.select(
        "game_id", "play_id", "player_id",
        F.lag("timestamp").over(w).alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
    )
    gaps = pairs.select(
        "game_id", "play_id", "player_id", "gap_start", "gap_end",
        (_millis(F.col("gap_end")) - _millis(F.col("gap_start"))).alias("gap_ms"),
    )
    return gaps.where(F.col("gap_ms") > max_gap_ms)


def frame_alignment(silver: DataFrame) -> DataFrame:
    """Samples whose timestamp no other sample of the play shares.

    Per play, distinct timestamps with their sample count are ordered once; a
    lone timestamp's gap is the distance to the nearest other timestamp of the
    play (the previous or next distinct one).  A lone timestamp has exactly one
    sample, so its player comes out of the same aggregation.
    """
    per_ts = silver.groupBy("game_id", "play_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.min("player_id").alias("player_id")
    )
    w = Window.partitionBy("game_id", "play_id").orderBy("timestamp")
    ms = _millis(F.col("timestamp"))
    around = per_ts.select(
        "game_id", "play_id", "player_id", "timestamp", "n",
        (ms - _millis(F.lag("timestamp").over(w))).alias("before"),
        (_millis(F.lead("timestamp").over(w)) - ms).alias("after"),
    ).where(F.col("n") == 1)
    return around.select(
        "game_id", "play_id", "player_id", "timestamp",
        F.when(F.col("before").isNull(), F.col("after"))
        .when(F.col("after").isNull(), F.col("before"))
        .otherwise(F.least("before", "after")).alias("gap_ms"),
    )


# -- tracking against the dimensions ---------------------------------------------------

def orphan_tracking_plays(silver: DataFrame, plays: DataFrame) -> DataFrame:
    listed = plays.select("game_id", "play_id").distinct()
    tracked = (
        silver.where(F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
        .groupBy("game_id", "play_id")
        .agg(_agreed_status(nulls_disagree=True).alias("play_status"), F.count(F.lit(1)).alias("samples"))
    )
    return tracked.join(listed, ["game_id", "play_id"], "left_anti")


def unknown_tracked_players(silver: DataFrame, players: DataFrame) -> DataFrame:
    known = players.select("player_sk").distinct()
    per_player = (
        silver.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("samples"), F.count_distinct("game_id").alias("games"))
    )
    return per_player.join(known, md5_key(F.col("player_id")) == known["player_sk"], "left_anti")


def play_coverage_report(silver: DataFrame, plays: DataFrame) -> DataFrame:
    listed = plays.select("game_id", "play_id").distinct().select(
        "game_id", "play_id", F.lit(True).alias("listed"), F.lit(False).alias("tracked"))
    tracked = (
        silver.where((F.col("play_status") == LIVE) & F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
        .select("game_id", "play_id").distinct()
        .select("game_id", "play_id", F.lit(False).alias("listed"), F.lit(True).alias("tracked"))
    )
    both = (
        listed.unionByName(tracked)
        .groupBy("game_id", "play_id")
        .agg(F.max("listed").alias("listed"), F.max("tracked").alias("tracked"))
    )
    return both.groupBy("game_id").agg(
        F.count_if("listed").alias("plays_listed"),
        F.count_if("tracked").alias("plays_tracked"),
        F.count_if(F.col("listed") & F.col("tracked")).alias("plays_both"),
    )


def game_summary(silver: DataFrame, games: DataFrame) -> DataFrame:
    teams = games.groupBy("game_id").agg(F.min("home_team").alias("home_team"), F.min("away_team").alias("away_team"))
    per_game = (
        silver.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct(F.when(F.col("play_status") == LIVE, F.col("play_id"))).alias("live_plays"),
            F.count_distinct(F.when(F.col("play_status") == HUDDLE, F.col("play_id"))).alias("huddles"),
            F.count_distinct("player_id").alias("players"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    return per_game.join(teams, "game_id", "left")


def game_conditions_speed(silver: DataFrame, games: DataFrame) -> DataFrame:
    """Live speed by surface and weather; each game counts once per condition pair.

    Samples are first reduced to per-game sums (partial aggregation), then
    joined to the distinct condition pairs of each game.
    """
    conditions = games.select("game_id", "turf_type", "weather_conditions").distinct()
    per_game = (
        silver.where((F.col("play_status") == LIVE) & F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("speed_mph").alias("n_speed"),
            F.sum(exact_value(F.col("speed_mph"))).alias("sum_speed"),
            F.max("speed_mph").alias("max_speed"),
        )
    )
    return (
        per_game.join(conditions, "game_id")
        .groupBy("turf_type", "weather_conditions")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.sum("n").alias("samples"),
            F.round(F.sum("sum_speed") / F.sum("n_speed"), 2).cast("double").alias("avg_speed_mph"),
            F.max("max_speed").alias("max_speed_mph"),
        )
    )


# Equivalent SQL (DuckDB) for the reports SQL can state exactly.
_AVG2 = sql_round_half_up("avg(separation_yards)", 2)
_SPEED2 = sql_exact_mean_rounded("speed_mph", 2)
_MS = "epoch_ms"

RECEIVER_SEPARATION_PROFILE_SQL = (
    SILVER_CTE + FACT_CTE + " SELECT offensive_player_sk, game_id, count(*) AS frames, count(DISTINCT play_id) "
    "AS plays, " + _AVG2 + " AS avg_separation_yards, min(separation_yards) AS min_separation_yards, "
    "max(separation_yards) AS max_separation_yards FROM fact GROUP BY ALL"
)
DEFENDER_COVERAGE_PROFILE_SQL = (
    SILVER_CTE + FACT_CTE + " SELECT defensive_player_sk, count(*) AS frames, count(DISTINCT offensive_player_sk) "
    "AS receivers, count(DISTINCT play_sk) AS plays, count(DISTINCT game_id) AS games, " + _AVG2
    + " AS avg_separation_yards FROM fact GROUP BY ALL"
)
CLOSEST_APPROACH_PER_PLAY_SQL = (
    SILVER_CTE + FACT_CTE + " SELECT game_id, play_id, offensive_player_sk, separation_yards AS "
    "min_separation_yards, \"timestamp\" AS at_time, defensive_player_sk FROM (SELECT *, row_number() OVER "
    "(PARTITION BY game_id, play_id, offensive_player_sk ORDER BY separation_yards, \"timestamp\", "
    "defensive_player_sk) AS rn FROM fact WHERE separation_yards IS NOT NULL) WHERE rn = 1"
)
TOP_SPEED_LEADERBOARD_SQL = (
    SILVER_CTE + " SELECT position, rank, player_id, max_speed_mph FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY position ORDER BY max_speed_mph DESC NULLS LAST, player_id) AS INTEGER) AS rank FROM "
    "(SELECT position, player_id, max(speed_mph) AS max_speed_mph FROM silver WHERE play_status = 'ACTIVO' "
    "AND player_id IS NOT NULL GROUP BY ALL)) WHERE rank <= 10"
)
TEAM_SPEED_PROFILE_SQL = (
    SILVER_CTE + " SELECT team, position, count(*) AS samples, count(DISTINCT player_id) AS players, " + _SPEED2
    + " AS avg_speed_mph, max(speed_mph) AS max_speed_mph FROM silver WHERE play_status = 'ACTIVO' GROUP BY ALL"
)
LIVE_VS_HUDDLE_WORKLOAD_SQL = (
    SILVER_CTE + " SELECT player_id, game_id, play_status, count(*) AS samples, " + _SPEED2
    + " AS avg_speed_mph, " + sql_round_half_up("avg(heart_rate_bpm)", 0) + " AS avg_heart_rate, "
    "max(heart_rate_bpm) AS peak_heart_rate FROM silver GROUP BY ALL"
)
PLAY_DURATION_SUMMARY_SQL = (
    SILVER_CTE + " SELECT game_id, play_id, CASE WHEN min(play_status) = max(play_status) THEN min(play_status) END "
    "AS play_status, min(\"timestamp\") AS first_time, max(\"timestamp\") AS last_time, "
    "epoch_ms(max(\"timestamp\")) - epoch_ms(min(\"timestamp\")) AS duration_ms, "
    "count(DISTINCT \"timestamp\") AS frames, count(*) AS samples, count(DISTINCT player_id) AS players "
    "FROM silver GROUP BY ALL"
)
FRAME_PLAYER_COUNTS_SQL = (
    SILVER_CTE + " SELECT game_id, play_id, \"timestamp\", count(DISTINCT player_id) AS players FROM silver "
    "GROUP BY ALL HAVING count(DISTINCT player_id) <> 22"
)
SENSOR_GAPS_SQL = (
    SILVER_CTE + " SELECT game_id, play_id, player_id, gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) "
    "AS gap_ms FROM (SELECT game_id, play_id, player_id, lag(\"timestamp\") OVER (PARTITION BY game_id, play_id, "
    "player_id ORDER BY \"timestamp\") AS gap_start, \"timestamp\" AS gap_end FROM silver) "
    "WHERE epoch_ms(gap_end) - epoch_ms(gap_start) > 1500"
)
PLAYER_DISTANCE_COVERED_SQL = (
    SILVER_CTE + ", steps AS (SELECT game_id, player_id, sqrt((x_coord - lag(x_coord) OVER w) * (x_coord - lag(x_coord) OVER w) + "
    "(y_coord - lag(y_coord) OVER w) * (y_coord - lag(y_coord) OVER w)) AS step, play_status = 'ACTIVO' AND lag(play_status) OVER w = 'ACTIVO' "
    "AS live FROM silver WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL WINDOW w AS (PARTITION BY game_id, "
    "play_id, player_id ORDER BY \"timestamp\")) SELECT player_id, game_id, count(*) AS samples, "
    "coalesce(sum(step), 0.0) AS distance_yards, coalesce(sum(CASE WHEN live THEN step END), 0.0) AS "
    "live_distance_yards FROM steps GROUP BY ALL"
)
ORPHAN_TRACKING_PLAYS_SQL = (
    SILVER_CTE + ", dim_play AS (" + DIM_PLAY_SQL + ") SELECT game_id, play_id, CASE WHEN min(play_status) = "
    "max(play_status) AND count(play_status) = count(*) THEN min(play_status) END AS play_status, count(*) AS "
    "samples FROM silver s WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_play "
    "d WHERE d.game_id = s.game_id AND d.play_id = s.play_id) GROUP BY ALL"
)
UNKNOWN_TRACKED_PLAYERS_SQL = (
    SILVER_CTE + ", dim_player AS (" + DIM_PLAYER_SQL + ") SELECT player_id, count(*) AS samples, "
    "count(DISTINCT game_id) AS games FROM silver WHERE player_id IS NOT NULL AND md5(player_id) NOT IN "
    "(SELECT player_sk FROM dim_player) GROUP BY ALL"
)
PLAY_COVERAGE_REPORT_SQL = (
    SILVER_CTE + ", dim_play AS (" + DIM_PLAY_SQL + "), listed AS (SELECT DISTINCT game_id, play_id FROM dim_play), "
    "tracked AS (SELECT DISTINCT game_id, play_id FROM silver WHERE play_status = 'ACTIVO' AND game_id IS NOT NULL "
    "AND play_id IS NOT NULL), alls AS (SELECT game_id, play_id FROM listed UNION SELECT game_id, play_id FROM "
    "tracked) SELECT a.game_id, count(l.play_id) AS plays_listed, count(t.play_id) AS plays_tracked, "
    "count(CASE WHEN l.play_id IS NOT NULL AND t.play_id IS NOT NULL THEN 1 END) AS plays_both FROM alls a "
    "LEFT JOIN listed l ON a.game_id IS NOT DISTINCT FROM l.game_id AND a.play_id = l.play_id "
    "LEFT JOIN tracked t ON a.game_id IS NOT DISTINCT FROM t.game_id AND a.play_id = t.play_id GROUP BY a.game_id"
)
GAME_SUMMARY_SQL = (
    SILVER_CTE + ", dim_game AS (" + DIM_GAME_SQL + ") SELECT s.*, g.home_team, g.away_team FROM (SELECT game_id, "
    "count(*) AS samples, count(DISTINCT CASE WHEN play_status = 'ACTIVO' THEN play_id END) AS live_plays, "
    "count(DISTINCT CASE WHEN play_status = 'HUDDLE' THEN play_id END) AS huddles, count(DISTINCT player_id) AS "
    "players, min(\"timestamp\") AS first_time, max(\"timestamp\") AS last_time FROM silver WHERE game_id IS "
    "NOT NULL GROUP BY game_id) s LEFT JOIN (SELECT game_id, min(home_team) AS home_team, min(away_team) AS "
    "away_team FROM dim_game GROUP BY game_id) g ON s.game_id = g.game_id"
)
GAME_CONDITIONS_SPEED_SQL = (
    SILVER_CTE + ", dim_game AS (" + DIM_GAME_SQL + ") SELECT c.turf_type, c.weather_conditions, "
    "count(DISTINCT s.game_id) AS games, count(*) AS samples, " + _SPEED2 + " AS avg_speed_mph, max(speed_mph) "
    "AS max_speed_mph FROM silver s JOIN (SELECT DISTINCT game_id, turf_type, weather_conditions FROM dim_game) c "
    "ON s.game_id = c.game_id WHERE s.play_status = 'ACTIVO' GROUP BY ALL"
)


# Speed bands in miles per hour (lower bounds): walking, jogging, running, sprinting.
SPEED_BANDS = [("walk", 0.0), ("jog", 4.0), ("run", 10.0), ("sprint", 16.0)]


def player_speed_bands(silver: DataFrame) -> DataFrame:
    """Time and samples per speed band for each player and game.

    Each step between consecutive samples of a player within a play lasts
    until the next sample and is credited to the band of its starting speed
    (``lead`` over (game, play, player) ordered by time, then one grouped
    aggregation).  The last sample of a play adds no time.
    """
    w = Window.partitionBy("game_id", "play_id", "player_id").orderBy("timestamp")
    band = None
    for name, low in reversed(SPEED_BANDS):
        cond = F.col("speed_mph") >= low
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    steps = silver.where(F.col("timestamp").isNotNull()).select(
        "player_id", "game_id", band.alias("band"),
        (_millis(F.lead("timestamp").over(w)) - _millis(F.col("timestamp"))).alias("step_ms"),
    )
    aggs = []
    for name, _ in SPEED_BANDS:
        aggs.append(F.count_if(F.col("band") == name).alias(f"{name}_samples"))
        aggs.append(F.coalesce(F.sum(F.when(F.col("band") == name, F.col("step_ms"))), F.lit(0)).cast("bigint")
                    .alias(f"{name}_ms"))
    return steps.groupBy("player_id", "game_id").agg(F.count(F.lit(1)).alias("samples"), *aggs)


def _finite(value: Column) -> Column:
    return F.abs(value) < float("inf")  # NaN sorts above infinity


def receiver_route_depth(silver: DataFrame) -> DataFrame:
    """Greatest downfield and sideways travel of each receiver in a live play, from the player's first sample of it."""
    live = silver.where(
        (F.col("position") == "WR") & (F.col("play_status") == "ACTIVO") & F.col("timestamp").isNotNull()
        & _finite(F.col("x_coord")) & _finite(F.col("y_coord"))
    )
    start = F.min(F.struct("timestamp", "x_coord", "y_coord"))
    return live.groupBy("game_id", "play_id", "player_id").agg(
        F.count(F.lit(1)).alias("samples"),
        (F.max("x_coord") - start["x_coord"]).alias("depth_yards"),
        F.greatest(F.max("y_coord") - start["y_coord"], start["y_coord"] - F.min("y_coord")).alias("lateral_yards"),
    )


def defender_closing_speed(fact: DataFrame) -> DataFrame:
    """How fast the nearest defender closes in on each receiver in each play; negative while the gap grows.

    Consecutive frames count when both have the same nearest defender.
    """
    w = Window.partitionBy("game_id", "play_id", "offensive_player_sk").orderBy("timestamp")
    later = F.lead(F.struct("timestamp", "separation_yards", "defensive_player_sk")).over(w)
    keys = ["game_id", "play_id", "offensive_player_sk", "defensive_player_sk"]
    steps = fact.where(_finite(F.col("separation_yards"))).withColumn("later", later).where(
        F.col("later").isNotNull() & F.col("later.defensive_player_sk").eqNullSafe(F.col("defensive_player_sk"))
    ).select(
        *keys, (F.col("separation_yards") - F.col("later.separation_yards")).alias("closed"),
        ((_millis(F.col("later.timestamp")) - _millis(F.col("timestamp"))) / 1000.0).alias("seconds"),
    )
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.round(F.sum("closed") / F.sum("seconds"), 2).alias("avg_closing_yards_per_s"),
        F.round(F.max(F.col("closed") / F.col("seconds")), 2).alias("max_closing_yards_per_s"),
    )


FRAME_ALIGNMENT_SQL = (
    SILVER_CTE + ", per_ts AS (SELECT game_id, play_id, \"timestamp\", count(*) AS n, min(player_id) AS player_id "
    "FROM silver GROUP BY ALL), around AS (SELECT *, epoch_ms(\"timestamp\") - epoch_ms(lag(\"timestamp\") OVER w) "
    "AS before, epoch_ms(lead(\"timestamp\") OVER w) - epoch_ms(\"timestamp\") AS after FROM per_ts WINDOW w AS "
    "(PARTITION BY game_id, play_id ORDER BY \"timestamp\" NULLS FIRST)) SELECT game_id, play_id, player_id, "
    "\"timestamp\", CASE WHEN before IS NULL THEN after WHEN after IS NULL THEN before ELSE least(before, after) END "
    "AS gap_ms FROM around WHERE n = 1"
)
PLAYER_SPEED_BANDS_SQL = (
    SILVER_CTE + ", steps AS (SELECT player_id, game_id, CASE WHEN speed_mph >= 16.0 THEN 'sprint' WHEN "
    "speed_mph >= 10.0 THEN 'run' WHEN speed_mph >= 4.0 THEN 'jog' WHEN speed_mph >= 0.0 THEN 'walk' END AS band, "
    "epoch_ms(lead(\"timestamp\") OVER (PARTITION BY game_id, play_id, player_id ORDER BY \"timestamp\")) - "
    "epoch_ms(\"timestamp\") AS step_ms FROM silver WHERE \"timestamp\" IS NOT NULL) SELECT player_id, game_id, "
    "count(*) AS samples, "
    + ", ".join(
        f"count(*) FILTER (WHERE band = '{b}') AS {b}_samples, "
        f"CAST(coalesce(sum(step_ms) FILTER (WHERE band = '{b}'), 0) AS BIGINT) AS {b}_ms"
        for b, _ in SPEED_BANDS
    )
    + " FROM steps GROUP BY ALL"
)
RECEIVER_ROUTE_DEPTH_SQL = (
    SILVER_CTE + ", live AS (SELECT *, first_value(x_coord) OVER w AS x0, first_value(y_coord) OVER w AS y0 FROM silver "
    "WHERE position = 'WR' AND play_status = 'ACTIVO' AND \"timestamp\" IS NOT NULL AND isfinite(x_coord) AND isfinite(y_coord) "
    "WINDOW w AS (PARTITION BY game_id, play_id, player_id ORDER BY \"timestamp\")) SELECT game_id, play_id, player_id, "
    "count(*) AS samples, max(x_coord - x0) AS depth_yards, max(abs(y_coord - y0)) AS lateral_yards FROM live GROUP BY ALL"
)
DEFENDER_CLOSING_SPEED_SQL = (
    SILVER_CTE + FACT_CTE + ", steps AS (SELECT *, lead(defensive_player_sk) OVER w AS next_defender, separation_yards - "
    "lead(separation_yards) OVER w AS closed, (epoch_ms(lead(\"timestamp\") OVER w) - epoch_ms(\"timestamp\")) / 1000.0 AS seconds "
    "FROM fact WHERE isfinite(separation_yards) WINDOW w AS (PARTITION BY game_id, play_id, offensive_player_sk ORDER BY "
    "\"timestamp\")), speeds AS (SELECT game_id, play_id, offensive_player_sk, defensive_player_sk, count(*) AS pairs, "
    "sum(closed) / sum(seconds) AS mean_speed, max(closed / seconds) AS top_speed FROM steps WHERE seconds IS NOT NULL AND "
    "next_defender IS NOT DISTINCT FROM defensive_player_sk GROUP BY ALL) SELECT game_id, play_id, offensive_player_sk, "
    "defensive_player_sk, pairs, " + sql_round_half_up("mean_speed", 2) + " AS avg_closing_yards_per_s, "
    + sql_round_half_up("top_speed", 2) + " AS max_closing_yards_per_s FROM speeds"
)

PLAYER_BOARD_SQL = (
    SILVER_CTE + " SELECT " + ", ".join(f'"{c}"' for c in BOARD_COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id "
    "ORDER BY \"timestamp\" DESC, play_id DESC NULLS LAST) AS place FROM silver WHERE \"timestamp\" IS NOT NULL) WHERE place = 1"
)
