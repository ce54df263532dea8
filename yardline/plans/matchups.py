"""Matchup rankings over the star schema (fact + player and play dimensions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number, top_k_per_group
from ..functions.text import WHITE_SPACE
from .dimensions import DIM_PLAY_SQL, DIM_PLAYER_SQL
from .facts import FACT_CTE, FACT_SEPARATION_WHOLE_SECONDS_SQL
from .silver import SILVER_CTE, sql_round_half_up


def _avg2(c: str) -> F.Column:
    return F.round(F.avg(c), 2)


def joined_matchups(fact: DataFrame, players: DataFrame, plays: DataFrame, down: int | None = None
                    ) -> DataFrame:
    """Fact rows joined to the receiver, the defender and the play (inner joins).

    Repeated dimension rows repeat joined rows, as in a plain star join.
    """
    dims = players.select("player_sk", "full_name", "team")
    receivers = dims.select(F.col("player_sk").alias("offensive_player_sk"),
                            F.col("full_name").alias("receiver"), "team")
    defenders = dims.select(F.col("player_sk").alias("defensive_player_sk"), F.col("full_name").alias("defender"))
    play_rows = plays.select("play_sk", "down")
    if down is not None:
        play_rows = play_rows.where(F.col("down") == down)
    play_rows = play_rows.select("play_sk")
    return (
        fact.select("play_sk", "offensive_player_sk", "defensive_player_sk", "separation_yards")
        .join(receivers, "offensive_player_sk")
        .join(defenders, "defensive_player_sk")
        .join(play_rows, "play_sk")
    )


def matchup_groups(joined: DataFrame) -> DataFrame:
    """Mean separation and distinct plays per receiver name, team and defender name."""
    return joined.groupBy("receiver", "team", "defender").agg(
        _avg2("separation_yards").alias("avg_separation_yards"),
        F.count_distinct("play_sk").alias("plays_analyzed"),
    )


def _leaderboard_order():
    return [F.col("avg_separation_yards").desc_nulls_last(), F.col("receiver").asc(), F.col("team").asc(),
            F.col("defender").asc()]


def matchup_leaderboard(fact: DataFrame, players: DataFrame, plays: DataFrame, k: int = 10,
                        down: int | None = None, min_plays: int | None = None) -> DataFrame:
    """The k matchups with the largest mean separation (a top-k, not a full sort)."""
    groups = matchup_groups(joined_matchups(fact, players, plays, down))
    if min_plays is not None:
        groups = groups.where(F.col("plays_analyzed") >= min_plays)
    return groups.orderBy(*_leaderboard_order()).limit(k)


def top_matchups_per_team(fact: DataFrame, players: DataFrame, plays: DataFrame, k: int = 3) -> DataFrame:
    groups = matchup_groups(joined_matchups(fact, players, plays))
    ranked = top_k_per_group(
        groups, ["team"],
        [F.col("avg_separation_yards").desc_nulls_last(), F.col("receiver").asc(), F.col("defender").asc()], k,
    )
    return ranked.select("team", "rank", "receiver", "defender", "avg_separation_yards", "plays_analyzed")


def matchups_by_id(fact: DataFrame, plays: DataFrame) -> DataFrame:
    """Complete ranking by player keys; each fact row counts once.

    The play dimension only filters here (a semi join on distinct keys), so
    repeated play rows cannot multiply facts.
    """
    known = plays.select("play_sk").distinct()
    groups = (
        fact.join(known, "play_sk", "left_semi")
        .groupBy("offensive_player_sk", "defensive_player_sk")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            _avg2("separation_yards").alias("avg_separation_yards"),
            F.min("separation_yards").alias("min_separation_yards"),
            F.count_distinct("play_sk").alias("plays_analyzed"),
        )
    )
    return global_row_number(groups, "avg_separation_yards", True, ["offensive_player_sk", "defensive_player_sk"])


def separation_by_play_attribute(fact: DataFrame, plays: DataFrame, attribute, name: str) -> DataFrame:
    """Fact rows grouped by an attribute of their play.

    A fact row counts once per distinct attribute value among its play's rows;
    plays without a dimension row are left out.
    """
    values = plays.select("play_sk", attribute.alias(name)).distinct()
    values = values
    return (
        fact.select("play_sk", "separation_yards")
        .join(values, "play_sk")
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_distinct("play_sk").alias("plays"),
            _avg2("separation_yards").alias("avg_separation_yards"),
        )
    )


# Equivalent SQL (DuckDB) for the matchup products.
_STAR_CTE = (
    SILVER_CTE + FACT_CTE
    + ", dim_player AS (" + DIM_PLAYER_SQL + "), dim_play AS (" + DIM_PLAY_SQL + "), "
    "joined AS (SELECT po.full_name AS receiver, po.team AS team, pd.full_name AS defender, f.separation_yards, "
    "f.play_sk, pl.down FROM fact f JOIN dim_player po ON f.offensive_player_sk = po.player_sk "
    "JOIN dim_player pd ON f.defensive_player_sk = pd.player_sk JOIN dim_play pl ON f.play_sk = pl.play_sk)"
)
_GROUPS = (
    "SELECT receiver, team, defender, " + sql_round_half_up("avg(separation_yards)", 2)
    + " AS avg_separation_yards, count(DISTINCT play_sk) AS plays_analyzed FROM joined "
)
_TOP10 = " ORDER BY avg_separation_yards DESC NULLS LAST, receiver, team, defender LIMIT 10"

MATCHUP_LEADERBOARD_SQL = _STAR_CTE + " " + _GROUPS + "GROUP BY receiver, team, defender" + _TOP10
MATCHUP_LEADERBOARD_WHOLE_SECONDS_SQL = (
    "WITH fact AS (" + FACT_SEPARATION_WHOLE_SECONDS_SQL + "), dim_player AS (" + DIM_PLAYER_SQL + "), dim_play AS ("
    + DIM_PLAY_SQL + "), joined AS (SELECT po.full_name AS receiver, po.team AS team, pd.full_name AS defender, "
    "f.separation_yards, f.play_sk FROM fact f JOIN dim_player po ON f.offensive_player_sk = po.player_sk "
    "JOIN dim_player pd ON f.defensive_player_sk = pd.player_sk JOIN dim_play pl ON f.play_sk = pl.play_sk) "
    + _GROUPS + "GROUP BY receiver, team, defender" + _TOP10
)
MATCHUP_THIRD_DOWN_SQL = (
    _STAR_CTE + " SELECT * FROM (" + _GROUPS + "WHERE down = 3 GROUP BY receiver, team, defender) "
    "WHERE plays_analyzed >= 3" + _TOP10
)
TOP_MATCHUPS_PER_TEAM_SQL = (
    _STAR_CTE + ", g AS (" + _GROUPS + "GROUP BY receiver, team, defender) "
    "SELECT team, rank, receiver, defender, avg_separation_yards, plays_analyzed FROM (SELECT *, CAST(row_number() "
    "OVER (PARTITION BY team ORDER BY avg_separation_yards DESC NULLS LAST, receiver, defender) AS INTEGER) AS rank "
    "FROM g) WHERE rank <= 3"
)
MATCHUP_LEADERBOARD_BY_ID_SQL = (
    SILVER_CTE + FACT_CTE + ", dim_play AS (" + DIM_PLAY_SQL + "), g AS (SELECT offensive_player_sk, "
    "defensive_player_sk, count(*) AS frames, " + sql_round_half_up("avg(separation_yards)", 2)
    + " AS avg_separation_yards, min(separation_yards) AS min_separation_yards, count(DISTINCT play_sk) AS "
    "plays_analyzed FROM fact WHERE play_sk IN (SELECT play_sk FROM dim_play) GROUP BY ALL) "
    "SELECT *, CAST(row_number() OVER (ORDER BY avg_separation_yards DESC NULLS LAST, offensive_player_sk, "
    "defensive_player_sk) AS INTEGER) AS rank FROM g"
)
SEPARATION_BY_DOWN_SQL = (
    SILVER_CTE + FACT_CTE + ", dim_play AS (" + DIM_PLAY_SQL + ") SELECT d.down, count(*) AS frames, "
    "count(DISTINCT f.play_sk) AS plays, " + sql_round_half_up("avg(f.separation_yards)", 2)
    + " AS avg_separation_yards FROM fact f JOIN (SELECT DISTINCT play_sk, down FROM dim_play) d "
    "ON f.play_sk = d.play_sk GROUP BY d.down"
)
SEPARATION_BY_COVERAGE_SQL = (
    SILVER_CTE + FACT_CTE + ", dim_play AS (" + DIM_PLAY_SQL + ") SELECT d.coverage, count(*) AS frames, "
    "count(DISTINCT f.play_sk) AS plays, " + sql_round_half_up("avg(f.separation_yards)", 2)
    + " AS avg_separation_yards FROM fact f JOIN (SELECT DISTINCT play_sk, lower(trim(expected_coverage, '" + WHITE_SPACE + "')) AS "
    "coverage FROM dim_play) d ON f.play_sk = d.play_sk GROUP BY d.coverage"
)
