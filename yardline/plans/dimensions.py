"""Game, play and player dimensions from the spreadsheet exports.

Sheets arrive as text.  Numeric cells are typed with ``strict_int`` (bad text
becomes null instead of failing the job), rows failing a drop rule are removed
and warn rules are only counted.  Nothing is deduplicated: repeated and
conflicting sheet rows all reach the dimension, as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import md5_key, strict_int
from ..operators.quality import GAME_RULES, PLAY_RULES, PLAYER_RULES, apply_drop_rules, rule_failures


def typed_games(sheet: DataFrame) -> DataFrame:
    return sheet.select(
        "game_id",
        strict_int(F.col("season")).alias("season"),
        strict_int(F.col("week")).alias("week"),
        "home_team",
        "away_team",
        "stadium",
        "turf_type",
        "weather_conditions",
        strict_int(F.col("temperature_f")).alias("temperature_f"),
    )


def typed_plays(sheet: DataFrame) -> DataFrame:
    return sheet.select(
        "play_id",
        "game_id",
        strict_int(F.col("quarter")).alias("quarter"),
        strict_int(F.col("down")).alias("down"),
        strict_int(F.col("distance_to_first")).alias("distance_to_first"),
        "expected_coverage",
        "play_result",
    )


def typed_players(sheet: DataFrame) -> DataFrame:
    return sheet.select(
        "player_sk",
        "full_name",
        "team",
        "position",
        strict_int(F.col("height_in")).alias("height_in"),
        strict_int(F.col("weight_lbs")).alias("weight_lbs"),
        "college",
        strict_int(F.col("draft_year")).alias("draft_year"),
    )


def dim_game(sheet: DataFrame) -> DataFrame:
    """Game dimension: ``game_sk`` = MD5(game_id), typed season, week, temperature."""
    valid = apply_drop_rules(typed_games(sheet), GAME_RULES)
    return valid.select(md5_key(F.col("game_id")).alias("game_sk"), *typed_games(sheet).columns)


def dim_play(sheet: DataFrame) -> DataFrame:
    """Play dimension: ``play_sk`` = MD5(game_id || '||' || play_id), typed quarter, down, distance."""
    valid = apply_drop_rules(typed_plays(sheet), PLAY_RULES)
    return valid.select(md5_key(F.col("game_id"), F.col("play_id")).alias("play_sk"), *typed_plays(sheet).columns)


def dim_player(sheet: DataFrame) -> DataFrame:
    """Player dimension: the natural id is tested, then hashed into ``player_sk``."""
    valid = apply_drop_rules(typed_players(sheet), PLAYER_RULES)
    return valid.select(
        md5_key(F.col("player_sk")).alias("player_sk"),
        "full_name", "team", "position", "height_in", "weight_lbs", "college", "draft_year",
    )


def sheet_rule_failures(games: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """Failure counts of every sheet rule over all typed sheet rows, before any drop."""
    return (
        rule_failures(typed_games(games), "game", GAME_RULES)
        .unionByName(rule_failures(typed_plays(plays), "play", PLAY_RULES))
        .unionByName(rule_failures(typed_players(players), "player", PLAYER_RULES))
    )


def key_conflicts(games: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """Natural keys held by more than one sheet row: rows and distinct full rows."""

    def conflicts(sheet: DataFrame, name: str, key) -> DataFrame:
        full = F.struct(*[F.col(c) for c in sheet.columns])
        return (
            sheet.select(key.alias("natural_key"), full.alias("_row"))
            .where(F.col("natural_key").isNotNull())
            .groupBy("natural_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("versions"))
            .where("rows > 1")
            .select(F.lit(name).alias("sheet"), "natural_key", "rows", "versions")
        )

    return (
        conflicts(games, "game", F.col("game_id"))
        .unionByName(conflicts(plays, "play", F.concat(F.col("game_id"), F.lit("||"), F.col("play_id"))))
        .unionByName(conflicts(players, "player", F.col("player_sk")))
    )


# Equivalent SQL (DuckDB) over the sheets.


def _sql_int(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"


TYPED_GAMES_SQL = (
    "SELECT game_id, " + _sql_int("season") + " AS season, " + _sql_int("week") + " AS week, home_team, away_team, "
    "stadium, turf_type, weather_conditions, " + _sql_int("temperature_f") + " AS temperature_f FROM game_schedule"
)
TYPED_PLAYS_SQL = (
    "SELECT play_id, game_id, " + _sql_int("quarter") + " AS quarter, " + _sql_int("down") + " AS down, "
    + _sql_int("distance_to_first") + " AS distance_to_first, expected_coverage, play_result FROM play_calls"
)
TYPED_PLAYERS_SQL = (
    "SELECT player_sk, full_name, team, position, " + _sql_int("height_in") + " AS height_in, "
    + _sql_int("weight_lbs") + " AS weight_lbs, college, " + _sql_int("draft_year") + " AS draft_year FROM player_roster"
)

DIM_GAME_SQL = (
    "SELECT md5(game_id) AS game_sk, * FROM (" + TYPED_GAMES_SQL + ") "
    "WHERE game_id IS NOT NULL AND game_id <> '' AND home_team IS NOT NULL AND away_team IS NOT NULL"
)
DIM_PLAY_SQL = (
    "SELECT md5(game_id || '||' || play_id) AS play_sk, * FROM (" + TYPED_PLAYS_SQL + ") "
    "WHERE play_id IS NOT NULL AND game_id IS NOT NULL"
)
DIM_PLAYER_SQL = (
    "SELECT md5(player_sk) AS player_sk, full_name, team, position, height_in, weight_lbs, college, draft_year "
    "FROM (" + TYPED_PLAYERS_SQL + ") WHERE player_sk IS NOT NULL AND player_sk <> '' AND full_name IS NOT NULL"
)

DIMENSION_KEY_CONFLICTS_SQL = (
    "SELECT 'game' AS sheet, game_id AS natural_key, count(*) AS rows, count(DISTINCT g) AS versions "
    "FROM (SELECT game_id, to_json(s) AS g FROM game_schedule s) WHERE game_id IS NOT NULL GROUP BY game_id "
    "HAVING count(*) > 1 "
    "UNION ALL SELECT 'play', k, count(*), count(DISTINCT g) "
    "FROM (SELECT game_id || '||' || play_id AS k, to_json(s) AS g FROM play_calls s) WHERE k IS NOT NULL "
    "GROUP BY k HAVING count(*) > 1 "
    "UNION ALL SELECT 'player', player_sk, count(*), count(DISTINCT g) "
    "FROM (SELECT player_sk, to_json(s) AS g FROM player_roster s) WHERE player_sk IS NOT NULL "
    "GROUP BY player_sk HAVING count(*) > 1"
)
