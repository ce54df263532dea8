"""The separation fact: nearest cornerback of every receiver in every frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import md5_key
from ..operators.proximity import frame_pairs, nearest_in_frame, planar_distance
from .silver import SILVER_CTE

RECEIVER = "WR"
DEFENDER = "CB"
FRAME_KEYS = ["game_id", "play_id", "timestamp"]
FACT_COLUMNS = [
    "game_id", "play_id", "timestamp", "separation_yards",
    "game_sk", "play_sk", "offensive_player_sk", "defensive_player_sk",
]
ALL_GAMES = "TODOS"


def restrict_to_game(silver: DataFrame, game_id: str | None) -> DataFrame:
    """Samples of one game; ``None`` or ``'TODOS'`` keeps all games.

    On a silver table partitioned by ``game_id`` the filter prunes partitions.
    """
    if game_id is None or game_id == ALL_GAMES:
        return silver
    return silver.where(F.col("game_id") == F.lit(game_id))


def with_surrogate_keys(df: DataFrame) -> DataFrame:
    return df.select(
        "game_id", "play_id", "timestamp", "separation_yards",
        md5_key(F.col("game_id")).alias("game_sk"),
        md5_key(F.col("game_id"), F.col("play_id")).alias("play_sk"),
        md5_key(F.col("off_id")).alias("offensive_player_sk"),
        md5_key(F.col("def_id")).alias("defensive_player_sk"),
    )


def fact_separation(silver: DataFrame, game_id: str | None = None) -> DataFrame:
    """One row per receiver sample whose frame holds a cornerback.

    Frames are (game, play, millisecond).  The nearest defender wins; unknown
    distances rank last and ties go to the smaller defender id.
    """
    nearest = nearest_in_frame(
        restrict_to_game(silver, game_id), FRAME_KEYS, "position", RECEIVER, DEFENDER,
        seeker_fields=["player_id"], target_tie_fields=["player_id"],
    )
    return with_surrogate_keys(
        nearest.select(
            *FRAME_KEYS,
            F.col("nearest.distance").alias("separation_yards"),
            F.col("seeker.player_id").alias("off_id"),
            F.col("nearest.player_id").alias("def_id"),
        )
    )


def fact_separation_whole_seconds(silver: DataFrame, splits: int = 4) -> DataFrame:
    """The fact as first published: whole-second frames, games not separated.

    Samples pair when play id and time truncated to the second agree, whatever
    their games.  For each receiver (game, play, second, player) the closest
    pair over all its samples in that second wins; ties go to the smaller
    defender id, then the smaller defender game.

    All games that are played at the same time share such a frame, so it has no
    greatest size.  Its receivers are therefore dealt to ``splits`` parts, each joined
    with a copy of the defenders; the best pair is then found where the part lies.
    """
    frame = ["play_id", "timestamp", "part"]
    samples = silver.where(F.col("play_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn("timestamp", F.date_trunc("second", "timestamp"))
    receivers = samples.where(F.col("position") == RECEIVER).select(
        "play_id", "timestamp", F.pmod(F.hash("game_id", "player_id"), F.lit(splits)).alias("part"),
        "game_id", F.col("player_id").alias("off_id"), "x_coord", "y_coord")
    defenders = samples.where(F.col("position") == DEFENDER).select(
        "play_id", "timestamp", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("part"),
        F.col("game_id").alias("def_game"), F.col("player_id").alias("def_id"), F.col("x_coord").alias("def_x"), F.col("y_coord").alias("def_y"))
    distance = planar_distance(F.col("x_coord"), F.col("y_coord"), F.col("def_x"), F.col("def_y"))
    pair = F.struct(distance.isNull().alias("far"), distance.alias("distance"), "def_id", "def_game")
    best = receivers.join(defenders, frame).groupBy(*frame, "game_id", "off_id").agg(F.min(pair).alias("nearest"))
    return with_surrogate_keys(best.select(
        "game_id", "play_id", "timestamp", "off_id", F.col("nearest.distance").alias("separation_yards"), F.col("nearest.def_id").alias("def_id")))


def receiver_defender_pairs(silver: DataFrame) -> DataFrame:
    """Every receiver-cornerback pair sharing a frame, with the distance."""
    return frame_pairs(silver, FRAME_KEYS, "position", RECEIVER, DEFENDER)


# Equivalent SQL (DuckDB): every pair in a frame, then the nearest per receiver.
PAIRS_CTE = (
    ", pairs AS (SELECT r.game_id, r.play_id, r.\"timestamp\", r.player_id AS receiver_id, "
    "d.player_id AS defender_id, sqrt((r.x_coord - d.x_coord) * (r.x_coord - d.x_coord) + (r.y_coord - d.y_coord) * (r.y_coord - d.y_coord)) "
    "AS distance_yards FROM silver r JOIN silver d ON r.game_id = d.game_id AND r.play_id = d.play_id "
    "AND r.\"timestamp\" = d.\"timestamp\" WHERE r.position = 'WR' AND d.position = 'CB')"
)
FACT_CTE = (
    PAIRS_CTE
    + ", fact AS (SELECT game_id, play_id, \"timestamp\", distance_yards AS separation_yards, "
    "md5(game_id) AS game_sk, md5(game_id || '||' || play_id) AS play_sk, md5(receiver_id) AS offensive_player_sk, "
    "md5(defender_id) AS defensive_player_sk FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id, "
    "\"timestamp\", receiver_id ORDER BY distance_yards ASC NULLS LAST, defender_id ASC NULLS FIRST) AS rn "
    "FROM pairs) WHERE rn = 1)"
)
FRAME_PAIRS_SQL = SILVER_CTE + PAIRS_CTE + " SELECT * FROM pairs"
FACT_SEPARATION_SQL = SILVER_CTE + FACT_CTE + " SELECT * FROM fact"
FACT_SEPARATION_WHOLE_SECONDS_SQL = (
    SILVER_CTE
    + ", secs AS (SELECT *, date_trunc('second', \"timestamp\") AS sec FROM silver), "
    "rpairs AS (SELECT r.game_id, r.play_id, r.sec, r.player_id AS receiver_id, d.player_id AS defender_id, "
    "d.game_id AS defender_game, sqrt((r.x_coord - d.x_coord) * (r.x_coord - d.x_coord) + (r.y_coord - d.y_coord) * (r.y_coord - d.y_coord)) AS dist "
    "FROM secs r JOIN secs d ON r.play_id = d.play_id AND r.sec = d.sec "
    "WHERE r.position = 'WR' AND d.position = 'CB') "
    "SELECT game_id, play_id, sec AS \"timestamp\", dist AS separation_yards, md5(game_id) AS game_sk, "
    "md5(game_id || '||' || play_id) AS play_sk, md5(receiver_id) AS offensive_player_sk, "
    "md5(defender_id) AS defensive_player_sk FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id, "
    "sec, receiver_id ORDER BY dist ASC NULLS LAST, defender_id ASC NULLS FIRST, defender_game ASC NULLS FIRST) "
    "AS rn FROM rpairs) WHERE rn = 1"
)
