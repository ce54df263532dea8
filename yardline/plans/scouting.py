"""Scouting reports: what opponents tend to call, and how it works out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE, folded
from .dimensions import DIM_PLAY_SQL
from .facts import DEFENDER
from .modelling import LABELS_SQL
from .scoring import play_labels
from .silver import SILVER_CTE

LIVE = "ACTIVO"
PLAY = ["game_id", "play_id"]


def coverage_tendencies(silver: DataFrame, plays: DataFrame) -> DataFrame:
    """How often each defending team plays each coverage on each down, and how often the offence succeeds.

    The defending team is the one whose cornerbacks were tracked in the live play.  A play that
    the sheet lists with two coverages counts under each; repeated rows count once.
    """
    defending = silver.where((F.col("play_status") == LIVE) & (F.col("position") == DEFENDER) & F.col("team").isNotNull()).select(*PLAY, "team").distinct()
    calls = plays.select(*PLAY, "down", folded(F.col("expected_coverage")).alias("coverage")).distinct()
    counted = defending.join(calls, PLAY).join(play_labels(plays), PLAY, "left").groupBy("team", "down", "coverage").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("label") == 1).alias("successes"))
    return counted.withColumn("share_pct", 100.0 * F.col("plays") / F.sum("plays").over(Window.partitionBy("team", "down")))


# Equivalent SQL (DuckDB).
COVERAGE_TENDENCIES_SQL = (
    SILVER_CTE + ", defending AS (SELECT DISTINCT game_id, play_id, team FROM silver WHERE play_status = 'ACTIVO' AND position = 'CB' AND team IS NOT "
    f"NULL), calls AS (SELECT DISTINCT game_id, play_id, down, lower(trim(expected_coverage, '{WHITE_SPACE}')) AS coverage FROM (" + DIM_PLAY_SQL + ")), "
    "labels AS (" + LABELS_SQL + ") SELECT team, down, coverage, count(*) AS plays, count(*) FILTER (WHERE label = 1) AS successes, "
    "100.0 * count(*) / sum(count(*)) OVER (PARTITION BY team, down) AS share_pct FROM defending JOIN calls USING (game_id, play_id) "
    "LEFT JOIN labels USING (game_id, play_id) GROUP BY team, down, coverage"
)
