"""The wide table of plays for predictive models, and the choice of a model by cross-validation.

The wide table holds one row per tracked play.  Sheets repeat rows, and repeated rows
sometimes differ, so a sheet's value counts only if all rows of the play or game agree on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE, folded
from .dimensions import DIM_GAME_SQL, DIM_PLAY_SQL
from .facts import FACT_CTE
from .features import FEATURE_COLUMNS, PLAY_FEATURES_SQL, play_features
from .scoring import NUM_TREES, SUCCESS_RESULTS, play_labels
from .silver import SILVER_CTE
from .store import TableStore

PLAY = ["game_id", "play_id"]
SEPARATIONS = ["avg_separation_yards", "min_separation_yards"]
SITUATION = ["quarter", "down", "distance_to_first"]
FEATURE_SETS = {"motion": FEATURE_COLUMNS, "context": [*FEATURE_COLUMNS, *SEPARATIONS, "down", "distance_to_first"]}
DEPTHS = (3, 5, 8)
FOLDS = 4


def agreed(value: Column) -> Column:
    """Aggregate: the value that all rows with a value share; null if they differ or none has one."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def play_wide_table(features: DataFrame, fact: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    """One row per play: motion, separation, situation, conditions and outcome label.

    Every side is aggregated to its key before it is joined, so repeated sheet rows
    neither multiply a play nor change it.
    """
    yards = F.when(F.abs("separation_yards") < float("inf"), F.col("separation_yards"))
    separation = fact.groupBy(*PLAY).agg(F.avg(yards).alias(SEPARATIONS[0]), F.min(yards).alias(SEPARATIONS[1]))
    situation = plays.groupBy(*PLAY).agg(
        *[agreed(F.col(c)).alias(c) for c in SITUATION], agreed(folded(F.col("expected_coverage"))).alias("expected_coverage"))
    conditions = games.groupBy("game_id").agg(
        *[agreed(folded(F.col(c))).alias(c) for c in ("turf_type", "weather_conditions")], agreed(F.col("temperature_f")).alias("temperature_f"))
    wide = features.join(separation, PLAY, "left").join(situation, PLAY, "left").join(play_labels(plays), PLAY, "left").join(conditions, "game_id", "left")
    return wide.select(*PLAY, *FEATURE_COLUMNS, *SEPARATIONS, *SITUATION, "expected_coverage", "turf_type", "weather_conditions", "temperature_f", "label")


def refresh_play_wide_table(
    store: TableStore, *, silver: str = "silver_tracking", fact: str = "gold_fact_separation", plays: str = "gold_dim_play",
    games: str = "gold_dim_game", table: str = "gold_play_wide", made_from: str = "",
) -> DataFrame:
    """Replace the wide table with one made from the stored tables of the given names."""
    rows = play_wide_table(play_features(store.read(silver)), store.read(fact), store.read(plays), store.read(games))
    return store.replace(table, rows, layer="gold", comment="Plays with motion, separation, situation, conditions and label", made_from=made_from)


# -- choosing a model ---------------------------------------------------------------------

@dataclass(frozen=True)
class Candidate:
    """A forest's inputs and depth, and the mean area under the ROC curve over the folds (null if none could be scored)."""

    feature_set: str
    max_depth: int
    mean_auc: float | None = None


def fold_of_game(game_id: Column) -> Column:
    """Fold 0 to 3 by the last hex digit of MD5(game_id), so that all plays of a game fall into one fold."""
    return F.floor(F.conv(F.substring(F.md5(game_id), 32, 1), 16, 10).cast("int") / (16 // FOLDS)).cast("int")


def forest(columns: Sequence[str], max_depth: int, seed: int) -> Pipeline:
    """A random forest on columns of the wide table; a missing value counts as 0."""
    filled = ", ".join(f"coalesce(cast({c} AS double), 0.0D) AS known_{c}" for c in columns)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"known_{c}" for c in columns], outputCol="features"),
        RandomForestClassifier(numTrees=NUM_TREES, maxDepth=max_depth, seed=seed),
    ])


def _area_under_roc(model: PipelineModel, plays: DataFrame) -> float:
    scored = model.transform(plays).select(F.get(vector_to_array("probability"), 1).alias("p"), F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="p", numBins=0).evaluate(scored)


def tune_play_model(wide: DataFrame, seed: int = 42, parallelism: int = 4) -> tuple[list[Candidate], int, PipelineModel | None]:
    """Score every candidate by cross-validation over games; train the best on all labelled plays.

    Returns the candidates, best first, the number of labelled plays and the model (``None``
    without labelled plays).  A fold counts only if its plays and those of the other
    folds hold both labels.  Equal candidates rank by smaller depth, then by fewer inputs.
    ``parallelism`` forests are trained at a time.
    """
    inputs = FEATURE_SETS["context"]
    plays = wide.where(F.col("label").isNotNull()).select(*inputs, "label", fold_of_game(F.col("game_id")).alias("fold")).persist()
    try:
        sizes = {(r["fold"], r["label"]): r["count"] for r in plays.groupBy("fold", "label").count().collect()}  # at most 8 rows
        held = {label: {f for f, l in sizes if l == label} for label in (0, 1)}
        usable = [f for f in range(FOLDS) if all(f in folds and folds - {f} for folds in held.values())]
        tasks = [(name, depth, fold) for name in FEATURE_SETS for depth in DEPTHS for fold in usable]

        def fold_area(task: tuple[str, int, int]) -> float:
            name, depth, fold = task
            model = forest(FEATURE_SETS[name], depth, seed).fit(plays.where(F.col("fold") != fold))
            return _area_under_roc(model, plays.where(F.col("fold") == fold))

        with ThreadPool(parallelism) as pool:
            areas = dict(zip(tasks, pool.map(inheritable_thread_target(wide.sparkSession)(fold_area), tasks, chunksize=1)))
        candidates = [
            Candidate(name, depth, sum(areas[name, depth, f] for f in usable) / len(usable) if usable else None)
            for name in FEATURE_SETS for depth in DEPTHS]
        candidates.sort(key=lambda c: (-(c.mean_auc or 0.0), c.max_depth, len(FEATURE_SETS[c.feature_set])))
        best = candidates[0]
        model = forest(FEATURE_SETS[best.feature_set], best.max_depth, seed).fit(plays) if sizes else None
        return candidates, sum(sizes.values()), model
    finally:
        plays.unpersist()


# Equivalent SQL (DuckDB).
def _sql_agreed(value: str, name: str) -> str:
    return f"CASE WHEN min({value}) = max({value}) THEN min({value}) END AS {name}"


def _sql_folded(column: str) -> str:
    return f"lower(trim({column}, '{WHITE_SPACE}'))"


LABELS_SQL = (
    f"SELECT trim(game_id, '{WHITE_SPACE}') AS game_id, trim(play_id, '{WHITE_SPACE}') AS play_id, "
    f"max(CASE WHEN {_sql_folded('play_result')} IN ({', '.join(repr(r) for r in SUCCESS_RESULTS)}) THEN 1 ELSE 0 END) AS label "
    "FROM play_calls WHERE game_id IS NOT NULL AND play_id IS NOT NULL GROUP BY 1, 2"
)
PLAY_WIDE_TABLE_SQL = (
    SILVER_CTE + FACT_CTE + ", features AS (" + PLAY_FEATURES_SQL.removeprefix(SILVER_CTE) + "), separation AS (SELECT game_id, play_id, "
    "avg(separation_yards) AS avg_separation_yards, min(separation_yards) AS min_separation_yards FROM fact WHERE isfinite(separation_yards) "
    "GROUP BY ALL), situation AS (SELECT game_id, play_id, " + ", ".join(_sql_agreed(c, c) for c in SITUATION) + ", "
    + _sql_agreed(_sql_folded("expected_coverage"), "expected_coverage") + " FROM (" + DIM_PLAY_SQL + ") GROUP BY ALL), "
    "conditions AS (SELECT game_id, " + ", ".join(_sql_agreed(_sql_folded(c), c) for c in ("turf_type", "weather_conditions"))
    + ", " + _sql_agreed("temperature_f", "temperature_f") + " FROM (" + DIM_GAME_SQL + ") GROUP BY ALL), labels AS (" + LABELS_SQL + ") "
    "SELECT game_id, play_id, mean_vel, max_vel, min_vel, mean_acc, max_acc, min_acc, avg_separation_yards, min_separation_yards, quarter, down, "
    "distance_to_first, expected_coverage, turf_type, weather_conditions, temperature_f, label FROM features LEFT JOIN separation USING (game_id, "
    "play_id) LEFT JOIN situation USING (game_id, play_id) LEFT JOIN labels USING (game_id, play_id) LEFT JOIN conditions USING (game_id)"
)
