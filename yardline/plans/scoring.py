"""Play success model: labels, random-forest training, scoring and checks.

Features are the six trajectory statistics of ``features.play_features``.
Training and scoring are separate steps: the fitted pipeline (assembler and
forest) is saved and later loaded to score, so scores do not change between
runs.  Everything stays in Spark ML; no data is collected to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import folded, trimmed
from .features import FEATURE_COLUMNS
from .store import TableStore

SUCCESS_RESULTS = ["complete", "touchdown", "first_down"]
NUM_TREES = 100
MAX_DEPTH = 5


def play_labels(play_calls: DataFrame) -> DataFrame:
    """One label per (game_id, play_id) listed in the play sheet (ids trimmed).

    1 when any row's result, trimmed and lower-cased, is a success result;
    0 when the play has rows but none of these.
    """
    result = folded(F.col("play_result"))
    return (
        play_calls.select(
            trimmed(F.col("game_id")).alias("game_id"), trimmed(F.col("play_id")).alias("play_id"),
            result.isin(*SUCCESS_RESULTS).cast("int").alias("_win"),
        )
        .where(F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
        .groupBy("game_id", "play_id")
        .agg(F.coalesce(F.max("_win"), F.lit(0)).alias("label"))
    )


def labelled_features(play_features: DataFrame, labels: DataFrame) -> DataFrame:
    return play_features.join(labels, ["game_id", "play_id"], "inner")


def forest_pipeline(seed: int, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="skip")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, forest])


def train(training: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the assembler and forest on labelled feature rows.

    The six-column training frame is persisted while the forest makes its
    passes over it, then released.
    """
    frame = training.select(*FEATURE_COLUMNS, F.col("label").cast("double").alias("label")).persist()
    try:
        return forest_pipeline(seed).fit(frame)
    finally:
        frame.unpersist()


def save_model(store: TableStore, name: str, model: PipelineModel) -> None:
    """Save a fitted model in a folder of its own and let ``name`` stand for it from now on."""
    folder = f"{store.root}/{name}-model/{uuid.uuid4().hex[:12]}"
    model.write().save(folder)
    store.replace(name, store.spark.createDataFrame([(folder,)], "model_folder string"), layer="gold", comment="Folder of a fitted play success model")


def saved_model(store: TableStore, name: str) -> PipelineModel | None:
    """The model last saved under ``name``; ``None`` if there is none.  A model that can't be read is an error."""
    return PipelineModel.load(store.read(name).first()["model_folder"]) if store.notes(name) else None


def confidence_band(pct: F.Column) -> F.Column:
    return F.when(pct >= 65.0, F.lit("high")).when(pct >= 40.0, F.lit("uncertain")).otherwise(F.lit("low"))


def score(model: PipelineModel, play_features: DataFrame) -> DataFrame:
    """Success probability (percent, 2 places) and confidence band per play."""
    scored = model.transform(play_features)
    # A forest trained on label 0 alone has a one-class probability vector:
    # its probability of label 1 is then 0.
    pct = F.round(F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0)) * 100.0, 2)
    return scored.select("game_id", "play_id", pct.alias("ml_win_probability_pct")).select(
        "game_id", "play_id", "ml_win_probability_pct",
        confidence_band(F.col("ml_win_probability_pct")).alias("confidence"),
    )


def training_summary(training: DataFrame) -> DataFrame:
    return training.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("positive_rows"),
    )


def placeholder_labels(play_features: DataFrame, seed: int) -> DataFrame:
    """Random 0/1 labels, fixed by seed, game and play; a single play is used twice, once per label."""
    labelled = play_features.withColumn("label", F.pmod(F.xxhash64(F.lit(seed), "game_id", "play_id"), F.lit(2)).cast("int"))
    if labelled.limit(2).count() == 1:
        return labelled.withColumn("label", F.lit(0)).unionByName(labelled.withColumn("label", F.lit(1)))
    return labelled


def band_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("confidence").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("ml_win_probability_pct").alias("min_pct"),
        F.max("ml_win_probability_pct").alias("max_pct"),
    )


def held_out(game_id: F.Column) -> F.Column:
    """A game is held out when the last hex digit of MD5(game_id) is 0-3 (about a quarter)."""
    return F.substring(F.md5(game_id), 32, 1).isin("0", "1", "2", "3")


def evaluate_by_game(training: DataFrame, seed: int = 42) -> DataFrame:
    """Train on three quarters of the games, report AUC on the held-out games."""
    frame = training.withColumn("_test", held_out(F.col("game_id"))).persist()
    try:
        train_rows = frame.where(~F.col("_test"))
        test_rows = frame.where(F.col("_test"))
        counts = frame.agg(
            F.count_if(~F.col("_test")).alias("train_plays"),
            F.count_if(F.col("_test")).alias("test_plays"),
            F.count_if(F.col("_test") & (F.col("label") == 1)).alias("_pos"),
            F.count_if(F.col("_test") & (F.col("label") == 0)).alias("_neg"),
        ).first()
        auc = None
        if counts["train_plays"] > 0 and counts["_pos"] > 0 and counts["_neg"] > 0:
            model = train(train_rows, seed)
            scored = model.transform(test_rows).select(
                F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0)).alias("p"),
                F.col("label").cast("double").alias("label"),
            )
            auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label",
                                                metricName="areaUnderROC").evaluate(scored)
        spark = training.sparkSession
        return spark.createDataFrame(
            [(int(counts["train_plays"]), int(counts["test_plays"]), auc)],
            "train_plays bigint, test_plays bigint, test_auc double",
        )
    finally:
        frame.unpersist()


def feature_importance(spark, model: PipelineModel) -> DataFrame:
    """Share of the forest's impurity reduction credited to each feature, ranked.

    The importances are six numbers held by the fitted model on the driver.
    """
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(FEATURE_COLUMNS, weights), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(name, float(w), i + 1) for i, (name, w) in enumerate(rows)],
        "feature string, importance double, rank int",
    )


def standardized(play_features: DataFrame) -> DataFrame:
    """Each feature minus its mean over all plays, divided by its population std (0 when std is 0).

    The means and deviations are one aggregated row (12 numbers), applied as
    literals.
    """
    stats = play_features.agg(
        *[F.avg(c).alias("m_" + c) for c in FEATURE_COLUMNS],
        *[F.stddev_pop(c).alias("s_" + c) for c in FEATURE_COLUMNS],
    ).first()
    cols = []
    for c in FEATURE_COLUMNS:
        mean, std = stats["m_" + c], stats["s_" + c]
        if mean is None or not std:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return play_features.select("game_id", "play_id", *cols)


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (squared Euclidean, ties to the lower index) and the distance."""
    dists = [
        sum(((F.col(c) - F.lit(centre[i])) ** 2 for i, c in enumerate(FEATURE_COLUMNS)), F.lit(0.0))
        for centre in centres
    ]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(j).alias("k")) for j, d in enumerate(dists)]))
    return points.withColumn("_best", best).select(
        "game_id", "play_id", *FEATURE_COLUMNS,
        F.col("_best.k").cast("int").alias("cluster"), F.sqrt(F.col("_best.d")).alias("distance"),
    )


def play_clusters(play_features: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """k-means on standardised features, iterated to a fixed point.

    Spark's KMeans gives the starting centres; Lloyd rounds then alternate
    assignment and centre means (a distributed aggregation with k result
    rows) until no centre moves, so every play is closest to its own centre
    and each centre is its members' mean.  Every round that moves a play lowers
    the sum of squared distances; one that doesn't lower it has met only ties and
    rounding, which ends the iteration.
    """
    points = standardized(play_features).persist()
    try:
        n = points.count()
        if n <= 1:  # KMeans refuses a single cluster; one play is its own centre
            return points.select("game_id", "play_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
        assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(points)
        model = KMeans(k=min(k, n), seed=seed, maxIter=100, tol=0.0).fit(assembled)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        spread = float("inf")
        while True:
            means = (
                _assign(points, centres).groupBy("cluster")
                .agg(F.sum(F.col("distance") ** 2).alias("_spread"), *[F.avg(c).alias(c) for c in FEATURE_COLUMNS])
                .collect()  # at most k rows
            )
            moved = [list(c) for c in centres]
            for row in means:
                moved[row["cluster"]] = [float(row[c]) for c in FEATURE_COLUMNS]
            shift = max(abs(a - b) for old, new in zip(centres, moved) for a, b in zip(old, new))
            centres = moved
            now = sum(row["_spread"] for row in means)
            if shift <= 1e-12 or now >= spread:
                break
            spread = now
        return _assign(points, centres).select("game_id", "play_id", "cluster", "distance")
    finally:
        points.unpersist()
