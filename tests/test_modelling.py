"""The wide table of plays, the choice of a model, route comparison and the whole-second join, on small rows."""

import random

import pytest
from pyspark.sql import functions as F

from yardline import jobs
from yardline.plans import audits, facts, modelling, scoring, scouting
from yardline.plans.store import TableStore
from yardline.schemas import PAYLOAD_FIELDS

PAYLOAD = ", ".join(f"`{n}` {k}" for n, k in PAYLOAD_FIELDS)
WIDE = ("game_id string, play_id string, mean_vel double, max_vel double, min_vel double, mean_acc double, max_acc double, min_acc double, "
        "avg_separation_yards double, min_separation_yards double, quarter int, down int, distance_to_first int, expected_coverage string, "
        "turf_type string, weather_conditions string, temperature_f int, label int")
CALLS = "game_id string, play_id string, quarter int, down int, distance_to_first int, expected_coverage string, play_result string"
GAMES = "game_id string, turf_type string, weather_conditions string, temperature_f int"


def _wide(spark, plays, games, yards=(1.0, 3.0, float("nan"), None)):
    motion = spark.createDataFrame([("g", "p", *[1.0] * 6), ("g", "huddle", *[2.0] * 6), (None, "p", *[3.0] * 6)], WIDE.split(", avg")[0])
    fact = spark.createDataFrame([("g", "p", y) for y in yards], "game_id string, play_id string, separation_yards double")
    rows = modelling.play_wide_table(motion, fact, spark.createDataFrame(plays, CALLS), spark.createDataFrame(games, GAMES))
    assert rows.dtypes == spark.createDataFrame([], WIDE).dtypes
    return {(r["game_id"], r["play_id"]): r[8:] for r in rows.collect()}


def test_sheet_values_count_only_where_rows_agree(spark):
    plays = [("g", "p", 1, 3, 10, "Cover 2", "sack"), ("g", "p", 1, None, 9, "\tCOVER 2 \n", " Complete\t")]
    games = [("g", "grass", "Rain", 50), ("g", " GRASS", "sun", 50), (None, "turf", "sun", 1)]
    rows = _wide(spark, plays, games)
    assert rows["g", "p"] == (2.0, 1.0, 1, 3, None, "cover 2", "grass", None, 50, 1)
    assert rows["g", "huddle"] == (None,) * 6 + ("grass", None, 50, None)
    assert rows[None, "p"] == (None,) * 10
    assert _wide(spark, plays * 3, games * 2) == rows  # repeated sheet rows change nothing


def test_wide_table_of_empty_sheets(spark):
    assert set(_wide(spark, [], [], yards=()).values()) == {(None,) * 10}


def test_wide_table_is_replaced_under_its_name(spark, small):
    first = sorted(map(tuple, jobs.play_wide_table(spark, small).collect()), key=repr)
    assert sorted(map(tuple, jobs.play_wide_table(spark, small).collect()), key=repr) == first
    assert jobs._store(spark, small).read("gold_play_wide").count() == len(first) == jobs.play_features(spark, small).count()


@pytest.fixture
def labelled(spark):
    """Plays made up for the test: success follows the separation, which only one feature set holds."""
    draw = random.Random(5)
    rows = []
    for i in range(480):
        yards = draw.uniform(0, 10)
        rows.append((f"game{i % 24}", f"p{i}", *[draw.random() for _ in range(6)], yards, yards / 2, 1, 1, None, None, None, None, None, int(yards + draw.gauss(0, 1) > 5)))
    return spark.createDataFrame(rows + [("game0", "unlabelled", *[None] * 16)], WIDE)


def test_tuning_finds_the_inputs_that_matter_and_saves_the_model(spark, labelled, scratch, monkeypatch):
    monkeypatch.setattr(modelling, "DEPTHS", (3, 5))
    candidates, plays, model = modelling.tune_play_model(labelled, seed=1)
    best = candidates[0]
    assert plays == 480 and len(candidates) == 4 and best.feature_set == "context" and best.mean_auc > 0.9
    assert all(abs(c.mean_auc - 0.5) < 0.15 for c in candidates if c.feature_set == "motion")
    assert best.mean_auc == max(c.mean_auc for c in candidates)
    store = TableStore(spark, scratch, "yardline_models_" + scratch[-6:].lower().replace("-", "_"))
    assert scoring.saved_model(store, "tuned") is None
    scoring.save_model(store, "tuned", model)
    again = scoring.saved_model(store, "tuned").transform(labelled).select("play_id", "prediction")
    assert sorted(again.collect()) == sorted(model.transform(labelled).select("play_id", "prediction").collect())


def test_tuning_without_both_labels(spark, labelled):
    candidates, plays, model = modelling.tune_play_model(labelled.where("label = 1"))
    assert {c.mean_auc for c in candidates} == {None} and plays > 0 and model is not None
    assert (candidates[0].feature_set, candidates[0].max_depth) == ("motion", 3)
    candidates, plays, model = modelling.tune_play_model(labelled.where("label = 9"))
    assert len(candidates) == 6 and plays == 0 and model is None


def test_folds_follow_the_last_hex_digit(spark):
    games = spark.range(200).select(F.concat(F.lit("g"), "id").alias("g"))
    for r in games.select(F.substring(F.md5("g"), 32, 1).alias("digit"), modelling.fold_of_game(F.col("g")).alias("fold")).collect():
        assert r["fold"] == int(r["digit"], 16) // 4


def _sample(player, time, x=1.0, name=None, game="g"):
    values = {"game_id": game, "play_id": "p", "player_id": player, "timestamp": time, "x_coord": x, "player_name": name}
    return tuple(values.get(n) for n, _ in PAYLOAD_FIELDS)


def test_routes_are_compared_by_whole_copies(spark):
    nan = float("nan")
    live = [_sample("a", 1), _sample("a", 1, 2.0), _sample("b", 1, nan), _sample("c", 1), _sample("d", 1, name="D"), _sample(None, 1), _sample("a", 1, game=None)]
    filed = [_sample("a", 1, 3.0), _sample("a", 1, 2.0), _sample("b", 1, nan), _sample("d", 1, name="d"), _sample("e", 1), _sample("f", None)]
    for times in (1, 3):  # repeated copies change nothing
        rows = audits.route_reconciliation(spark.createDataFrame(live * times, PAYLOAD), spark.createDataFrame(filed * times, PAYLOAD))
        assert [tuple(r) for r in rows.collect()] == [("g", "p", 1, 1, 3, 1)]


def test_whole_second_fact_is_the_same_for_any_number_of_parts(spark, small):
    silver = jobs.silver_tracking(spark, small).withColumns({"play_id": F.lit("p"), "timestamp": F.timestamp_seconds(F.lit(7))})  # all in one frame
    results = [sorted(map(tuple, facts.fact_separation_whole_seconds(silver, n).collect())) for n in (1, 5)]
    assert results[0] and results[0] == results[1]


def test_coverage_shares(spark):
    silver = spark.createDataFrame(
        [("g", p, s, "CB", t) for p in ("p1", "p2", "p3") for s, t in (("ACTIVO", "X"), ("ACTIVO", "X"), ("ACTIVO", None), ("HUDDLE", "Y"))],
        "game_id string, play_id string, play_status string, position string, team string")
    plays = [("g", "p1", 1, 1, 1, "Man", "complete"), ("g", "p1", 1, 1, 1, " man", "sack"), ("g", "p2", 1, 1, 1, None, "sack"), ("g", "p3", 1, None, 1, "Man", None)]
    rows = {tuple(r) for r in scouting.coverage_tendencies(silver, spark.createDataFrame(plays, CALLS)).collect()}
    assert rows == {("X", 1, "man", 1, 1, 50.0), ("X", 1, None, 1, 0, 50.0), ("X", None, "man", 1, 0, 100.0)}
