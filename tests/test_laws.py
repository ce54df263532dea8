"""Laws for products that plain SQL cannot state, checked against brute force."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from yardline import jobs
from yardline.plans import scoring
from yardline.schemas import PAYLOAD_COLUMNS, PAYLOAD_FIELDS
from yardline.sources.tables import read_table


def _value(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def _key(row):
    return tuple(_value(v) for v in row)


def test_silver_plus_quarantine_is_every_sample(spark, medium):
    bronze = jobs.bronze_messages(spark, medium)
    samples = bronze.select("game_id", "play_id", "player_id", "timestamp").distinct().count()
    assert jobs.silver_tracking(spark, medium).count() + jobs.quarantine_tracking(spark, medium).count() == samples


def test_archive_replay_returns_the_decoded_payloads(spark, small):
    replayed = Counter(_key(r) for r in jobs.archive_replay(spark, small).collect())
    bronze = jobs.bronze_messages(spark, small)
    records = read_table(spark, small, "tracking_messages")
    kept = records.where(F.col("value").isNotNull() & (F.length("value") > 0)).count()
    direct = Counter(
        _key(r) for r in jobs.decode_records(records.where(F.length("value") > 0)).select(*PAYLOAD_COLUMNS).collect()
    )
    assert sum(replayed.values()) == kept == sum(direct.values())
    assert replayed == direct
    assert bronze.count() == records.count()


def test_publish_json_round_trips_to_silver(spark, small):
    messages = jobs.publish_json(spark, small)
    silver = Counter(_key(r) for r in jobs.silver_tracking(spark, small).withColumn(
        "timestamp", F.unix_millis("timestamp")).collect())
    records = messages.select(F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                              F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                              F.current_timestamp().alias("timestamp"))
    decoded = Counter(_key(r) for r in jobs.decode_records(records).select(*PAYLOAD_COLUMNS).collect())
    assert decoded == silver
    for r in messages.limit(50).collect():
        body = json.loads(r["value"])
        assert r["key"] == body.get("player_id")
        assert list(body) == [c for c in PAYLOAD_COLUMNS if c in body]


def _fits(kind, v):
    if kind == "string":
        return isinstance(v, str)
    if kind == "boolean":
        return isinstance(v, bool)
    if isinstance(v, bool):
        return False
    if kind == "double":
        return isinstance(v, (int, float))
    return isinstance(v, int) and -(2 ** 31) <= v < 2 ** 31 if kind == "int" else isinstance(v, int)


def test_file_route_decoding_matches_python_json(spark, small):
    kinds = dict(PAYLOAD_FIELDS + [("status", "string"), ("test", "boolean")])
    lines = read_table(spark, small, "landing_lines").collect()
    expected = Counter()
    for r in lines:
        if r["line"].strip(" \t\r\n") == "":
            continue
        try:
            obj = json.loads(r["line"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected[(r["source_file"], None, r["line"])] += 1
            continue
        rescued = {k: v for k, v in obj.items() if k not in kinds or (v is not None and not _fits(kinds[k], v))}
        expected[(r["source_file"], json.dumps(rescued, sort_keys=True) if rescued else None, None)] += 1
    got = Counter(
        (r["source_file"], json.dumps(json.loads(r["_rescued_data"]), sort_keys=True) if r["_rescued_data"] else None,
         r["corrupt_line"])
        for r in jobs.bronze_files(spark, small).collect()
    )
    assert got == expected


def test_malformed_messages_match_python_json(spark, small):
    expected = {}
    for r in read_table(spark, small, "tracking_messages").collect():
        if r["value"] is None:
            expected[(r["partition"], r["offset"])] = "null"
        elif len(r["value"]) == 0:
            expected[(r["partition"], r["offset"])] = "empty"
        else:
            try:
                ok = isinstance(json.loads(bytes(r["value"]).decode("utf-8")), dict)
            except ValueError:
                ok = False
            if not ok:
                expected[(r["partition"], r["offset"])] = "not_json"
    got = {(r["partition"], r["offset"]): r["reason"] for r in jobs.malformed_messages(spark, small).collect()}
    assert got == expected


def test_late_arrivals_match_brute_force(spark, small):
    expected = set()
    for r in jobs.bronze_messages(spark, small).collect():
        if r["timestamp"] is not None:
            lag = int(r["kafka_timestamp"].timestamp() * 1000) - r["timestamp"]
            if lag > 300_000:
                expected.add((r["partition"], r["offset"], lag))
    got = {(r["partition"], r["offset"], r["lag_ms"]) for r in jobs.late_arrivals(spark, small).collect()}
    assert got == expected


def test_landing_file_audit_matches_brute_force(spark, small):
    files = {}
    for r in read_table(spark, small, "landing_lines").collect():
        f = files.setdefault(r["source_file"], {"at": r["arrived_at"], "lines": []})
        f["lines"].append(r["line"])
    out = {r["source_file"]: r for r in jobs.landing_file_audit(spark, small).collect()}
    assert set(out) == set(files)
    for name, f in files.items():
        row = out[name]
        blank = sum(1 for x in f["lines"] if x.strip(" \t\r\n") == "")
        assert row["lines"] == len(f["lines"]) and row["blank_lines"] == blank
        assert row["distinct_lines"] == len(set(f["lines"]))
        same = sorted((o["at"], other) for other, o in files.items()
                      if other != name and Counter(o["lines"]) == Counter(f["lines"]))
        want = same[0][1] if same and same[0][0] < f["at"] else None
        assert row["duplicate_of"] == want


def test_frame_alignment_matches_brute_force(spark, small):
    rows = jobs.silver_tracking(spark, small).select("game_id", "play_id", "player_id", "timestamp").collect()
    by_play = {}
    for r in rows:
        by_play.setdefault((r["game_id"], r["play_id"]), []).append(r)
    expected = set()
    for members in by_play.values():
        stamps = Counter(m["timestamp"] for m in members)
        for m in members:
            if stamps[m["timestamp"]] == 1:
                others = [abs((o["timestamp"] - m["timestamp"]).total_seconds() * 1000) for o in members if o is not m]
                expected.add((m["game_id"], m["play_id"], m["player_id"], round(min(others)) if others else None))
    got = {(r["game_id"], r["play_id"], r["player_id"], r["gap_ms"]) for r in jobs.frame_alignment(spark, small).collect()}
    assert got == expected


def test_incremental_products_equal_batch(spark, small):
    batch_silver = Counter(_key(r) for r in jobs.silver_tracking(spark, small).collect())
    inc_silver = Counter(_key(r) for r in jobs.silver_tracking_incremental(spark, small, batches=3).collect())
    assert inc_silver == batch_silver
    batch_fact = Counter(_key(r) for r in jobs.fact_separation(spark, small).collect())
    assert Counter(_key(r) for r in jobs.fact_separation_by_game_refresh(spark, small, batches=3).collect()) == batch_fact
    cols = ["player_id", "game_id", "avg_speed_mph", "max_speed_today", "avg_heart_rate", "peak_heart_rate",
            "acceleration_history_array"]
    batch_pf = Counter(_key(r) for r in jobs.player_features(spark, small).select(*cols).collect())
    inc_pf = Counter(_key(r) for r in jobs.player_features_incremental(spark, small, batches=3).select(*cols).collect())
    assert inc_pf == batch_pf


def test_approximate_products_stay_within_bounds(spark, medium):
    silver = jobs.silver_tracking(spark, medium).where("play_status = 'ACTIVO' AND speed_mph IS NOT NULL").collect()
    by_pos = {}
    for r in silver:
        by_pos.setdefault(r["position"], []).append(r["speed_mph"])
    for row in jobs.approx_speed_quantiles(spark, medium).collect():
        values = by_pos[row["position"]]
        n = len(values)
        assert row["samples"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            assert sum(1 for x in values if x < v) <= target + 0.01 * n
            assert sum(1 for x in values if x <= v) >= target - 0.01 * n
    exact = {r["game_id"]: r for r in jobs.silver_tracking(spark, medium).where("game_id IS NOT NULL").groupBy(
        "game_id").agg(F.count_distinct("player_id").alias("p"), F.count_distinct("play_id").alias("q")).collect()}
    for row in jobs.approx_distinct_players(spark, medium).collect():
        for est, true in ((row["players_estimate"], exact[row["game_id"]]["p"]),
                          (row["plays_estimate"], exact[row["game_id"]]["q"])):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_scores_and_bands(spark, medium):
    scores = jobs.play_scores(spark, medium).collect()
    plays = jobs.play_trajectory(spark, medium).count()
    assert len(scores) == plays == len({(r["game_id"], r["play_id"]) for r in scores})
    for r in scores:
        assert 0.0 <= r["ml_win_probability_pct"] <= 100.0
        want = "high" if r["ml_win_probability_pct"] >= 65 else "uncertain" if r["ml_win_probability_pct"] >= 40 else "low"
        assert r["confidence"] == want
    bands = jobs.confidence_bands(spark, medium).collect()
    assert sum(b["plays"] for b in bands) == len(scores)
    preview = jobs.play_scores_preview(spark, medium).collect()
    assert len(preview) == min(10, len(scores))
    assert set(map(tuple, preview)) <= set(map(tuple, scores))
    placeholder = jobs.play_scores_placeholder_labels(spark, medium).collect()
    assert len(placeholder) == plays


def test_a_learnable_label_beats_chance(spark):
    # Made-up plays: the label follows the mean speed, so the forest must rank well.
    rows = [(f"g{i % 7}", f"p{i}", float(i % 20), 10.0, 1.0, 0.5, 1.0, -1.0, 1 if i % 20 >= 10 else 0)
            for i in range(200)]
    df = spark.createDataFrame(rows, "game_id string, play_id string, mean_vel double, max_vel double, "
                                     "min_vel double, mean_acc double, max_acc double, min_acc double, label int")
    model = scoring.train(df, seed=3)
    scored = scoring.score(model, df.drop("label")).join(df.select("game_id", "play_id", "label"),
                                                         ["game_id", "play_id"])
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="ml_win_probability_pct", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.9


def test_one_play_is_trained_with_both_labels(spark):
    one = spark.createDataFrame([("g", "p", 1.0, 2.0, 0.0, 0.1, 0.2, 0.0)],
                                "game_id string, play_id string, mean_vel double, max_vel double, min_vel double, "
                                "mean_acc double, max_acc double, min_acc double")
    labelled = scoring.placeholder_labels(one, seed=1)
    assert sorted(r["label"] for r in labelled.collect()) == [0, 1]


def test_maintenance_products_keep_rows(spark, small):
    silver = Counter(_key(r) for r in jobs.silver_tracking(spark, small).collect())
    assert Counter(_key(r) for r in jobs.clustered_rewrite(spark, small).collect()) == silver
    stats = jobs.table_statistics(spark, small).collect()
    assert stats[0]["table_name"] == "silver_tracking" and stats[0]["row_count"] == sum(silver.values())
    assert stats[0]["size_bytes"] > 0
    board = sorted(map(tuple, jobs.matchup_leaderboard(spark, small).collect()))
    assert sorted(map(tuple, jobs.full_refresh(spark, small).collect())) == board


@pytest.mark.parametrize("name", ["fact_separation", "matchup_leaderboard"])
def test_plans_have_no_cartesian_product_or_python(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def _feature_rows(spark, rows):
    return spark.createDataFrame(rows, "game_id string, play_id string, mean_vel double, max_vel double, "
                                       "min_vel double, mean_acc double, max_acc double, min_acc double")


def test_forest_trained_on_one_class_scores_zero(spark):
    feats = _feature_rows(spark, [("g", f"p{i}", float(i), 1.0, 0.0, 0.0, 1.0, -1.0) for i in range(5)])
    model = scoring.train(feats.withColumn("label", F.lit(0)), seed=1)
    assert {r["ml_win_probability_pct"] for r in scoring.score(model, feats).collect()} == {0.0}


def test_fewer_plays_than_clusters(spark):
    feats = _feature_rows(spark, [("g", f"p{i}", float(i), 1.0, 0.0, 0.0, 1.0, -1.0) for i in range(3)])
    out = scoring.play_clusters(feats).collect()
    assert len(out) == 3 and all(r["distance"] == 0.0 for r in out)


def test_player_speed_bands_match_brute_force(spark, small):
    from yardline.plans.analytics import SPEED_BANDS

    rows = jobs.silver_tracking(spark, small).where("timestamp IS NOT NULL").collect()
    by_play = {}
    for r in rows:
        by_play.setdefault((r["game_id"], r["play_id"], r["player_id"]), []).append(r)
    expected = {}
    for (game, _play, player), samples in by_play.items():
        samples.sort(key=lambda r: r["timestamp"])
        acc = expected.setdefault((player, game), {"samples": 0, **{b: [0, 0] for b, _ in SPEED_BANDS}})
        for i, r in enumerate(samples):
            band = [b for b, low in SPEED_BANDS if r["speed_mph"] >= low][-1]
            acc["samples"] += 1
            acc[band][0] += 1
            if i + 1 < len(samples):
                acc[band][1] += round((samples[i + 1]["timestamp"] - r["timestamp"]).total_seconds() * 1000)
    got = {(r["player_id"], r["game_id"]): r for r in jobs.player_speed_bands(spark, small).collect()}
    assert set(got) == set(expected)
    for key, acc in expected.items():
        row = got[key]
        assert row["samples"] == acc["samples"]
        for b, _ in SPEED_BANDS:
            assert (row[f"{b}_samples"], row[f"{b}_ms"]) == tuple(acc[b])


def test_evaluation_split_and_importances(spark, medium):
    import hashlib

    training = scoring.labelled_features(jobs.play_features(spark, medium),
                                         scoring.play_labels(read_table(spark, medium, "play_calls"))).collect()
    held = sum(1 for r in training if hashlib.md5(r["game_id"].encode("utf-8")).hexdigest()[-1] in "0123")
    ev = jobs.play_model_evaluation(spark, medium).first()
    assert (ev["train_plays"], ev["test_plays"]) == (len(training) - held, held)
    if ev["test_auc"] is not None:
        assert 0.0 <= ev["test_auc"] <= 1.0
    weights = [r["importance"] for r in jobs.feature_importance(spark, medium).collect()]
    assert all(w >= 0 for w in weights) and (abs(sum(weights) - 1.0) < 1e-9 or sum(weights) == 0)


def test_placeholder_labels_do_not_depend_on_partitioning(spark):
    plays = spark.range(200).selectExpr("cast(id % 7 as string) AS game_id", "concat('play_', id) AS play_id")
    labels = [
        {(r["game_id"], r["play_id"]): r["label"] for r in scoring.placeholder_labels(plays.repartition(n), seed=3).collect()}
        for n in (1, 5)
    ]
    assert labels[0] == labels[1] and 60 < sum(labels[0].values()) < 140
