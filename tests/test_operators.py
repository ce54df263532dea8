"""Hand-sized cases for dedup, rules, keys, nearest defender and features."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from yardline.functions.text import md5_key, strict_int
from yardline.operators.dedup import keep_first
from yardline.operators.quality import PLAY_RULES, TRACKING_RULES, apply_drop_rules, rule_failures
from yardline.plans.analytics import play_duration_summary
from yardline.plans.dimensions import typed_plays
from yardline.plans.facts import fact_separation, fact_separation_whole_seconds
from yardline.plans.scoring import confidence_band

SILVER_DDL = (
    "game_id string, play_id string, play_status string, player_id string, player_name string, position string, "
    "team string, x_coord double, y_coord double, speed_mph double, acceleration_m_s2 double, heart_rate_bpm int, "
    "stamina_pct double, timestamp timestamp"
)
T0 = datetime(2026, 9, 10, 12, 0, 0, tzinfo=timezone.utc)


def _ts(ms):
    from datetime import timedelta

    return T0 + timedelta(milliseconds=ms)


def _silver(spark, rows):
    """rows: (game, play, player, position, x, y, ms)."""
    full = [(g, p, "ACTIVO", pl, pl, pos, "T", x, y, 10.0, 0.0, 150, 80.0, _ts(ms)) for g, p, pl, pos, x, y, ms in rows]
    return spark.createDataFrame(full, SILVER_DDL)


def _fact(spark, rows, **kw):
    return fact_separation(_silver(spark, rows), **kw).collect()


def test_nearest_defender_and_its_distance(spark):
    out = _fact(spark, [("g", "p", "wr", "WR", 0.0, 0.0, 0), ("g", "p", "a", "CB", 3.0, 4.0, 0),
                        ("g", "p", "b", "CB", 6.0, 8.0, 0)])
    assert len(out) == 1 and out[0]["separation_yards"] == 5.0
    assert out[0]["defensive_player_sk"] == spark.range(1).select(F.md5(F.lit("a"))).first()[0]


def test_receiver_alone_gives_no_row(spark):
    assert _fact(spark, [("g", "p", "wr", "WR", 0.0, 0.0, 0), ("g", "p", "te", "TE", 1.0, 1.0, 0)]) == []


def test_frames_keep_milliseconds_and_games_apart(spark):
    rows = [("A", "p", "wr", "WR", 0.0, 0.0, 0), ("A", "p", "cb", "CB", 10.0, 0.0, 0),
            ("A", "p", "wr", "WR", 9.0, 0.0, 800), ("A", "p", "cb", "CB", 19.0, 0.0, 800),
            ("B", "p", "cb2", "CB", 1.0, 0.0, 0)]
    out = sorted(r["separation_yards"] for r in _fact(spark, rows))
    assert out == [10.0, 10.0]
    whole_seconds = fact_separation_whole_seconds(_silver(spark, rows)).collect()
    # Whole seconds and no game in the key: the closest pair over the second, any game.
    assert [r["separation_yards"] for r in whole_seconds] == [1.0]


def test_unknown_distance_ranks_last_and_ties_go_to_smaller_id(spark):
    rows = [("g", "p", "wr", "WR", 0.0, 0.0, 0), ("g", "p", "a", "CB", None, 0.0, 0),
            ("g", "p", "c", "CB", 4.0, 3.0, 0), ("g", "p", "b", "CB", 3.0, 4.0, 0)]
    out = _fact(spark, rows)
    md5_b = spark.range(1).select(F.md5(F.lit("b"))).first()[0]
    assert out[0]["separation_yards"] == 5.0 and out[0]["defensive_player_sk"] == md5_b


def test_one_game_filter(spark):
    rows = [("A", "p", "wr", "WR", 0.0, 0.0, 0), ("A", "p", "cb", "CB", 3.0, 4.0, 0),
            ("B", "p", "wr", "WR", 0.0, 0.0, 0), ("B", "p", "cb", "CB", 6.0, 8.0, 0)]
    assert [r["game_id"] for r in _fact(spark, rows, game_id="B")] == ["B"]
    assert len(_fact(spark, rows, game_id="TODOS")) == 2


def test_keep_first_chooses_by_order(spark):
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), (None, 5, "n1"), (None, 4, "n0")],
                               "key string, offset int, v string")
    out = {r["key"]: r["v"] for r in keep_first(df, ["key"], ["offset"]).collect()}
    assert out == {"k": "early", None: "n0"}


def test_speed_rule_bounds(spark):
    df = spark.createDataFrame([(v, 150) for v in (-0.1, 0.0, 30.0, 30.1, None, float("nan"))],
                               "speed_mph double, heart_rate_bpm int")
    kept = sorted(r["speed_mph"] for r in apply_drop_rules(df, TRACKING_RULES).collect())
    assert kept == [0.0, 30.0]


def test_warn_rule_counts_but_keeps(spark):
    sheet = spark.createDataFrame([("p", "g", q, "1", "1", "c", "r") for q in ("1", "5", "6", "OT")],
                                  "play_id string, game_id string, quarter string, down string, "
                                  "distance_to_first string, expected_coverage string, play_result string")
    typed = typed_plays(sheet)
    assert apply_drop_rules(typed, PLAY_RULES).count() == 4
    failures = {r["rule"]: r["failures"] for r in rule_failures(typed, "play", PLAY_RULES).collect()}
    assert failures["quarter_valido"] == 2


def test_strict_int(spark):
    cells = [" 2026", "2026-27", "WK3", "71.5", "N/A", "", None, "+5", "-20", "99999999999", "6-2", "215 lbs"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(strict_int(F.col("c"))).collect()]
    assert got == [2026, None, None, None, None, None, None, 5, -20, None, None, None]


def test_surrogate_keys(spark):
    row = spark.range(1).select(
        md5_key(F.lit("g1")).alias("g"), md5_key(F.lit("g1"), F.lit("p1")).alias("p"),
        md5_key(F.lit("g1"), F.lit(None).cast("string")).alias("n"),
    ).first()
    assert row["g"] == "0120a4f9196a5f9eb9f523f31f914da7"
    assert row["p"] == "7b2f06bf693b935aeda7c0e671aea131"
    assert row["n"] is None


def test_confidence_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (39.99, 40.0, 64.99, 65.0)], "p double")
    assert [r[0] for r in df.select(confidence_band(F.col("p"))).collect()] == ["low", "uncertain", "uncertain", "high"]


def test_play_duration_counts_null_keys_without_multiplying_samples(spark):
    first, second = datetime(2026, 9, 13, 17, 0, 0), datetime(2026, 9, 13, 17, 0, 1)
    rows = [
        ("g", "1", "a", "ACTIVO", first), ("g", "1", "b", None, first), ("g", "1", None, "ACTIVO", second), ("g", "1", "a", "ACTIVO", second),
        ("g", None, "a", "ACTIVO", first), ("g", None, "a", "HUDDLE", None), (None, None, None, None, None),
    ]
    silver = spark.createDataFrame(rows, "game_id string, play_id string, player_id string, play_status string, timestamp timestamp")
    summary = play_duration_summary(silver)
    found = {(r["game_id"], r["play_id"]): (r["play_status"], r["duration_ms"], r["frames"], r["samples"], r["players"]) for r in summary.collect()}
    assert found == {("g", "1"): ("ACTIVO", 1000, 2, 4, 2), ("g", None): (None, 0, 1, 2, 1), (None, None): (None, None, 0, 1, 0)}
    assert "Expand" not in summary._jdf.queryExecution().executedPlan().toString()
