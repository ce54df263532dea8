"""Tables with a lasting name: replacing, pruning by game, and reports that read them."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from yardline import jobs
from yardline.plans.store import TableStore, game_key, mark_of_files, of_game

ODD_GAMES = [None, "", "none", "game-", "2026091399900", "a/b=c %20 ", "É" * 90, "É" * 89 + "e", "NULL", "__HIVE_DEFAULT_PARTITION__"]


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, scratch, "yardline_test_" + scratch[-6:].lower().replace("-", "_"))


def test_every_game_id_comes_back_as_written(spark, store):
    rows = spark.createDataFrame([(g, i) for i, g in enumerate(ODD_GAMES)], "game_id string, n int")
    assert rows.select(game_key(F.col("game_id")).alias("k")).where("k IS NOT NULL").distinct().count() == len(ODD_GAMES)
    assert _rows(store.replace("odd", rows, by_game=True)) == _rows(rows)
    for i, game in enumerate(ODD_GAMES[1:], 1):
        assert store.read("odd", game).collect() == [(game, i)]


def test_one_game_reads_its_own_partition(spark, store):
    store.replace("pruned", spark.createDataFrame([("a", 1), ("b", 2)], "game_id string, n int"), by_game=True)
    plan = of_game(spark.table(store.name("pruned")), "b")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(game_key" in plan and "game-b" in plan


def test_replacing_switches_the_name_and_keeps_running_reads(spark, store):
    old = store.replace("t", spark.range(3), layer="gold", comment="It's one", made_from="x")
    new = store.replace("t", spark.range(5).withColumn("more", F.lit("y")), layer="gold")
    assert old.count() == 3 and new.count() == 5 and store.read("t").columns == ["id", "more"]
    assert store.notes("t")["quality"] == "gold" and store.notes("t")["made_from"] == ""


def test_empty_and_missing_tables(spark, store):
    empty = spark.createDataFrame([], "game_id string, n int")
    assert store.replace("e", empty, by_game=True, stamps=["ingested_at"]).dtypes == empty.dtypes
    assert store.read("e").count() == 0 and store.notes("never") == {}


def test_a_table_whose_files_are_gone_counts_as_missing(spark, store):
    store.replace("gone", spark.range(1), made_from="x")
    shutil.rmtree(store.notes("gone")["folder"].removeprefix("file:"))  # the test's own scratch folder
    assert store.notes("gone") == {}


def test_the_mark_of_files_follows_changes(spark, scratch):
    spark.range(3).write.parquet(scratch + "/in.parquet")
    first = mark_of_files(spark, [scratch + "/in.parquet"])
    assert mark_of_files(spark, [scratch + "/in.parquet"]) == first
    spark.range(1).write.mode("append").parquet(scratch + "/in.parquet")
    assert mark_of_files(spark, [scratch + "/in.parquet"]) != first


def test_reports_read_stored_silver_and_notice_new_input(spark, small, scratch):
    folder = scratch + "/in"
    spark.read.parquet(f"{small}/tracking_messages.parquet").where("offset % 2 = 0").write.parquet(folder + "/tracking_messages.parquet")
    half = jobs.frame_player_counts(spark, folder)
    plan = half._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "game_key" in plan
    before = _rows(jobs.team_speed_profile(spark, folder))
    spark.read.parquet(f"{small}/tracking_messages.parquet").where("offset % 2 = 1").write.mode("append").parquet(folder + "/tracking_messages.parquet")
    assert _rows(jobs.team_speed_profile(spark, folder)) == _rows(jobs.team_speed_profile(spark, small)) != before


def test_refresh_replaces_all_tables_under_their_names(spark, small):
    board = _rows(jobs.full_refresh(spark, small))
    store = jobs._store(spark, small)
    tables = {name: _rows(store.read(name).drop("feature_timestamp").select(F.to_json(F.struct("*")))) for name in jobs.tables.TABLES if store.notes(name)}
    assert {"bronze_tracking", "silver_tracking", "gold_fact_separation", "bronze_dim_game", "silver_dim_play", "gold_dim_player"} <= set(tables)
    assert store.notes("silver_tracking")["quality"] == "silver"
    assert _rows(jobs.full_refresh(spark, small)) == board
    for name, rows in tables.items():
        assert _rows(store.read(name).drop("feature_timestamp").select(F.to_json(F.struct("*")))) == rows, name


def test_one_game_fact_equals_its_share_of_the_fact(spark, small):
    fact = jobs.fact_separation(spark, small)
    game = fact.where("game_id IS NOT NULL").first()["game_id"]
    assert _rows(jobs.fact_separation_one_game(spark, small, game)) == _rows(fact.where(F.col("game_id") == game))
