"""Data products read straight from a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``tracking_messages``, ``landing_lines``, ``game_schedule``, ``play_calls``,
``player_roster``, one Parquet table each) and returns the product as a lazy
DataFrame.

Silver, features, dimensions and the fact are tables with a lasting name, in one
catalog database per input folder.  The job of such a table replaces it.  Reports read
the stored tables, and have them made first where they are missing or older than the
input files.  Files go under the shared ``spark.checkpoint.dir``; a session that names
none stores nothing, and every report then starts from the raw input.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import folded
from .plans import analytics, audits, dimensions, facts, features, matchups, modelling, scoring, scouting, silver, tables
from .plans.store import TableStore, mark_of_files
from .schemas import PAYLOAD_COLUMNS, SILVER_COLUMNS
from .session import checkpoint_dir, has_checkpoint_dir
from .sources.landing import decode_lines
from .sources.messages import decode_records
from .sources.tables import read_sheet_csv, read_table, spread_input, write_sheet_csv
from .streaming import incremental, ingest, merging, monitors

MESSAGES = "tracking_messages"
LANDING = "landing_lines"
GAMES = "game_schedule"
PLAYS = "play_calls"
ROSTER = "player_roster"
SHEETS = {"game": GAMES, "play": PLAYS, "player": ROSTER}

# Names the catalog database of the stored tables; without it, each input folder has one of its own.
DATABASE_SETTING = "yardline.database"


# -- inputs and layers ----------------------------------------------------------

def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spread_input(read_table(spark, base, name))


def bronze_messages(spark: SparkSession, base: str) -> DataFrame:
    return decode_records(_feed(spark, base, MESSAGES))


def bronze_files(spark: SparkSession, base: str) -> DataFrame:
    return decode_lines(_feed(spark, base, LANDING))


# -- stored tables --------------------------------------------------------------------

def _store(spark: SparkSession, base: str) -> TableStore:
    """The tables made from one input folder."""
    database = spark.conf.get(DATABASE_SETTING, None) or f"yardline_{_input_tag(base)}"
    return TableStore(spark, f"{checkpoint_dir(spark)}/yardline-tables/{database}", database)


def _made_from(spark: SparkSession, base: str, inputs: tuple[str, ...]) -> str:
    return mark_of_files(spark, [f"{base.rstrip('/')}/{name}.parquet" for name in inputs])


def _replaced(spark: SparkSession, base: str, table: str, rows: DataFrame, inputs: tuple[str, ...] = (MESSAGES,)) -> DataFrame:
    """Replace a stored table and return its rows; without a shared folder, just the rows."""
    if not has_checkpoint_dir(spark):
        return rows
    return tables.store_table(_store(spark, base), table, rows, _made_from(spark, base, inputs))


def _current(spark: SparkSession, base: str, table: str, make: Callable[[], DataFrame], inputs: tuple[str, ...] = (MESSAGES,),
             game_id: str | None = None) -> DataFrame:
    """The stored table, or one game of it; made first if it is missing or its input files have changed."""
    if not has_checkpoint_dir(spark):
        rows = make()
        return rows if game_id is None else rows.where(F.col("game_id") == game_id)
    store = _store(spark, base)
    if store.notes(table).get("made_from") != _made_from(spark, base, inputs):
        make()
    return store.read(table, game_id)


def _silver(spark: SparkSession, base: str, game_id: str | None = None) -> DataFrame:
    return _current(spark, base, "silver_tracking", lambda: silver_tracking(spark, base), game_id=game_id)


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return _current(spark, base, "gold_fact_separation", lambda: _new_fact(spark, base))


def _files_silver(spark: SparkSession, base: str) -> DataFrame:
    return _current(spark, base, "files_silver_tracking", lambda: silver_tracking_files(spark, base), (LANDING,))


def _dimension(spark: SparkSession, base: str, entity: str) -> DataFrame:
    return _current(spark, base, f"gold_dim_{entity}", lambda: _new_dimension(spark, base, entity), (SHEETS[entity],))


def silver_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored silver tracking table with the samples of the broker records."""
    return _replaced(spark, base, "silver_tracking", silver.silver_from_messages(bronze_messages(spark, base)))


def silver_tracking_files(spark: SparkSession, base: str) -> DataFrame:
    """The file route's silver table, stored beside that of the messages."""
    return _replaced(spark, base, "files_silver_tracking", silver.silver_from_files(bronze_files(spark, base)), (LANDING,))


def silver_tracking_merged(spark: SparkSession, base: str) -> DataFrame:
    """One silver table from both routes."""
    merged = silver.silver_merged(bronze_messages(spark, base), bronze_files(spark, base))
    return _replaced(spark, base, "merged_silver_tracking", merged, (MESSAGES, LANDING))


def quarantine_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Samples removed by the drop rules, stored beside silver."""
    return _replaced(spark, base, "quarantine_tracking", silver.quarantine(bronze_messages(spark, base)))


def dedup_tracking(spark: SparkSession, base: str) -> DataFrame:
    return silver.duplicate_samples(bronze_messages(spark, base))


def _new_dimension(spark: SparkSession, base: str, entity: str) -> DataFrame:
    """Replace a sheet's text, typed and dimension tables."""
    sheet = read_table(spark, base, SHEETS[entity])
    if not has_checkpoint_dir(spark):
        return tables.DIMENSIONS[entity][1](sheet)
    return tables.store_dimension(_store(spark, base), entity, sheet, _made_from(spark, base, (SHEETS[entity],)))


def dim_game(spark: SparkSession, base: str) -> DataFrame:
    return _new_dimension(spark, base, "game")


def dim_play(spark: SparkSession, base: str) -> DataFrame:
    return _new_dimension(spark, base, "play")


def dim_player(spark: SparkSession, base: str) -> DataFrame:
    return _new_dimension(spark, base, "player")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return silver.tracking_rule_failures(bronze_messages(spark, base)).unionByName(
        dimensions.sheet_rule_failures(
            read_table(spark, base, GAMES), read_table(spark, base, PLAYS), read_table(spark, base, ROSTER)
        )
    )


def dimension_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.key_conflicts(
        read_table(spark, base, GAMES), read_table(spark, base, PLAYS), read_table(spark, base, ROSTER)
    )


# -- separation fact and matchups ---------------------------------------------------

def _new_fact(spark: SparkSession, base: str) -> DataFrame:
    return _replaced(spark, base, "gold_fact_separation", facts.fact_separation(_silver(spark, base)))


def fact_separation(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored fact; the session setting ``yardline.game_id`` may name the one game to return."""
    return facts.restrict_to_game(_new_fact(spark, base), spark.conf.get("yardline.game_id", None))


STUDY_GAME_SETTING = "yardline.study.game_id"


def fact_separation_one_game(spark: SparkSession, base: str, game_id: str | None = None) -> DataFrame:
    """One game's facts from its stored samples, to refresh or study a single game.

    The game comes from the argument, else from the session setting
    ``yardline.study.game_id``; ``'TODOS'`` (or neither) keeps all games.
    """
    chosen = game_id or spark.conf.get(STUDY_GAME_SETTING, facts.ALL_GAMES)
    return facts.fact_separation(_silver(spark, base, None if chosen == facts.ALL_GAMES else chosen))


def fact_separation_whole_seconds(spark: SparkSession, base: str) -> DataFrame:
    return facts.fact_separation_whole_seconds(_silver(spark, base))


def frame_pairs(spark: SparkSession, base: str) -> DataFrame:
    return facts.receiver_defender_pairs(_silver(spark, base))


def matchup_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return matchups.matchup_leaderboard(
        _fact(spark, base), _dimension(spark, base, "player"), _dimension(spark, base, "play")
    )


def matchup_leaderboard_whole_seconds(spark: SparkSession, base: str) -> DataFrame:
    return matchups.matchup_leaderboard(
        fact_separation_whole_seconds(spark, base), _dimension(spark, base, "player"), _dimension(spark, base, "play")
    )


def matchup_third_down(spark: SparkSession, base: str) -> DataFrame:
    return matchups.matchup_leaderboard(
        _fact(spark, base), _dimension(spark, base, "player"), _dimension(spark, base, "play"),
        down=3, min_plays=3,
    )


def top_matchups_per_team(spark: SparkSession, base: str) -> DataFrame:
    return matchups.top_matchups_per_team(
        _fact(spark, base), _dimension(spark, base, "player"), _dimension(spark, base, "play")
    )


def matchup_leaderboard_by_id(spark: SparkSession, base: str) -> DataFrame:
    return matchups.matchups_by_id(_fact(spark, base), _dimension(spark, base, "play"))


def separation_by_coverage(spark: SparkSession, base: str) -> DataFrame:
    return matchups.separation_by_play_attribute(
        _fact(spark, base), _dimension(spark, base, "play"), folded(F.col("expected_coverage")), "coverage"
    )


def coverage_tendencies(spark: SparkSession, base: str) -> DataFrame:
    return scouting.coverage_tendencies(_silver(spark, base), _dimension(spark, base, "play"))


def separation_by_down(spark: SparkSession, base: str) -> DataFrame:
    return matchups.separation_by_play_attribute(
        _fact(spark, base), _dimension(spark, base, "play"), F.col("down"), "down"
    )


def receiver_separation_profile(spark: SparkSession, base: str) -> DataFrame:
    return analytics.receiver_separation_profile(_fact(spark, base))


def defender_coverage_profile(spark: SparkSession, base: str) -> DataFrame:
    return analytics.defender_coverage_profile(_fact(spark, base))


def closest_approach_per_play(spark: SparkSession, base: str) -> DataFrame:
    return analytics.closest_approach_per_play(_fact(spark, base))


def approx_separation_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_separation_quantiles(_fact(spark, base))


# -- tracking reports ---------------------------------------------------------------

def top_speed_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_speed_leaderboard(_silver(spark, base))


def team_speed_profile(spark: SparkSession, base: str) -> DataFrame:
    return analytics.team_speed_profile(_silver(spark, base))


def live_vs_huddle_workload(spark: SparkSession, base: str) -> DataFrame:
    return analytics.live_vs_huddle_workload(_silver(spark, base))


def approx_speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_speed_quantiles(_silver(spark, base))


def approx_distinct_players(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_distinct_players(_silver(spark, base))


def player_distance_covered(spark: SparkSession, base: str) -> DataFrame:
    return analytics.player_distance_covered(_silver(spark, base))


def player_speed_bands(spark: SparkSession, base: str) -> DataFrame:
    return analytics.player_speed_bands(_silver(spark, base))


def receiver_route_depth(spark: SparkSession, base: str) -> DataFrame:
    return analytics.receiver_route_depth(_silver(spark, base))


def defender_closing_speed(spark: SparkSession, base: str) -> DataFrame:
    return analytics.defender_closing_speed(_fact(spark, base))


def play_duration_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.play_duration_summary(_silver(spark, base))


def frame_player_counts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.frame_player_counts(_silver(spark, base))


def sensor_gaps(spark: SparkSession, base: str, max_gap_ms: int = 1500) -> DataFrame:
    return analytics.sensor_gaps(_silver(spark, base), max_gap_ms)


def frame_alignment(spark: SparkSession, base: str) -> DataFrame:
    return analytics.frame_alignment(_silver(spark, base))


def orphan_tracking_plays(spark: SparkSession, base: str) -> DataFrame:
    return analytics.orphan_tracking_plays(_silver(spark, base), _dimension(spark, base, "play"))


def unknown_tracked_players(spark: SparkSession, base: str) -> DataFrame:
    return analytics.unknown_tracked_players(_silver(spark, base), _dimension(spark, base, "player"))


def play_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    return analytics.play_coverage_report(_silver(spark, base), _dimension(spark, base, "play"))


def game_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.game_summary(_silver(spark, base), _dimension(spark, base, "game"))


def game_conditions_speed(spark: SparkSession, base: str) -> DataFrame:
    return analytics.game_conditions_speed(_silver(spark, base), _dimension(spark, base, "game"))


# -- features ---------------------------------------------------------------------

def player_features(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored player features."""
    return _replaced(spark, base, "gold_player_features", features.player_features(_silver(spark, base)))


def play_trajectory(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored play trajectories."""
    return _replaced(spark, base, "gold_play_trajectory", features.play_trajectory(_silver(spark, base)))


def player_features_files(spark: SparkSession, base: str) -> DataFrame:
    """Player features of the file route, in a table of their own."""
    return _replaced(spark, base, "files_gold_player_features", features.player_features(_files_silver(spark, base)), (LANDING,))


def play_trajectory_files(spark: SparkSession, base: str) -> DataFrame:
    """Play trajectories of the file route, in a table of their own."""
    return _replaced(spark, base, "files_gold_play_trajectory", features.play_trajectory(_files_silver(spark, base)), (LANDING,))


def play_features(spark: SparkSession, base: str) -> DataFrame:
    return features.play_features(_silver(spark, base))


# -- work folders ---------------------------------------------------------------------

def _run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and checkpoints, under the shared checkpoint dir."""
    return f"{checkpoint_dir(spark)}/yardline-runs/{name}-{uuid.uuid4().hex[:12]}"


def _input_tag(base: str) -> str:
    return hashlib.md5(base.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _stream_of_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """An input table read as a stream of Parquet files (stands in for a live topic).

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder is streamed directly.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if incremental.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


# -- raw feed audits ----------------------------------------------------------------

def malformed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable records; the raw records are also written to a quarantine table."""
    records = read_table(spark, base, MESSAGES)
    listed = audits.malformed_messages(records)
    quarantine = _run_folder(spark, "quarantine_messages")
    records.where(audits.malformed_reason().isNotNull()).write.parquet(quarantine)
    return listed


def kafka_offset_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.kafka_offset_audit(read_table(spark, base, MESSAGES))


def late_arrivals(spark: SparkSession, base: str, lag_seconds: int = 300) -> DataFrame:
    return audits.late_arrivals(read_table(spark, base, MESSAGES), lag_seconds)


def duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    return audits.duplicate_messages(read_table(spark, base, MESSAGES))


def landing_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.landing_file_audit(read_table(spark, base, LANDING))


def route_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Live messages against their file archive, play by play."""
    return audits.route_reconciliation(bronze_messages(spark, base), bronze_files(spark, base))


def rescued_fields(spark: SparkSession, base: str) -> DataFrame:
    return audits.rescued_field_counts(bronze_files(spark, base))


# -- ingestion, archive and publish ------------------------------------------------------

def bronze_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into the bronze table (checkpointed append) and return its rows."""
    run = _run_folder(spark, "bronze_messages")
    q = ingest.append_to_table(decode_records(_stream_of_table(spark, base, MESSAGES)), run + "/table", run + "/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(run + "/table").drop("ingested_at")


def bronze_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Stream landed lines into the file route's bronze table (checkpointed append) and return its rows."""
    run = _run_folder(spark, "bronze_files")
    q = ingest.append_to_table(decode_lines(_stream_of_table(spark, base, LANDING)), run + "/table", run + "/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(run + "/table").drop("ingested_at")


def bronze_from_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Export the sheets as CSV, load the files into the sheets' bronze tables and return all rows as text cells."""
    run, rows = _run_folder(spark, "sheets"), []
    for entity, name in SHEETS.items():
        sheet = read_table(spark, base, name)
        write_sheet_csv(sheet, f"{run}/{name}")
        loaded = tables.store_table(_store(spark, base), f"bronze_dim_{entity}", read_sheet_csv(spark, f"{run}/{name}", sheet.columns))
        rows.append(loaded.select(F.lit(name).alias("sheet"), F.array(*sheet.columns).alias("cells")))
    return rows[0].union(rows[1]).union(rows[2])


def archive_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Fill gaps of the message route from landed files and return the fact of all games.

    The tables stay for as long as the messages do: a later run reads new files only.
    """
    store = _store(spark, base)
    root = f"{store.root}/backfill/{_input_tag(_made_from(spark, base, (MESSAGES,)))}"
    merging.backfill_from_files(_stream_of_table(spark, base, LANDING), bronze_messages(spark, base), root).awaitTermination()
    store.point("backfilled_tracking", root + "/tracking", layer="silver", comment="Message samples, with gaps filled from files")
    store.point("backfilled_fact_separation", root + "/fact", layer="gold", comment="Separation fact of the backfilled samples")
    return merging.read_backfilled_fact(spark, root)


def archive_replay(spark: SparkSession, base: str) -> DataFrame:
    """Archive payloads as text files from the stream, then reload them through the file route."""
    run = _run_folder(spark, "archive")
    q = ingest.archive_payloads(_stream_of_table(spark, base, MESSAGES), run + "/archive", run + "/_checkpoint")
    q.awaitTermination()
    return decode_lines(ingest.read_archive(spark, run + "/archive"), keep_blank=True).select(*PAYLOAD_COLUMNS)


def publish_json(spark: SparkSession, base: str, topic: str = "tracking.clean") -> DataFrame:
    """Encode silver samples as wire messages and write them in the broker layout."""
    messages = ingest.to_wire_messages(_silver(spark, base))
    run = _run_folder(spark, "publish")
    ingest.publish(messages, topic, table_path=run + "/outbox")
    return spark.read.parquet(run + "/outbox").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# -- refresh and maintenance ----------------------------------------------------------------

def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replace every stored table, from the broker records and sheets to the leaderboard."""
    return tables.full_refresh(_store(spark, base), *(read_table(spark, base, name) for name in (MESSAGES, GAMES, PLAYS, ROSTER)))


def clustered_rewrite(spark: SparkSession, base: str) -> DataFrame:
    """Silver rewritten clustered by player (the player dimension likewise, by player_sk)."""
    run = _run_folder(spark, "clustered")
    tables.clustered_rewrite(_dimension(spark, base, "player"), run + "/dim_player_by_player", "player_sk")
    return tables.clustered_rewrite(_silver(spark, base), run + "/silver_by_player", "player_id", ["game_id", "timestamp"])


def table_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Row count and size of stored silver, computed on a catalog table of its own."""
    store, run = _store(spark, base), _run_folder(spark, "stats")
    _silver(spark, base).write.parquet(run + "/silver_tracking")
    return tables.analyze_table(spark, run + "/silver_tracking", "silver_tracking", database=store.database + "_statistics")


# -- incremental ------------------------------------------------------------------------------

def silver_tracking_incremental(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    merger = incremental.IncrementalSilver(spark, _run_folder(spark, "silver_incremental"))
    for batch_id, batch in enumerate(incremental.time_ordered_batches(bronze_messages(spark, base), batches)):
        merger.merge_batch(batch, batch_id)
    return merger.table().select(*SILVER_COLUMNS)


def player_features_incremental(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    root = _run_folder(spark, "features_incremental")
    incremental.run_backfill(spark, bronze_messages(spark, base), root, batches, derived=("player_features",))
    return incremental.read_player_features(spark, root + "/player_features")


def fact_separation_by_game_refresh(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    root = _run_folder(spark, "fact_incremental")
    incremental.run_backfill(spark, bronze_messages(spark, base), root, batches, derived=("fact",))
    return incremental.read_fact_table(spark, root + "/fact")


# -- streaming monitors -------------------------------------------------------------------------

def stream_ingest_rate(spark: SparkSession, base: str) -> DataFrame:
    """Ingest rates, added up from what each micro-batch of the topic appended."""
    run = _run_folder(spark, "ingest_rate")
    stream = _stream_of_table(spark, base, MESSAGES)
    monitors.append_parts(stream, monitors.ingest_rate, run + "/parts", run + "/_checkpoint").awaitTermination()
    return monitors.total_ingest_rate(monitors.read_parts(spark, run + "/parts"))


def _silver_stream(spark: SparkSession, base: str, run: str) -> DataFrame:
    """Silver samples as a stream of files."""
    rows = _silver(spark, base)
    rows.write.parquet(run + "/silver")
    return spark.readStream.schema(rows.schema).parquet(run + "/silver")


def stream_player_load_windows(spark: SparkSession, base: str) -> DataFrame:
    run = _run_folder(spark, "load_windows")
    stream = _silver_stream(spark, base, run)
    monitors.append_parts(stream, monitors.player_load_parts, run + "/parts", run + "/_checkpoint").awaitTermination()
    return monitors.player_load_windows(monitors.read_parts(spark, run + "/parts"))


def live_player_board(spark: SparkSession, base: str) -> DataFrame:
    """Every player's latest sample per game, kept current from the stream of records."""
    run = _run_folder(spark, "player_board")
    merging.keep_player_board(_stream_of_table(spark, base, MESSAGES), run).awaitTermination()
    return merging.read_player_board(spark, run)


def stream_live_separation(spark: SparkSession, base: str) -> DataFrame:
    run = _run_folder(spark, "live_separation")
    q = ingest.append_to_table(monitors.live_separation(_stream_of_table(spark, base, MESSAGES)), run + "/out", run + "/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(run + "/out").drop("ingested_at")


def stream_play_close_features(spark: SparkSession, base: str) -> DataFrame:
    run = _run_folder(spark, "play_close")
    stream = _silver_stream(spark, base, run)
    q = ingest.append_to_table(monitors.play_close_features(stream), run + "/out", run + "/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(run + "/out").drop("ingested_at")


# -- play success model ------------------------------------------------------------------------

def _training_rows(spark: SparkSession, base: str) -> DataFrame:
    return scoring.labelled_features(play_features(spark, base), scoring.play_labels(read_table(spark, base, PLAYS)))


def play_model_training(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Train the forest on labelled plays, save it, and report the training set size."""
    training = _training_rows(spark, base)
    scoring.save_model(_store(spark, base), f"play_success_{seed}", scoring.train(training, seed))
    return scoring.training_summary(training)


def _model(spark: SparkSession, base: str, seed: int):
    """The saved model, trained first if none is saved."""
    if not _store(spark, base).notes(f"play_success_{seed}"):
        play_model_training(spark, base, seed)
    return scoring.saved_model(_store(spark, base), f"play_success_{seed}")


def play_wide_table(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored wide table of plays, made from stored silver, fact and dimensions."""
    sources = [_silver(spark, base), _fact(spark, base), _dimension(spark, base, "play"), _dimension(spark, base, "game")]
    if not has_checkpoint_dir(spark):
        return modelling.play_wide_table(features.play_features(sources[0]), *sources[1:])
    return modelling.refresh_play_wide_table(_store(spark, base), made_from=_made_from(spark, base, (MESSAGES, PLAYS, GAMES)))


def play_model_tuning(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Cross-validate the model's inputs and depth, save the best model as ``play_success_tuned`` and report all candidates."""
    wide = _current(spark, base, "gold_play_wide", lambda: play_wide_table(spark, base), (MESSAGES, PLAYS, GAMES))
    candidates, plays, model = modelling.tune_play_model(wide, seed)
    if model is not None:
        scoring.save_model(_store(spark, base), "play_success_tuned", model)
    report = spark.createDataFrame(
        [(c.feature_set, c.max_depth, plays, c.mean_auc, c is candidates[0]) for c in candidates],
        "feature_set string, max_depth int, plays bigint, mean_auc double, chosen boolean")
    return _replaced(spark, base, "gold_play_model_tuning", report, (MESSAGES, PLAYS, GAMES))


def play_scores(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Scores from the saved model (trained first if none is saved), written as the scored table."""
    return _replaced(spark, base, "gold_play_scores", scoring.score(_model(spark, base, seed), play_features(spark, base)), (MESSAGES, PLAYS))


def play_scores_preview(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return play_scores(spark, base, seed).limit(10)


def confidence_bands(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return scoring.band_summary(play_scores(spark, base, seed))


def play_scores_placeholder_labels(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Scores from a forest trained on seeded random placeholder labels, as first published."""
    feats = play_features(spark, base)
    model = scoring.train(scoring.placeholder_labels(feats, seed), seed)
    return scoring.score(model, feats)


def play_model_evaluation(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return scoring.evaluate_by_game(_training_rows(spark, base), seed)


def feature_importance(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return scoring.feature_importance(spark, _model(spark, base, seed))


def play_clusters(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return scoring.play_clusters(play_features(spark, base), seed=seed)
