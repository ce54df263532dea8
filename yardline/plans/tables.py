"""The tables of a refresh, clustered rewrites and catalog statistics.

Each stage of a refresh reads back what the stage before it wrote, which also cuts
the lineage between layers: a lost executor recomputes from the last written table,
not from the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from . import dimensions, facts, features, matchups, silver
from .store import TableStore
from ..sources.messages import decode_records

# How each table is stored: its layer and description, whether it is partitioned by game, and its clock columns.
TABLES = {
    "bronze_tracking": dict(layer="bronze", comment="Decoded broker records with broker lineage", stamps=["ingested_at"]),
    "silver_tracking": dict(layer="silver", comment="Tracking samples: deduplicated, typed, rounded and validated", by_game=True, stamps=["ingested_at", "silver_processed_at"]),
    "quarantine_tracking": dict(layer="silver", comment="Deduplicated samples removed by the drop rules, with the rules they failed", by_game=True),
    "gold_player_features": dict(layer="gold", comment="Per player and game workload features"),
    "gold_play_trajectory": dict(layer="gold", comment="Per play ordered trajectory, top speed and players tracked"),
    "gold_fact_separation": dict(layer="gold", comment="Nearest cornerback and separation per receiver and frame", by_game=True),
    "quality_rule_failures": dict(layer="silver", comment="Failures per data-quality rule"),
    "files_silver_tracking": dict(layer="silver", comment="Tracking samples of the file route", by_game=True, stamps=["silver_processed_at"]),
    "files_gold_player_features": dict(layer="gold", comment="Per player and game workload features of the file route"),
    "files_gold_play_trajectory": dict(layer="gold", comment="Per play ordered trajectory of the file route"),
    "merged_silver_tracking": dict(layer="silver", comment="Tracking samples of both routes, none counted twice", by_game=True, stamps=["silver_processed_at"]),
    "gold_play_model_tuning": dict(layer="gold", comment="Cross-validated candidates of the play success model"),
    "gold_play_scores": dict(layer="gold", comment="Success probability and confidence band of every play"),
} | {
    f"{layer}_dim_{entity}": dict(layer=layer, comment=f"{entity.capitalize()} {what}", stamps=["ingestion_timestamp"] if layer == "silver" else [])
    for entity in ("game", "play", "player") for layer, what in (("bronze", "sheet as landed text"), ("silver", "sheet with typed cells"), ("gold", "dimension"))
}
DIMENSIONS = {
    "game": (dimensions.typed_games, dimensions.dim_game),
    "play": (dimensions.typed_plays, dimensions.dim_play),
    "player": (dimensions.typed_players, dimensions.dim_player),
}


def store_table(store: TableStore, table: str, rows: DataFrame, made_from: str = "") -> DataFrame:
    """Replace one of the ``TABLES`` and return its stored rows."""
    return store.replace(table, rows, made_from=made_from, **TABLES[table])


def store_dimension(store: TableStore, entity: str, sheet: DataFrame, made_from: str = "") -> DataFrame:
    """Replace a sheet's three tables (text, typed, dimension) and return the dimension."""
    typed, dimension = DIMENSIONS[entity]
    landed = store_table(store, f"bronze_dim_{entity}", sheet, made_from)
    store_table(store, f"silver_dim_{entity}", typed(landed), made_from)
    return store_table(store, f"gold_dim_{entity}", dimension(landed), made_from)


def full_refresh(store: TableStore, records: DataFrame, games: DataFrame, plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Run the chain from broker records and sheets to the matchup leaderboard.

    Replaces bronze, silver, quarantine, the two feature tables, the sheets' tables, the
    fact and the rule failure counts; returns the leaderboard of the stored tables.
    """
    bronze = store_table(store, "bronze_tracking", decode_records(records))
    samples = store_table(store, "silver_tracking", silver.silver_from_messages(bronze))
    store_table(store, "quarantine_tracking", silver.quarantine(bronze))
    store_table(store, "gold_player_features", features.player_features(samples))
    store_table(store, "gold_play_trajectory", features.play_trajectory(samples))
    for entity, sheet in (("game", games), ("play", plays), ("player", roster)):
        store_dimension(store, entity, sheet)
    sheets = (store.read(f"bronze_dim_{entity}") for entity in DIMENSIONS)
    store_table(store, "quality_rule_failures", silver.tracking_rule_failures(bronze).unionByName(dimensions.sheet_rule_failures(*sheets)))
    fact = store_table(store, "gold_fact_separation", facts.fact_separation(samples))
    return matchups.matchup_leaderboard(fact, store.read("gold_dim_player"), store.read("gold_dim_play"))


def clustered_rewrite(df: DataFrame, path: str, cluster_by: str, then_by: Sequence[str] = ()) -> DataFrame:
    """Rewrite rows to ``path`` range-partitioned and sorted by ``cluster_by``.

    Each output file then covers a narrow key range, so Parquet min/max
    statistics let a filter or join on that column skip most files.  The
    ``then_by`` columns extend the range key so that one very frequent value
    is split over several files instead of one task.  Adaptive execution chooses
    the number of files.  The original table is left untouched; returns the
    rewritten rows.
    """
    keys = [cluster_by, *then_by]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def analyze_table(spark: SparkSession, path: str, table_name: str, database: str = "yardline") -> DataFrame:
    """Register the Parquet folder as a catalog table and compute its statistics.

    Returns table_name, row_count and size_bytes as stored in the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{table_name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS")
    stats = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Statistics'").first()
    size, rows = 0, 0
    if stats is not None:
        for part in stats["data_type"].split(","):
            value, unit = part.strip().split(" ", 1)
            if unit.startswith("bytes"):
                size = int(value)
            elif unit.startswith("rows"):
                rows = int(value)
    return spark.createDataFrame([(table_name, rows, size)], "table_name string, row_count bigint, size_bytes bigint")
