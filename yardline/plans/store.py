"""Tables with a lasting name, replaced as a whole.

A refresh writes a new version of a table into its own folder and then points the
name at it.  The name is a view of that folder in the session's catalog, so the switch
is one catalog change: a reader sees the old rows or the new ones, never a mix, and a
query that already runs on the old version can finish.  Old versions stay until the
owner of the folder removes them.

Tables that are read game by game are partitioned by ``game_key``.  Null, empty text and
every id have a key of their own there, while ``game_id`` stays an ordinary column and
comes back as it was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAME_KEY = "game_key"
# Clock columns of stored tables; they differ between runs and are left out of what readers get.
STAMPS = ("ingested_at", "silver_processed_at", "ingestion_timestamp")
# Ids with more bytes than this are hashed, since a partition is a folder.
LONGEST_ID = 60


def game_key(game_id: Column) -> Column:
    """Partition of a game: text that is never null, and differs between null, empty text and every id."""
    hashed = F.concat(F.lit("hash-"), F.sha2(game_id.cast("binary"), 256))
    return F.when(game_id.isNull(), F.lit("none")).when(F.octet_length(game_id) > LONGEST_ID, hashed).otherwise(F.concat(F.lit("game-"), game_id))


def of_game(rows: DataFrame, game_id: str) -> DataFrame:
    """Rows of one game; a table partitioned by ``game_key`` reads that game's files only."""
    return rows.where((F.col(GAME_KEY) == game_key(F.lit(game_id))) & (F.col("game_id") == game_id))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """The tables of one database, with their files below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def replace(self, table: str, rows: DataFrame, *, by_game: bool = False, stamps: Sequence[str] = (), layer: str = "", comment: str = "", made_from: str = "") -> DataFrame:
        """Write a new version of a table, switch its name to it and return its rows.

        ``stamps`` are columns that take the time of writing.  ``layer`` (bronze, silver or
        gold), ``comment`` and ``made_from`` (a mark of the inputs) are kept with the name.
        """
        path = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        stored = rows.withColumns({s: F.current_timestamp() for s in stamps})
        if by_game:
            stored = stored.withColumn(GAME_KEY, game_key(F.col("game_id"))).hint("rebalance", F.col(GAME_KEY))
            stored.write.partitionBy(GAME_KEY).parquet(path)
            if not self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").head(1):
                stored.limit(0).write.mode("append").parquet(path)  # a file that tells the columns of an empty table
        else:
            stored.write.parquet(path)
        self.point(table, path, layer=layer, comment=comment, made_from=made_from)
        return self.read(table)

    def point(self, table: str, path: str, *, layer: str = "", comment: str = "", made_from: str = "") -> None:
        """Let a table's name stand for the rows in a folder."""
        notes = {"quality": layer, "made_from": made_from, "folder": path}
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} COMMENT {_text(comment)} "
            f"TBLPROPERTIES ({', '.join(f'{_text(k)} = {_text(v)}' for k, v in notes.items())}) AS SELECT * FROM parquet.`{path}`")

    def read(self, table: str, game_id: str | None = None) -> DataFrame:
        """The current rows of a table, or those of one game, without partition and clock columns."""
        rows = self.spark.table(self.name(table))
        return (rows if game_id is None else of_game(rows, game_id)).drop(GAME_KEY, *STAMPS)

    def notes(self, table: str) -> dict[str, str]:
        """What was kept with the name; empty if there is no such table or its files are gone."""
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return {}
        notes = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(notes.get("folder", "/"))
        there = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
        return notes if there else {}


def mark_of_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """A mark that changes when files below the paths are added, removed or rewritten; contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
    return f"{mark[0]}:{mark[1]}"
