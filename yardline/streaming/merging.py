"""Tables that follow a stream whose rows may come late, twice or in any order.

The state is the best copy of every sample, in one partition per game.  A batch is
merged into the games it touches, and what is derived from them (the live board, merged
silver, the fact) is made anew for those games only.  The best copy doesn't depend on
the order in which copies come, so neither do the tables; running a batch again
changes nothing.  A batch costs as much as the games it touches are large, not as
much as the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .incremental import FACT_SCHEMA, SILVER_SCHEMA, path_exists, refresh_games
from ..plans.analytics import player_board
from ..plans.facts import fact_separation
from ..plans.silver import file_copies, first_copies, message_copies, silver_from_copies
from ..plans.store import GAME_KEY, game_key
from ..sources.landing import decode_lines
from ..sources.messages import decode_records

COPY_SCHEMA = SILVER_SCHEMA.replace("timestamp timestamp", "timestamp bigint") + (
    ", route string, route_rank int, came_at timestamp, partition int, offset bigint, source_file string")
BOARD_SCHEMA = (
    "game_id string, player_id string, timestamp timestamp, play_id string, play_status string, team string, position string, "
    "x_coord double, y_coord double, speed_mph double, heart_rate_bpm int, stamina_pct double")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {GAME_KEY} string").parquet(path)


class SampleCopies:
    """The best copy of every sample, rejected ones included."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exist(self) -> bool:
        return path_exists(self.spark, self.path)

    def rows(self) -> DataFrame:
        return _read(self.spark, self.path, COPY_SCHEMA)

    def merge(self, copies: DataFrame) -> DataFrame:
        """Merge more copies in; returns the keys of the games that they belong to."""
        copies = first_copies(copies).withColumn(GAME_KEY, game_key(F.col("game_id"))).persist()
        try:
            games = self.spark.createDataFrame(copies.select(GAME_KEY).distinct().collect(), f"{GAME_KEY} string")
            known = [self.rows().join(F.broadcast(games), GAME_KEY, "left_semi").select(*copies.columns)] if self.exist() else []
            merged = copies.unionByName(known[0]) if known else copies
            (
                first_copies(merged).hint("rebalance", F.col(GAME_KEY))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(GAME_KEY).parquet(self.path)
            )
        finally:
            copies.unpersist()
        return games


def _start(stream: DataFrame, checkpoint: str, merge, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def keep_player_board(records: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep every player's latest valid sample per game current from a stream of broker records."""
    spark = records.sparkSession
    copies = SampleCopies(spark, root + "/copies")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        games = copies.merge(message_copies(decode_records(batch)))
        refresh_games(spark, copies.rows(), games, lambda rows: player_board(silver_from_copies(rows)), root + "/board")

    return _start(records, root + "/_checkpoint", merge, available_now)


def read_player_board(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root + "/board", BOARD_SCHEMA).drop(GAME_KEY)


def backfill_from_files(lines: DataFrame, bronze: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Fill gaps in the tracking of ``bronze`` messages from a stream of landed lines.

    The first run under ``root`` starts from the messages.  A file sample enters only where no
    message, valid or rejected, told of it; the fact is made anew for the games that hold
    such samples among those that a batch touched.
    """
    spark = lines.sparkSession
    copies = SampleCopies(spark, root + "/copies")
    merged = lambda rows: silver_from_copies(rows)
    if not path_exists(spark, root + "/fact"):
        games = copies.merge(message_copies(bronze))
        refresh_games(spark, copies.rows(), games, merged, root + "/tracking")
        refresh_games(spark, read_backfilled(spark, root, keyed=True), games, fact_separation, root + "/fact")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        touched = copies.merge(file_copies(decode_lines(batch)))
        refresh_games(spark, copies.rows(), touched, merged, root + "/tracking")
        tracking = read_backfilled(spark, root, keyed=True)
        gained = tracking.where("route = 'files'").join(F.broadcast(touched), GAME_KEY, "left_semi").select(GAME_KEY)
        refresh_games(spark, tracking, gained, fact_separation, root + "/fact")

    return _start(lines, root + "/_checkpoint", merge, available_now)


def read_backfilled(spark: SparkSession, root: str, keyed: bool = False) -> DataFrame:
    """Merged tracking samples with their ``route``."""
    rows = _read(spark, root + "/tracking", SILVER_SCHEMA + ", route string")
    return rows if keyed else rows.drop(GAME_KEY)


def read_backfilled_fact(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root + "/fact", FACT_SCHEMA).drop(GAME_KEY)
