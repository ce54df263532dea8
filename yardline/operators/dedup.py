"""Keyed deduplication with a chosen survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (nulls equal to each other): the first by ``order``, ascending.

    Written as ``row_number() == 1`` so Spark plans it as one shuffle on the
    keys with a per-partition sort, and inserts a map-side group limit before
    the shuffle.  Keys include high-cardinality columns (player, millisecond),
    so even a game holding a large share of the rows spreads over all tasks.

    The window is partitioned by a struct of the keys (same groups, nulls
    still equal).  Partitioning by plain key columns would let later filters
    on a key be pushed below the window into whatever computes the keys; when
    that is JSON decoding, each pushed filter would parse every message again.
    """
    w = Window.partitionBy(F.struct(*keys)).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_survivor", F.row_number().over(w)).where("_survivor = 1").drop("_survivor")


def copies_report(df: DataFrame, keys: Sequence[str], compared: Sequence[str], order: Sequence[str],
                  survivor_cols: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with copy and variant counts.

    ``variants`` counts distinct combinations of ``compared`` (nulls equal, NaN
    equal to NaN).  The ``survivor_cols`` of the row ``keep_first`` would keep
    are returned as ``kept_<name>``: the minimum of a struct led by the
    ordering columns, so the whole report is one aggregation.
    """
    order_struct = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("s_" + c) for c in survivor_cols])
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*compared)).alias("variants"),
        F.min(order_struct).alias("_first"),
    )
    return agg.where("copies > 1").select(
        *keys, "copies", "variants",
        *[F.col("_first").getField("s_" + c).alias("kept_" + c) for c in survivor_cols],
    )
