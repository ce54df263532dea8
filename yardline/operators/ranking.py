"""Ranking inside groups and over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (``row_number``).

    The ``rank <= k`` filter lets Spark insert a group limit on the map side,
    so at most k rows per group and task cross the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, value_col: str, descending: bool, tie_cols: Sequence[str],
                      rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n by ``value_col`` (nulls last), ties by ``tie_cols``.

    A plain ``row_number()`` over an unpartitioned window would move every row
    into one task.  Instead, rows are counted per distinct value (a small
    summary when the value is rounded or low-cardinality), each value gets the
    number of rows ordered before it, and rows are numbered inside their value
    with a window partitioned by that value.
    """
    value = F.col(value_col)
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    offsets = counts.select(
        value_col,
        (F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).select(F.col(value_col).alias("_v"), F.coalesce("_before", F.lit(0)).alias("_before"))
    # No explicit hint: counting the summary first would recompute ``df``.
    # Adaptive execution sees the summary's measured size after its shuffle and
    # broadcasts it when small, keeping a shuffle join otherwise.
    within = Window.partitionBy(value_col).orderBy(*[F.col(c).asc_nulls_first() for c in tie_cols])
    return (
        df.join(offsets, value.eqNullSafe(F.col("_v")))
        .withColumn(rank_col, (F.col("_before") + F.row_number().over(within)).cast("int"))
        .drop("_v", "_before")
    )
