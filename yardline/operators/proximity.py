"""Nearest-neighbour search between two roles inside a frame.

A frame is a set of samples that share the frame keys (game, play and
timestamp).  For every sample of the first role (receivers) we want the closest
sample of the second role (defenders) in the same frame.

Instead of joining the two roles (one shuffle per side, a sort-merge join that
materialises every pair as a row, then a window that sorts again), both roles
are shuffled once on the frame keys and gathered into two short arrays per
frame; the distances are then computed with array functions, row by row.  A
frame holds at most the players on the field, so the arrays stay small and the
work per frame is receivers x defenders multiplications, never written out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def planar_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance in yards; null when any coordinate is null."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def _closest(member: Column, candidates: Column, tie_fields: Sequence[str]) -> Column:
    """The candidate nearest to ``member``: null distances last, then ties by ``tie_fields``."""
    ranked = F.transform(
        candidates,
        lambda c: F.struct(
            planar_distance(member["x"], member["y"], c["x"], c["y"]).isNull().alias("far"),
            planar_distance(member["x"], member["y"], c["x"], c["y"]).alias("distance"),
            *[c[f].alias(f) for f in tie_fields],
        ),
    )
    # array_min orders structs field by field: known distances first, then by
    # distance, then by the tie-break fields.
    return F.array_min(ranked)


def nearest_in_frame(
    samples: DataFrame,
    frame_keys: Sequence[str],
    role_col: str,
    seeker_role: str,
    target_role: str,
    seeker_fields: Sequence[str],
    target_tie_fields: Sequence[str],
    frame_cols: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per seeker sample whose frame holds at least one target.

    ``samples`` has the frame keys, ``role_col``, ``x_coord``, ``y_coord`` and the
    listed fields.  ``frame_cols`` may replace the frame keys by expressions
    (aliased to the key names).  Frames with a null key never match.

    Output: the frame keys, ``seeker`` (struct of ``seeker_fields``) and
    ``nearest`` (struct of ``distance`` and ``target_tie_fields``).
    """
    keys = list(frame_cols) if frame_cols is not None else [F.col(k) for k in frame_keys]
    roles = samples.where(F.col(role_col).isin(seeker_role, target_role)).select(
        *keys,
        F.col(role_col).alias("_role"),
        F.col("x_coord").alias("x"),
        F.col("y_coord").alias("y"),
        *sorted(set(seeker_fields) | set(target_tie_fields)),
    )
    roles = roles.where(" AND ".join("%s IS NOT NULL" % k for k in frame_keys))
    seeker_struct = F.struct(*[F.col(f) for f in seeker_fields], "x", "y")
    target_struct = F.struct(*[F.col(f) for f in target_tie_fields], "x", "y")
    frames = roles.groupBy(*frame_keys).agg(
        F.collect_list(F.when(F.col("_role") == seeker_role, seeker_struct)).alias("seekers"),
        F.collect_list(F.when(F.col("_role") == target_role, target_struct)).alias("targets"),
    )
    frames = frames.where((F.size("seekers") > 0) & (F.size("targets") > 0))
    paired = frames.select(
        *frame_keys,
        F.explode(
            F.transform(
                "seekers",
                lambda s: F.struct(
                    s.alias("seeker"),
                    _closest(s, F.col("targets"), target_tie_fields).alias("nearest"),
                ),
            )
        ).alias("_m"),
    )
    return paired.select(*frame_keys, F.col("_m.seeker").alias("seeker"), F.col("_m.nearest").alias("nearest"))


def frame_pairs(samples: DataFrame, frame_keys: Sequence[str], role_col: str, seeker_role: str,
                target_role: str) -> DataFrame:
    """Every (seeker, target) pair sharing a frame, with their distance.

    This is the raw proximity table; its size is the sum over frames of
    seekers x targets, so it is only built when the pairs themselves are
    wanted.
    """
    cols = [*frame_keys, "player_id", "x_coord", "y_coord"]
    s = samples.where(F.col(role_col) == seeker_role).select(*cols).alias("s")
    t = samples.where(F.col(role_col) == target_role).select(*cols).alias("t")
    cond = [F.col("s." + k) == F.col("t." + k) for k in frame_keys]
    return s.join(t, cond, "inner").select(
        *[F.col("s." + k).alias(k) for k in frame_keys],
        F.col("s.player_id").alias("receiver_id"),
        F.col("t.player_id").alias("defender_id"),
        planar_distance(F.col("s.x_coord"), F.col("s.y_coord"), F.col("t.x_coord"), F.col("t.y_coord"))
        .alias("distance_yards"),
    )
