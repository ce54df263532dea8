"""Named data-quality rules.

A rule is a SQL predicate with a name and an action.  ``drop`` rules remove the
rows that fail; ``warn`` rules keep every row and only count.  A null result
counts as a failure.  Failure counts for any number of rules come from one
aggregation over the checked rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str  # Spark SQL boolean expression over the checked columns
    action: str  # "drop" or "warn"

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Rule names, predicates and actions of the tracking feed and the three sheets
# (Spanish names as the pipeline has always published them; bounds inclusive).
TRACKING_RULES = [
    Rule("velocidad_valida", "speed_mph >= 0.0 AND speed_mph <= 30.0", "drop"),
    Rule("ritmo_cardiaco_valido", "heart_rate_bpm IS NOT NULL", "drop"),
]
GAME_RULES = [
    Rule("game_id_valido", "game_id IS NOT NULL AND game_id <> ''", "drop"),
    Rule("equipos_validos", "home_team IS NOT NULL AND away_team IS NOT NULL", "drop"),
    Rule("temporada_coherente", "season >= 2000 AND season <= 2026", "warn"),
    Rule("temperatura_logica", "temperature_f >= -20 AND temperature_f <= 120", "warn"),
]
PLAY_RULES = [
    Rule("llaves_jugada_validas", "play_id IS NOT NULL AND game_id IS NOT NULL", "drop"),
    Rule("down_valido", "down >= 1 AND down <= 4", "warn"),
    Rule("quarter_valido", "quarter >= 1 AND quarter <= 5", "warn"),
    Rule("distancia_positiva", "distance_to_first >= 0", "warn"),
]
PLAYER_RULES = [
    Rule("player_id_valido", "player_sk IS NOT NULL AND player_sk <> ''", "drop"),
    Rule("nombre_valido", "full_name IS NOT NULL", "drop"),
    Rule("peso_coherente", "weight_lbs >= 140 AND weight_lbs <= 400", "warn"),
    Rule("estatura_coherente", "height_in >= 60 AND height_in <= 90", "warn"),
]


def apply_drop_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every ``drop`` rule."""
    drops = [r.passes() for r in rules if r.action == "drop"]
    if not drops:
        return df
    return df.where(reduce(lambda a, b: a & b, drops))


def failed_rules(rules: Sequence[Rule], action: str | None = "drop") -> Column:
    """Sorted array of the names of the rules a row fails."""
    chosen = [r for r in rules if action is None or r.action == action]
    return F.array_sort(F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in chosen])))


def rule_failures(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, rule, action, checked, failures."""
    counts = df.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(~r.passes()).alias("f%d" % i) for i, r in enumerate(rules)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                F.col("f%d" % i).alias("failures"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), "checked", F.inline(rows)).select(
        "table_name", "rule", "action", "checked", "failures"
    )
