"""Silver tracking: deduplicate, convert, round and validate samples.

Stage order matters and is kept: deduplicate first (the survivor is chosen by a
caller-given ordering, e.g. earliest broker time), convert the epoch
milliseconds to a UTC timestamp, round the acceleration, and only then apply
the drop rules.  A bad surviving copy therefore removes its sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import timestamp_of_millis
from ..operators.dedup import copies_report, keep_first
from ..operators.quality import TRACKING_RULES, apply_drop_rules, failed_rules, rule_failures
from ..schemas import PAYLOAD_COLUMNS, PAYLOAD_FIELDS, SAMPLE_KEY

MESSAGE_ORDER = ["kafka_timestamp", "partition", "offset"]
# Landed copies are ordered by arrival and file; copies inside one file are
# then ordered by their values, so a rerun keeps the same copy.
FILE_ORDER = ["arrived_at", "source_file", "play_status", "player_name", "position", "team", "x_coord", "y_coord",
              "speed_mph", "acceleration_m_s2", "heart_rate_bpm", "stamina_pct"]


def convert(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Epoch milliseconds to a UTC timestamp (milliseconds kept); acceleration to 2 places."""
    cols = []
    for c in PAYLOAD_COLUMNS:
        if c == "timestamp":
            cols.append(timestamp_of_millis(F.col("timestamp")).alias("timestamp"))
        elif c == "acceleration_m_s2":
            cols.append(F.round("acceleration_m_s2", 2).alias("acceleration_m_s2"))
        else:
            cols.append(F.col(c))
    return samples.select(*cols, *keep)


def deduplicated(bronze: DataFrame, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One converted sample per natural key, before validation."""
    return convert(keep_first(bronze, SAMPLE_KEY, order), keep)


def silver_from_messages(bronze: DataFrame) -> DataFrame:
    """Silver tracking from bronze rows of the broker route."""
    return apply_drop_rules(deduplicated(bronze, MESSAGE_ORDER), TRACKING_RULES)


def silver_from_files(bronze_files: DataFrame) -> DataFrame:
    """Silver tracking from bronze rows of the file route, keeping ``source_file``."""
    return apply_drop_rules(deduplicated(bronze_files, FILE_ORDER, keep=["source_file"]), TRACKING_RULES)


# Copies of one sample from both routes, best first: messages before files, then by each route's own order.
COPY_ORDER = ["route_rank", "came_at", "partition", "offset", "source_file", *FILE_ORDER[2:]]


def message_copies(bronze: DataFrame) -> DataFrame:
    """Bronze rows of the broker route in the layout that ``COPY_ORDER`` ranks."""
    return bronze.select(
        *PAYLOAD_COLUMNS, F.lit("messages").alias("route"), F.lit(0).alias("route_rank"), F.col("kafka_timestamp").alias("came_at"),
        "partition", "offset", F.lit(None).cast("string").alias("source_file"))


def file_copies(bronze_files: DataFrame) -> DataFrame:
    """Bronze rows of the file route in the layout that ``COPY_ORDER`` ranks."""
    return bronze_files.select(
        *PAYLOAD_COLUMNS, F.lit("files").alias("route"), F.lit(1).alias("route_rank"), F.col("arrived_at").alias("came_at"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), "source_file")


def first_copies(copies: DataFrame) -> DataFrame:
    """The best copy of every sample.  Applying it to parts first changes nothing, so copies can be merged as they come."""
    return keep_first(copies, SAMPLE_KEY, COPY_ORDER)


def silver_from_copies(chosen: DataFrame) -> DataFrame:
    """Silver samples, with their ``route``, from the best copy of each."""
    return apply_drop_rules(convert(chosen, keep=["route"]), TRACKING_RULES)


def silver_merged(bronze: DataFrame, bronze_files: DataFrame) -> DataFrame:
    """One silver table from both routes; a sample is never counted twice.

    The survivor of a key is a broker row when the key has one (chosen as in
    the broker route), otherwise the file row chosen as in the file route.
    """
    return silver_from_copies(first_copies(message_copies(bronze).unionByName(file_copies(bronze_files))))


def quarantine(bronze: DataFrame) -> DataFrame:
    """Deduplicated samples that fail a drop rule, with the failed rule names."""
    samples = deduplicated(bronze, MESSAGE_ORDER)
    return samples.withColumn("failed_rules", failed_rules(TRACKING_RULES)).where(F.size("failed_rules") > 0)


def tracking_rule_failures(bronze: DataFrame) -> DataFrame:
    """Failure counts of the tracking rules over deduplicated samples."""
    return rule_failures(deduplicated(bronze, MESSAGE_ORDER), "tracking", TRACKING_RULES)


def duplicate_samples(bronze: DataFrame) -> DataFrame:
    """Every natural key held by more than one bronze row, with the kept copy."""
    compared = [c for c in PAYLOAD_COLUMNS if c not in SAMPLE_KEY]
    return copies_report(bronze, SAMPLE_KEY, compared, MESSAGE_ORDER, ["partition", "offset"])


# Equivalent SQL (DuckDB) over the raw tables, stating what the silver jobs
# return.  The decoding follows the same typing rules as the Spark decoder;
# bare NaN tokens, which DuckDB's JSON reader rejects, are first rewritten to
# a marker string.


def _sql_string(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END AS {field}"


def _sql_double(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) "
        f"WHEN json_extract_string(j, '$.{field}') = '__bare_nan__' THEN CAST('NaN' AS DOUBLE) END AS {field}"
    )


def _sql_integral(field: str, kind: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract(j, '$.{field}') AS {kind}) END AS {field}"
    )


def _sql_field(field: str, kind: str) -> str:
    if kind == "string":
        return _sql_string(field)
    if kind == "double":
        return _sql_double(field)
    return _sql_integral(field, "INTEGER" if kind == "int" else "BIGINT")


def sql_exact_mean_rounded(expr: str, places: int) -> str:
    """Mean over exact decimals (one division), rounded half up, as the Spark jobs compute it."""
    return sql_round_half_up(
        f"CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12))) / count({expr}) AS DOUBLE)", places
    )


def sql_round_half_up(expr: str, places: int) -> str:
    """Half-up rounding on the shortest decimal form of a double, as Spark's round does."""
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE) END"
    )


# Common table expressions: msg (raw text), bronze (decoded), deduped (one
# converted sample per key, before the rules) and silver (after the rules).
SILVER_CTE = (
    "WITH msg AS (SELECT \"partition\", \"offset\", \"timestamp\" AS kafka_timestamp, \"topic\", "
    "regexp_replace(decode(value), ':\\s*NaN\\s*([,}])', ':\"__bare_nan__\"\\1', 'g') AS raw "
    "FROM tracking_messages), "
    "msg_json AS (SELECT *, CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS j FROM msg), "
    "bronze AS (SELECT "
    + ", ".join(_sql_field(n, k) for n, k in PAYLOAD_FIELDS)
    + ", kafka_timestamp, \"topic\", \"partition\", \"offset\" FROM msg_json), "
    "first_copy AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id, player_id, "
    "\"timestamp\" ORDER BY kafka_timestamp, \"partition\", \"offset\") AS rn FROM bronze) WHERE rn = 1), "
    "deduped AS (SELECT game_id, play_id, play_status, player_id, player_name, position, team, x_coord, y_coord, "
    "speed_mph, " + sql_round_half_up("acceleration_m_s2", 2) + " AS acceleration_m_s2, heart_rate_bpm, "
    "stamina_pct, make_timestamp(\"timestamp\" * 1000) AS \"timestamp\" FROM first_copy), "
    "silver AS (SELECT * FROM deduped WHERE speed_mph >= 0.0 AND speed_mph <= 30.0 AND NOT isnan(speed_mph) "
    "AND heart_rate_bpm IS NOT NULL)"
)

SILVER_TRACKING_SQL = SILVER_CTE + " SELECT * FROM silver"
BRONZE_FROM_MESSAGES_SQL = SILVER_CTE + " SELECT * FROM bronze"
# Archived payloads are the non-empty values, decoded as landed lines.
ARCHIVE_REPLAY_SQL = (
    SILVER_CTE + " SELECT " + ", ".join(_sql_field(n, k) for n, k in PAYLOAD_FIELDS)
    + " FROM msg_json WHERE raw IS NOT NULL AND raw <> ''"
)

_FILE_FIELDS_SQL = ", ".join(_sql_field(n, k) for n, k in PAYLOAD_FIELDS)
_FILE_TIES_SQL = ", ".join(c + " NULLS FIRST" for c in FILE_ORDER[2:])
_CONVERT_SQL = (
    "game_id, play_id, play_status, player_id, player_name, position, team, x_coord, y_coord, speed_mph, "
    + sql_round_half_up("acceleration_m_s2", 2) + " AS acceleration_m_s2, heart_rate_bpm, stamina_pct, "
    "make_timestamp(\"timestamp\" * 1000) AS \"timestamp\""
)
_VALID_SQL = "speed_mph >= 0.0 AND speed_mph <= 30.0 AND NOT isnan(speed_mph) AND heart_rate_bpm IS NOT NULL"
FILES_BRONZE_CTE = (
    "lines AS (SELECT source_file, arrived_at, regexp_replace(line, ':\\s*NaN\\s*([,}])', "
    "':\"__bare_nan__\"\\1', 'g') AS raw FROM landing_lines WHERE trim(line, ' \t\r\n') <> ''), "
    "lines_json AS (SELECT *, CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS j FROM lines), "
    "bronze_files AS (SELECT " + _FILE_FIELDS_SQL + ", source_file, arrived_at FROM lines_json)"
)
SILVER_TRACKING_FILES_SQL = (
    "WITH " + FILES_BRONZE_CTE + ", firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, "
    "play_id, player_id, \"timestamp\" ORDER BY arrived_at, source_file, " + _FILE_TIES_SQL + ") AS rn "
    "FROM bronze_files) WHERE rn = 1) SELECT " + _CONVERT_SQL + ", source_file FROM firsts WHERE " + _VALID_SQL
)
SILVER_TRACKING_MERGED_SQL = (
    SILVER_CTE + ", " + FILES_BRONZE_CTE + ", both_routes AS (SELECT " + ", ".join(PAYLOAD_COLUMNS)
    + ", 0 AS route_rank, kafka_timestamp AS t, \"partition\" AS p, \"offset\" AS o, NULL AS f, 'messages' AS "
    "route FROM bronze UNION ALL SELECT " + ", ".join(PAYLOAD_COLUMNS) + ", 1, arrived_at, NULL, NULL, "
    "source_file, 'files' FROM bronze_files), firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "
    "game_id, play_id, player_id, \"timestamp\" ORDER BY route_rank, t, p, o, f, " + _FILE_TIES_SQL
    + ") AS rn FROM both_routes) WHERE rn = 1) SELECT " + _CONVERT_SQL + ", route FROM firsts WHERE " + _VALID_SQL
)

QUARANTINE_TRACKING_SQL = (
    SILVER_CTE
    + ", flagged AS (SELECT *, list_sort(list_filter(["
    "CASE WHEN speed_mph >= 0.0 AND speed_mph <= 30.0 AND NOT isnan(speed_mph) THEN NULL "
    "ELSE 'velocidad_valida' END, "
    "CASE WHEN heart_rate_bpm IS NOT NULL THEN NULL ELSE 'ritmo_cardiaco_valido' END], lambda x: x IS NOT NULL)) "
    "AS failed_rules FROM deduped) SELECT * FROM flagged WHERE len(failed_rules) > 0"
)

DEDUP_TRACKING_SQL = (
    SILVER_CTE
    + " SELECT game_id, play_id, player_id, \"timestamp\", count(*) AS copies, "
    "count(DISTINCT [CAST(play_status AS VARCHAR), player_name, position, team, CAST(x_coord AS VARCHAR), "
    "CAST(y_coord AS VARCHAR), CAST(speed_mph AS VARCHAR), CAST(acceleration_m_s2 AS VARCHAR), "
    "CAST(heart_rate_bpm AS VARCHAR), CAST(stamina_pct AS VARCHAR)]) AS variants, "
    "arg_min(\"partition\", (kafka_timestamp, \"partition\", \"offset\")) AS kept_partition, "
    "arg_min(\"offset\", (kafka_timestamp, \"partition\", \"offset\")) AS kept_offset "
    "FROM bronze GROUP BY ALL HAVING count(*) > 1"
)
