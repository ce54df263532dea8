"""Audits of the raw feeds: broker records and landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import allow_repeated_keys, is_json_object, parse_record, typed_fields
from ..functions.text import timestamp_of_millis
from ..schemas import PAYLOAD_COLUMNS, PAYLOAD_FIELDS, SAMPLE_KEY
from .silver import FILES_BRONZE_CTE, SILVER_CTE


def malformed_reason() -> Column:
    """Why the payload of a broker record cannot be decoded; null when it can."""
    return (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.length("value") == 0, F.lit("empty"))
        .when(~is_json_object(F.col("value").cast("string")), F.lit("not_json"))
    )


def malformed_messages(records: DataFrame) -> DataFrame:
    """Records whose payload cannot be decoded: null, empty, or not one JSON object."""
    allow_repeated_keys(records.sparkSession)
    return records.select(
        "partition", "offset", malformed_reason().alias("reason"), F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key_text"),
    ).where(F.col("reason").isNotNull())


def kafka_offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset range, holes and broker time range.

    A hole is a place where two consecutive present offsets differ by more
    than one, so the holes of a partition are its runs of consecutive offsets
    minus one.  A run starts at every offset whose predecessor is absent: an
    anti join of the offsets against ``offset + 1`` on the full record key.
    That join spreads evenly over all tasks, where a window ordered by offset
    would sort a whole broker partition (a twelfth of the topic) in one task.
    """
    ids = records.select("topic", "partition", "offset")
    successors = ids.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    starts = ids.join(successors, ["topic", "partition", "offset"], "left_anti").groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("_runs")
    )
    g = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return g.join(starts, ["topic", "partition"], "left").select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.coalesce(F.col("_runs"), F.lit(1)) - 1).alias("gaps"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "first_time", "last_time",
    )


def late_arrivals(records: DataFrame, lag_seconds: int = 300) -> DataFrame:
    """Records that reached the broker more than ``lag_seconds`` after their frame."""
    text = F.col("value").cast("string")
    fields = [f for f in PAYLOAD_FIELDS if f[0] in ("game_id", "player_id", "timestamp")]
    staged = records.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), text.alias("_text"),
        parse_record(text, fields).alias("_p"),
    )
    decoded = staged.select(
        "partition", "offset", "broker_time", *typed_fields(F.col("_p"), F.col("_text"), fields)
    )
    lag = F.unix_millis("broker_time") - F.col("timestamp")
    return decoded.where(F.col("timestamp").isNotNull() & (lag > lag_seconds * 1000)).select(
        "partition", "offset", "game_id", "player_id",
        timestamp_of_millis(F.col("timestamp")).alias("event_time"), "broker_time", lag.alias("lag_ms"),
    )


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Groups of records with identical key and value bytes, stored more than once.

    One aggregation on (key, value) hashes: the first record is the minimum of
    (broker time, partition, offset).  The payload bytes are the grouping key,
    so map-side partial aggregation collapses resends before the shuffle.
    """
    g = (
        records.where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
            F.max("timestamp").alias("last_time"),
        )
        .where("copies > 1")
    )
    return g.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        F.col("first.timestamp").alias("first_time"),
        "last_time",
    )


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts, blank, corrupt and distinct lines, and re-deliveries.

    A file re-delivers another when their multisets of lines are equal.  Each
    file's content is fingerprinted by two sums of independent 64-bit line
    hashes (one term per line copy): equal multisets give equal sums, and the
    sums are plain aggregates, so a file of any size is combined map-side
    without gathering its lines.  The earliest file of each fingerprint is a
    minimum, joined back to the files.
    """
    allow_repeated_keys(lines.sparkSession)
    blank = F.btrim(F.col("line"), F.lit(" \t\r\n")) == ""
    per_line = lines.select(
        "source_file", "arrived_at", "line",
        blank.alias("blank"),
        (~blank & ~is_json_object(F.col("line"))).alias("corrupt"),
    )
    counted = per_line.groupBy("source_file", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrived_at").alias("arrived_at"),
        F.max(F.col("blank").cast("int")).alias("blank"),
        F.max(F.col("corrupt").cast("int")).alias("corrupt"),
    )
    exact = "decimal(38,0)"
    files = counted.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.col("n") * F.col("blank")).cast("bigint").alias("blank_lines"),
        F.sum(F.col("n") * F.col("corrupt")).cast("bigint").alias("corrupt_lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.xxhash64(F.lit("a"), "line").cast(exact) * F.col("n")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("b"), "line").cast(exact) * F.col("n")).alias("_h2"),
    )
    firsts = files.groupBy("_h1", "_h2", "lines").agg(
        F.min(F.struct("arrived_at", "source_file")).alias("_first")
    )
    return files.join(firsts, ["_h1", "_h2", "lines"]).select(
        "source_file", "arrived_at", "lines", "blank_lines", "corrupt_lines", "distinct_lines",
        F.when(F.col("_first.arrived_at") < F.col("arrived_at"), F.col("_first.source_file")).alias("duplicate_of"),
    )


def rescued_field_counts(bronze_files: DataFrame) -> DataFrame:
    """How often each field name was rescued, in how many lines and files.

    Lines with nothing rescued have a null object and explode to no rows.  (A
    filter on the column would be pushed below the decoding and inline one JSON
    parse per field into it.)
    """
    keys = bronze_files.select("source_file", F.explode(F.json_object_keys("_rescued_data")).alias("field"))
    return keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )


def route_reconciliation(bronze_messages: DataFrame, bronze_files: DataFrame) -> DataFrame:
    """Per play, the samples that only one route has, that both have, and on which the two disagree.

    Copies are first counted down to distinct versions of a sample, each marked with the
    routes that hold it; the routes agree if any version is marked with both.  Resends
    meet in the partial aggregation, so not even a sample sent millions of times
    gathers in one task.
    """
    keyed = " AND ".join(f"{c} IS NOT NULL" for c in SAMPLE_KEY)
    routes = [rows.where(keyed).select(*PAYLOAD_COLUMNS, F.lit(live).alias("live"), F.lit(not live).alias("filed"))
              for rows, live in ((bronze_messages, True), (bronze_files, False))]
    marks = [F.max("live").alias("live"), F.max("filed").alias("filed")]
    versions = routes[0].union(routes[1]).groupBy(*PAYLOAD_COLUMNS).agg(*marks)
    samples = versions.groupBy(*SAMPLE_KEY).agg(*marks, F.max(F.col("live") & F.col("filed")).alias("agreed"))
    both = F.col("live") & F.col("filed")
    return samples.groupBy("game_id", "play_id").agg(
        F.count_if(~F.col("filed")).alias("only_messages"), F.count_if(~F.col("live")).alias("only_files"),
        F.count_if(both).alias("in_both"), F.count_if(both & ~F.col("agreed")).alias("conflicting"))


# Equivalent SQL (DuckDB).  Samples of both routes are compared copy by copy.
_VERSIONS_SQL = "SELECT DISTINCT " + ", ".join(PAYLOAD_COLUMNS) + " FROM {} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in SAMPLE_KEY)
_SAMPLES_SQL = "SELECT DISTINCT " + ", ".join(SAMPLE_KEY) + " FROM {}"
ROUTE_RECONCILIATION_SQL = (
    SILVER_CTE + ", " + FILES_BRONZE_CTE + ", live AS (" + _VERSIONS_SQL.format("bronze") + "), filed AS (" + _VERSIONS_SQL.format("bronze_files") + "), "
    "equal AS (" + _SAMPLES_SQL.format("(SELECT * FROM live INTERSECT SELECT * FROM filed)") + "), l AS (" + _SAMPLES_SQL.format("live") + "), f AS ("
    + _SAMPLES_SQL.format("filed") + "), marked AS (SELECT game_id, play_id, l.player_id IS NOT NULL AS in_l, f.player_id IS NOT NULL AS in_f, "
    "e.player_id IS NOT NULL AS same FROM l FULL JOIN f USING (game_id, play_id, player_id, \"timestamp\") LEFT JOIN equal e USING (game_id, play_id, "
    "player_id, \"timestamp\")) SELECT game_id, play_id, count(*) FILTER (WHERE NOT in_f) AS only_messages, count(*) FILTER (WHERE NOT in_l) AS "
    "only_files, count(*) FILTER (WHERE in_l AND in_f) AS in_both, count(*) FILTER (WHERE in_l AND in_f AND NOT same) AS conflicting FROM marked GROUP BY ALL"
)

# Equivalent SQL (DuckDB) for the broker audits.
KAFKA_OFFSET_AUDIT_SQL = (
    "SELECT topic, \"partition\", count(*) AS records, min(\"offset\") AS min_offset, max(\"offset\") AS "
    "max_offset, count(CASE WHEN step > 1 THEN 1 END) AS gaps, max(\"offset\") - min(\"offset\") + 1 - count(*) "
    "AS missing_offsets, min(\"timestamp\") AS first_time, max(\"timestamp\") AS last_time FROM (SELECT *, "
    "\"offset\" - lag(\"offset\") OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\") AS step "
    "FROM tracking_messages) GROUP BY topic, \"partition\""
)
DUPLICATE_MESSAGES_SQL = (
    "SELECT arg_min(\"partition\", (\"timestamp\", \"partition\", \"offset\")) AS \"partition\", "
    "arg_min(\"offset\", (\"timestamp\", \"partition\", \"offset\")) AS first_offset, count(*) AS copies, "
    "min(\"timestamp\") AS first_time, max(\"timestamp\") AS last_time FROM tracking_messages "
    "WHERE value IS NOT NULL GROUP BY key, value HAVING count(*) > 1"
)

_RAW_JSON_SQL = (
    "regexp_replace(decode(value), ':\\s*NaN\\s*([,}])', ':\"__bare_nan__\"\\1', 'g')"
)
MALFORMED_MESSAGES_SQL = (
    "SELECT \"partition\", \"offset\", CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 "
    "THEN 'empty' ELSE 'not_json' END AS reason, \"timestamp\" AS broker_time, decode(key) AS key_text "
    "FROM tracking_messages WHERE value IS NULL OR octet_length(value) = 0 OR NOT CASE WHEN json_valid("
    + _RAW_JSON_SQL + ") THEN json_type(" + _RAW_JSON_SQL + ") = 'OBJECT' ELSE false END"
)
LATE_ARRIVALS_SQL = (
    "WITH m AS (SELECT \"partition\", \"offset\", \"timestamp\" AS broker_time, CASE WHEN json_valid(raw) "
    "THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS j FROM (SELECT *, " + _RAW_JSON_SQL + " AS raw FROM "
    "tracking_messages)), d AS (SELECT \"partition\", \"offset\", broker_time, CASE WHEN json_type(j, "
    "'$.game_id') = 'VARCHAR' THEN json_extract_string(j, '$.game_id') END AS game_id, CASE WHEN json_type(j, "
    "'$.player_id') = 'VARCHAR' THEN json_extract_string(j, '$.player_id') END AS player_id, CASE WHEN "
    "json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp') AS "
    "BIGINT) END AS ts FROM m) SELECT \"partition\", \"offset\", game_id, player_id, make_timestamp(ts * 1000) "
    "AS event_time, broker_time, epoch_ms(broker_time) - ts AS lag_ms FROM d WHERE ts IS NOT NULL AND "
    "epoch_ms(broker_time) - ts > 300000"
)
