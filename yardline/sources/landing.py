"""Landed JSON-lines files: decoding, rescue of off-schema data, file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import (
    allow_repeated_keys,
    looks_like_object,
    misfit_names,
    parse_members,
    parse_record,
    rescued_json,
    rescued_members,
    typed_fields,
)
from ..schemas import FILE_EXTRA_FIELDS, PAYLOAD_FIELDS

FILE_FIELDS = PAYLOAD_FIELDS + FILE_EXTRA_FIELDS
KNOWN_FIELDS = [n for n, _ in FILE_FIELDS]


def decode_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Bronze rows from landed lines (``source_file``, ``arrived_at``, ``line``).

    One row per line, repeats included; blank lines give no row unless
    ``keep_blank`` is set (archived payloads may be blank).  The line is
    decoded into the 14 payload fields plus ``status`` and ``test`` against a
    pinned schema.  ``_rescued_data`` keeps, with their original JSON values,
    the fields outside the schema and those whose value did not fit its type.
    ``corrupt_line`` holds a line that is not one complete JSON object.
    """
    allow_repeated_keys(lines.sparkSession)
    text = F.col("line")
    # Two parses per line, each selected once: the typed record, and the map of
    # all members with their original JSON values (for rescue and validity).
    wanted = lines if keep_blank else lines.where(F.btrim(text, F.lit(" \t\r\n")) != "")
    staged = wanted.select(
        text.alias("_text"),
        parse_record(text, FILE_FIELDS).alias("_p"),
        parse_members(text).alias("_m"),
        looks_like_object(text).alias("_braced"),
        "source_file",
        "arrived_at",
    )
    decoded = staged.select(
        "_text", "_m", F.coalesce(F.col("_braced") & F.col("_m").isNotNull(), F.lit(False)).alias("_ok"), "source_file", "arrived_at",
        *typed_fields(F.col("_p"), F.col("_text"), FILE_FIELDS, F.col("_braced")),
    )
    typed = {n: F.col(n) for n in KNOWN_FIELDS}
    # Each step is its own projection so no parsed value is recomputed per use.
    flagged = decoded.select("*", misfit_names(F.col("_m"), typed, KNOWN_FIELDS).alias("_misfits"))
    kept = flagged.select("*", rescued_members(F.col("_m"), F.col("_misfits"), KNOWN_FIELDS).alias("_kept"))
    return kept.select(
        *KNOWN_FIELDS,
        F.when(F.col("_ok"), rescued_json(F.col("_kept"))).alias("_rescued_data"),
        F.when(~F.col("_ok"), F.col("_text")).alias("corrupt_line"),
        "source_file",
        "arrived_at",
    )


def read_landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """New files under ``landing_path`` as a stream of lines with file lineage.

    Lines are read as plain text, so the schema is pinned by ``decode_lines``
    rather than inferred per micro-batch.  ``arrived_at`` is the file's
    modification time.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(landing_path)
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
