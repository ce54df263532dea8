"""Broker records: decoding and the Kafka stream reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import allow_repeated_keys, looks_like_object, parse_record, typed_fields
from ..schemas import PAYLOAD_FIELDS

BRONZE_LINEAGE = ["kafka_timestamp", "topic", "partition", "offset"]


def decode_records(records: DataFrame) -> DataFrame:
    """Bronze rows from broker records (Kafka column layout; batch or stream).

    One row per record, repeated payloads included: the 14 payload fields
    decoded from ``value`` as UTF-8 JSON, plus the broker lineage.  The key
    bytes and the raw value are not kept.
    """
    allow_repeated_keys(records.sparkSession)
    text = F.col("value").cast("string")
    staged = records.select(
        text.alias("_text"),
        parse_record(text, PAYLOAD_FIELDS).alias("_p"),
        looks_like_object(text).alias("_braced"),
        F.col("timestamp").alias("kafka_timestamp"),
        "topic",
        "partition",
        "offset",
    )
    return staged.select(
        *typed_fields(F.col("_p"), F.col("_text"), PAYLOAD_FIELDS, F.col("_braced")), *BRONZE_LINEAGE
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of broker records.

    Credentials and transport settings (``kafka.security.protocol``,
    ``kafka.sasl.mechanism``, ``kafka.sasl.jaas.config`` ...) come from the
    caller through ``extra_options``.  Needs the Kafka connector on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
