"""Wire format and table layouts."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 fields of a tracking payload, in wire order, with their types.
PAYLOAD_FIELDS: list[tuple[str, str]] = [
    ("game_id", "string"),
    ("play_id", "string"),
    ("play_status", "string"),
    ("player_id", "string"),
    ("player_name", "string"),
    ("position", "string"),
    ("team", "string"),
    ("x_coord", "double"),
    ("y_coord", "double"),
    ("speed_mph", "double"),
    ("acceleration_m_s2", "double"),
    ("heart_rate_bpm", "int"),
    ("stamina_pct", "double"),
    ("timestamp", "bigint"),
]
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

# Extra fields that landed files carry next to the payload.
FILE_EXTRA_FIELDS: list[tuple[str, str]] = [("status", "string"), ("test", "boolean")]

_SPARK_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
}


def struct_of(fields: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


PAYLOAD_SCHEMA = struct_of(PAYLOAD_FIELDS)
FILE_RECORD_SCHEMA = struct_of(PAYLOAD_FIELDS + FILE_EXTRA_FIELDS)

# Columns of a broker record, as a Kafka source delivers them.
BROKER_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

# Natural key of a tracking sample.
SAMPLE_KEY = ["game_id", "play_id", "player_id", "timestamp"]

# Silver tracking: the payload with `timestamp` as a UTC timestamp.
SILVER_COLUMNS = PAYLOAD_COLUMNS

# The fields a trajectory sample keeps.
TRAJECTORY_SAMPLE = ["player_id", "timestamp", "speed_mph", "acceleration_m_s2"]
