"""Readers and decoders for the raw inputs."""

from .landing import decode_lines, read_landing_stream
from .messages import decode_records, read_kafka_stream
from .tables import read_sheet_csv, read_table, write_sheet_csv

__all__ = [
    "decode_lines",
    "read_landing_stream",
    "decode_records",
    "read_kafka_stream",
    "read_sheet_csv",
    "read_table",
    "write_sheet_csv",
]
