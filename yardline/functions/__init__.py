"""Column expressions shared by the jobs."""

from .payload import is_json_object, parse_members, parse_record, rescued_json, rescued_members, typed_fields
from .text import md5_key, round_half_up, strict_int

__all__ = [
    "is_json_object",
    "parse_record",
    "parse_members",
    "rescued_json",
    "rescued_members",
    "typed_fields",
    "md5_key",
    "round_half_up",
    "strict_int",
]
