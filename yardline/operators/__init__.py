"""Reusable DataFrame operators."""

from .dedup import copies_report, keep_first
from .proximity import frame_pairs, nearest_in_frame, planar_distance
from .quality import Rule, apply_drop_rules, failed_rules, rule_failures
from .ranking import top_k_per_group

__all__ = [
    "copies_report",
    "keep_first",
    "frame_pairs",
    "nearest_in_frame",
    "planar_distance",
    "Rule",
    "apply_drop_rules",
    "failed_rules",
    "rule_failures",
    "top_k_per_group",
]
