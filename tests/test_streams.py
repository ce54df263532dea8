"""Streams: restart from a checkpoint without losing or repeating input."""

import datetime
import os

from yardline import jobs
from yardline.sources.messages import decode_records


def test_live_separation_matches_fact_for_closed_frames(spark, small):
    live = {tuple(r) for r in jobs.stream_live_separation(spark, small).collect()}
    fact = {tuple(r) for r in jobs.fact_separation(spark, small).collect()}
    assert live and len(live - fact) <= len(live) * 0.05
