"""Quality rules from text counts and compression ratios.

Zstandard shrinks ordinary prose by a factor that depends mostly on the length
of what it is given.  Text that shrinks far more repeats itself; text that
hardly shrinks is noise.  The ratio is taken over the whole document and over
fixed chunks of it, and each is held to the limits for its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import find_words

# (bytes up to which the limits hold, least ratio, greatest ratio)
# Up to 120 bytes, prose and noise shrink alike.  From there to 500 bytes, random printable characters stay
# below the least ratio and passages of ordinary prose above it.
BANDS = (
    (120, 0.0, 2.1),
    (200, 1.05, 2.1),
    (300, 1.1, 2.1),
    (500, 1.2, 2.1),
    (1_000, 1.2, 2.3),
    (2_000, 1.3, 2.6),
    (8_000, 1.4, 3.0),
    (32_000, 1.5, 3.4),
    (128_000, 1.5, 4.0),
    (float("inf"), 1.5, 5.0),
)
CHUNK_BYTES = 2_000
# A document fails when more than this share of its full chunks lie outside their band.
CHUNK_SHARE = 0.25
SYMBOLS = "#*$%&|<>"
WINDOW = 8

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "compression_ratio double, odd_chunks double, base_failed boolean, kept boolean"
)

_has_word = re.compile(r"[^\x20\x09-\x0D]").search


def repeated_window_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside a window of ``window`` words (a power of two) that the text holds at least twice."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    mixed, span = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while span < window:
        mixed = mixed[:-span] * np.uint64(0xD6E8FEB86659FD93) + (mixed[span:] ^ (mixed[span:] >> np.uint64(31)))
        span *= 2
    ordered = np.sort(mixed)
    if not (ordered[1:] == ordered[:-1]).any():  # equal windows always have equal hashes
        return 0
    span = 1
    while span < window:  # exact numbers for windows of 2, 4, 8 words, from pairs of half the length
        ids = np.unique(ids[:-span] * (len(words) + 1) + ids[span:], return_inverse=True)[1]
        span *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def outside_band(size: int, ratio: float) -> bool:
    """Whether a ratio lies outside the limits for ``size`` bytes."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return not low <= ratio <= high


def judge(text: str | None, compress) -> tuple:
    """One row of ``SCHEMA``; a null text counts as an empty one, which fails."""
    text = text or ""
    words = find_words(text)
    lines = [x for x in text.split("\n") if _has_word(x)]
    repeats = repeated_window_words(words)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    raw = text.encode("utf-8", "replace")
    ratio = len(raw) / len(compress(raw)) if raw else 0.0
    chunks = [raw[i : i + CHUNK_BYTES] for i in range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    odd = sum(outside_band(CHUNK_BYTES, CHUNK_BYTES / len(compress(c))) for c in chunks) / max(1, len(chunks))
    kept = not (failed or outside_band(len(raw), ratio) or odd > CHUNK_SHARE)
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeats, ratio, odd, failed, kept


def compression_bands(text: Column) -> Column:
    """Counts and verdict of each whole text, as a struct with the fields of ``SCHEMA``.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words inside
    repeated 8-word windows.  ``kept``: not failed, and both the whole text and
    enough of its chunks compress as ordinary text of their length does.
    """

    @F.pandas_udf(SCHEMA)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3).compress
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for texts in batches:
            yield pd.DataFrame([judge(t, compress) for t in texts], columns=names)

    return rules(text)
