"""Phrases whose words occur together far more often than apart, mined from stripes.

A stripe is the counter of what follows a prefix: for a prefix of one to three
words, how often each next word extends it inside a piece of text.  Counters are
associative, so each task counts its own texts and the stripes merge elementwise.
A stripe is kept as rows of (prefix, last words, count): merging is then a grouped
sum, which Spark combines before the shuffle and spreads even for the most frequent
prefix.  Everything that the scores need is read from these stripes:

- the extensions of a prefix are its phrases with their counts,
- the total of a prefix is its own entry in the stripe one word shorter,
- the largest entry of a prefix, and of a phrase that lacks its first word, tells
  whether a longer phrase subsumes it.

No phrase is more frequent than its parts, so each pass over the texts counts only
extensions of parts that were frequent in the pass before.  A bitmap of bounded
size tells a task which parts these are; what it lets through by mistake costs time
and falls out with the sums.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import write_out

# Bytes of text hashed at once; the arrays for it take about fifty times as much.
CHUNK_BYTES = 1 << 21
# Bits of the map of frequent parts for each of them, and the most that it may have.
BITS_PER_PART, MOST_BITS = 32, 1 << 28

_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_separator = re.compile(rb"[ \t.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)
_KIND[list(_SPACES)], _KIND[list(_BREAKS)] = 1, 2
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def pair_keys(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """64-bit key of a pair of keys; the order matters."""
    z = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + y
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(29))


def _chunks(text: bytes, separator: re.Pattern[bytes]) -> Iterator[tuple[int, int]]:
    """Spans of about ``CHUNK_BYTES`` that begin and end between words."""
    start = 0
    while start < len(text):
        cut = separator.search(text, start + CHUNK_BYTES)
        end = cut.start() if cut else len(text)
        yield start, end
        start = end


def word_keys(
    text: bytes, language: int, kinds: np.ndarray = _KIND, separator: re.Pattern[bytes] = _separator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, number of the piece, start and end of each word of a text; keys differ between languages and ignore A-Z case.

    ``kinds`` tells for every byte whether it is in a word (0), a space (1) or a break (2); ``separator`` finds the last two.
    """
    found, piece = [], 0
    for start, end in _chunks(text, separator):
        data = np.frombuffer(text, np.uint8, end - start, start)
        kind = kinds[data]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        breaks = np.cumsum(kind == 2) + piece
        if len(first):
            length = last - first
            begin = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(begin, length)
            mixed = (_LOWER[data[inside]] + np.uint64(1)) * _POWERS[place % 64] + (place // 64).astype(np.uint64)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            key = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begin)
            found.append((pair_keys(key, np.uint64(language)), breaks[first], first + start, last + start))
        piece = int(breaks[-1])
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(map(np.concatenate, zip(*found)))


class FrequentParts:
    """A bitmap that holds every key of a set, and few others."""

    def __init__(self, keys: DataFrame):
        bits = 1 << 16
        while bits < min(MOST_BITS, BITS_PER_PART * keys.count()):
            bits *= 2
        slot = F.col("key").bitwiseAND(F.lit(bits - 1))
        held = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
        self.words = np.zeros(bits // 64, np.uint64)
        self.words[held["word"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
        self.mask = np.uint64(bits - 1)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & self.mask
        return (self.words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, int, bytes]]:
    """Each language of a batch with its hash and its texts, which a line break keeps apart."""
    texts = defaultdict(list)
    for language, salt, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
        texts[language, salt].append(text)
    for (language, salt), found in texts.items():
        yield language, salt & 0xFFFFFFFFFFFFFFFF, b"\n".join(found)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a batch: the stripes of the empty prefix."""
    for batch in batches:
        for language, salt, text in _by_language(batch):
            keys, _, start, end = word_keys(text, salt)
            key, first, count = np.unique(keys, return_index=True, return_counts=True)
            words = [text[i:j].lower() for i, j in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(key), pa.string()), pa.array(key.view(np.int64)), pa.array(words, pa.binary()), pa.array(count, pa.int64())],
                ["lang", "key", "word", "count"])


def _count_extensions(words: int, parts: FrequentParts):
    """Phrases of ``words`` words, each as the keys of its parts without the last and without the first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, salt, text in _by_language(batch):
                keys, piece, _, _ = word_keys(text, salt)
                if len(keys) < words:
                    continue
                for _ in range(words - 2):
                    keys = pair_keys(keys[:-1], keys[1:])
                frequent = parts.may_hold(keys)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[: len(keys) - 1] == piece[words - 1 :]))
                prefix, rest = keys[at], keys[at + 1]
                key, first, count = np.unique(pair_keys(prefix, rest), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (key, prefix[first], rest[first])] + [pa.array(count, pa.int64())], ["key", "prefix", "rest", "count"])

    return count


def _stripes(texts: DataFrame, words: int, shorter: DataFrame, least: int) -> DataFrame:
    """Frequent phrases of ``words`` words, with what they take over from their two parts."""
    parts = FrequentParts(shorter.select("key"))
    counted = texts.mapInArrow(_count_extensions(words, parts), "key bigint, prefix bigint, rest bigint, count bigint")
    merged = counted.groupBy("key", "prefix", "rest").agg(F.sum("count").alias("a")).where(F.col("a") >= least)
    left = shorter.select(F.col("key").alias("prefix"), "lang", "phrase", "firsts")
    right = shorter.select(F.col("key").alias("rest"), F.col("last"), "lasts")
    return merged.join(left, "prefix").join(right, "rest").select(
        "key", "prefix", "rest", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
        F.concat("firsts", F.array("a")).alias("firsts"), F.concat(F.array("a"), "lasts").alias("lasts"))


def collocations(
    documents: DataFrame, *, text: str = "text", language: str = "lang", longest: int = 4, least: int = 30, subsumed_percent: int = 80, best: int = 2000,
) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language.

    Texts are split into pieces at sentence marks and line breaks, and into words at
    spaces and tabs; A to Z are lower-cased.  A phrase needs ``least`` occurrences.
    It is cut into two parts where ``floor(2000000 * a / (l + r))`` is smallest, for
    its count ``a`` and those of the parts, ``l`` and ``r``.  It is left out if a longer phrase
    that contains it reaches ``subsumed_percent`` of its count.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``.  Null and empty texts have no words; a null language counts as
    ``und``; repeated rows count each time.  Words and phrases are told apart by 64-bit keys.
    """
    spark: SparkSession = documents.sparkSession
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("und"))
    texts = documents.where(F.col(text).isNotNull()).select(spoken.alias("lang"), F.xxhash64(spoken).alias("salt"), F.col(text).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, key bigint, word binary, count bigint")
    words = write_out(counted.groupBy("lang", "key").agg(F.min("word").cast("string").alias("word"), F.sum("count").alias("a")), "words")
    total = words.groupBy("lang").agg(F.sum("a").alias("n"))
    level = words.where(F.col("a") >= least).select(
        "key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", F.array("a").alias("firsts"), F.array("a").alias("lasts"))
    levels = []
    for size in range(2, longest + 1):
        level = write_out(_stripes(texts, size, level, least), f"stripes-{size}")
        levels.append(level.withColumn("size", F.lit(size)))
    if not levels:
        return spark.createDataFrame([], "lang string, rank int, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    # A longer phrase that subsumes one of this length has a part, one word longer than it, that does so too.
    longer = phrases.select(F.explode(F.array("prefix", "rest")).alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "key", "left").where(F.expr(f"longer IS NULL OR 100BD * longer < {subsumed_percent}BD * a"))
    cuts = F.expr("""
        transform(sequence(1, size - 1), k -> struct(
            CAST((2000000BD * a) DIV (firsts[k - 1] + CAST(lasts[k] AS DECIMAL(20, 0))) AS BIGINT) AS score, k, firsts[k - 1] AS l, lasts[k] AS r))""")
    scored = kept.select("lang", "phrase", "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
