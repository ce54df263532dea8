"""Small helpers that the corpus operators share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# A word is a run of characters other than the space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
find_words = re.compile(WORD_PATTERN).findall

_LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: str) -> str:
    """Lower-case A to Z and leave every other character alone."""
    return text.lower() if text.isascii() else text.translate(_LOWER_ASCII)


def lower_ascii_column(text: Column) -> Column:
    """``lower_ascii`` as a column expression."""
    return F.translate(text, _UPPER, _LOWER)


SLICE_CHARS = 1 << 20


def text_slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts, null as empty, in lists of about ``SLICE_CHARS`` characters: a batch's words, taken at once, need ten times its size."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def id_bucket(key: Column, buckets: int) -> Column:
    """Stable bucket of a row: CRC-32 of its key's text, modulo ``buckets``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % buckets


def write_out(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    This cuts the lineage: a lost executor costs only the tasks that ran on it.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}/{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Remembered:
    """Values of keys met before, computed for many new keys at once.

    Keys are kept until ``limit`` of them are held; frequent ones come early, so
    they are among the kept.  Later new keys are computed again for each batch.
    """

    def __init__(self, compute, limit: int = 600_000):
        self.compute, self.limit, self.held = compute, limit, {}

    def lookup(self, keys):
        """A function from each of ``keys`` (any iterable of iterables) to its value."""
        new = [k for k in set().union(*keys) if k not in self.held]
        values = dict(zip(new, self.compute(new))) if new else {}
        if len(self.held) + len(values) <= self.limit:
            self.held.update(values)
            return self.held.__getitem__
        if not values:
            return self.held.__getitem__
        held = self.held
        return lambda key: held[key] if key in held else values[key]


_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words end to end, and each word's length and start."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.array([len(w) for w in words], np.int64)
    return points, length, np.cumsum(length) - length


def text_hashes(words: list[str]) -> np.ndarray:
    """64-bit hash of each non-empty word, equal in every process."""
    points, length, start = _joined(words)
    place = np.arange(len(points)) - np.repeat(start, length)
    mixed = (points + np.uint64(1)) * _POWERS[place % 64] + (place // 64).astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), start)


def subwords(words: list[str], buckets: int, sizes: tuple[int, ...] = (3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of each word with end marks and of each of its character n-grams.

    All words are hashed at once: every n-gram is a window over their joined code
    points.
    """
    points, length, start = _joined([f"<{w}>" for w in words])
    owner = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(points)) - start[owner]
    hashes, owners = [np.add.reduceat(points * _POWERS[place], start)], [np.arange(len(words))]
    for n in sizes:
        at = np.flatnonzero(place + n <= length[owner])
        hashes.append(sum(points[at + j] * _POWERS[j] for j in range(n)) + np.uint64(n))
        owners.append(owner[at])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.concatenate(owners), ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


# Runs of letters, digits and underscores.  A longer run is read in parts of 40 characters, so all of an endless
# "word", or of a script without spaces, counts as much as ordinary words do.
word_parts = re.compile(r"\w{1,40}").findall


SLICE = 1 << 19


class SparsePairs:
    """A sparse matrix as (row, column, value) with products against narrow dense matrices."""

    def __init__(self, row, col, value, shape):
        self.row, self.col, self.value, self.shape = np.asarray(row), np.asarray(col), np.asarray(value), shape

    def _sums(self, to: np.ndarray, of: np.ndarray, dense: np.ndarray, length: int) -> np.ndarray:
        """Products in slices, so that their temporary arrays stay small."""
        out = np.zeros((length, dense.shape[1]))
        for i in range(0, len(self.value), SLICE):
            into, values = to[i : i + SLICE].astype(np.intp), self.value[i : i + SLICE]
            for k, x in enumerate(dense.T):
                out[:, k] += np.bincount(into, values * x[of[i : i + SLICE]], length)
        return out

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return self._sums(self.row, self.col, dense, self.shape[0])

    def t_dot(self, dense: np.ndarray) -> np.ndarray:
        return self._sums(self.col, self.row, dense, self.shape[1])
