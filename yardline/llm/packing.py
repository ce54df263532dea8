"""Pack token sequences of varied length into as few fixed-length ones as possible.

Only the histogram of piece lengths matters for that, and it has a bounded size.  A
configuration is a multiset of lengths that fits one sequence.  The configuration
linear program asks how often to use each so that all pieces are covered by the
fewest sequences.  Multiplicative weights solve it: every length has a weight, a
knapsack dynamic program finds the configuration of the largest total weight, and the
lengths it covers lose weight.  The result is rounded down to whole sequences, and
what that leaves over is packed by best fit, again on the histogram.

The driver sees nothing but the histogram.  Each piece then finds its own place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import write_out

Plan = list[tuple[dict[int, int], int]]  # configurations (pieces of each length) and how often each is used


class Knapsack:
    """Multisets of lengths with the largest total weight, for every capacity up to ``capacity``.

    ``weight[i]`` is the weight of length ``i``; zero keeps a length out.
    """

    def __init__(self, weight: np.ndarray, capacity: int):
        lengths = np.flatnonzero(weight[1 : capacity + 1] > 0) + 1
        self.weight, self.value, last = weight, np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
        for room in range(1, capacity + 1):
            fits = lengths[: np.searchsorted(lengths, room, "right")]
            options = self.value[room - fits] + weight[fits]
            best = int(options.argmax()) if len(fits) else -1
            if best >= 0 and options[best] > self.value[room - 1]:
                self.value[room], last[room] = options[best], fits[best]
            else:
                self.value[room] = self.value[room - 1]
        self.last = last.tolist()

    def configuration(self, room: int, first: int = 0) -> Counter[int]:
        """The heaviest multiset for this much room; with ``first``, the heaviest that holds that length."""
        chosen = Counter([first] if first else [])
        room -= first
        while room > 0:
            length = self.last[room]
            if length:
                chosen[length] += 1
            room -= length or 1
        return chosen


def solve_configurations(histogram: np.ndarray, capacity: int, *, steps: int = 30, rate: float = 0.1, slack: float = 0.02) -> Plan:
    """Solve the configuration program by multiplicative weights and round its solution down.

    A length starts with the weight of its share of a sequence and loses weight
    exponentially as it gets covered.  One dynamic program prices a step: for every
    length it yields the heaviest configuration that holds it, and those within
    ``slack`` of the heaviest of all are used, each as often as covers ``rate`` of its
    scarcest length.  No length is covered by more than twice ``rate`` in one step.
    """
    asked = np.flatnonzero(histogram)
    if not len(asked):
        return []
    need, covered, used = histogram.astype(float), np.zeros(capacity + 1), Counter()
    for _ in range(steps):
        ratio = covered[asked] / need[asked]
        weight = np.zeros(capacity + 1)
        weight[asked] = asked / capacity * np.exp(ratio.min() - ratio)
        priced = Knapsack(weight, capacity)
        gained = np.zeros(capacity + 1)
        for length in asked[np.argsort(ratio, kind="stable")].tolist():
            if gained[length] >= rate or weight[length] + priced.value[capacity - length] < (1 - slack) * priced.value[capacity]:
                continue
            found = priced.configuration(capacity, length)
            if any(gained[part] >= rate for part in found):
                continue
            times = rate * min(need[part] / copies for part, copies in found.items())
            used[tuple(sorted(found.items()))] += times
            for part, copies in found.items():
                gained[part] += times * copies / need[part]
        covered[asked] += gained[asked] * need[asked]
    scale = 1 / max(1e-9, float(np.mean(covered[asked] / need[asked])))
    left, plan = histogram.astype(np.int64).copy(), []
    for configuration, times in used.most_common():
        whole = min(int(times * scale), *(int(left[part]) // copies for part, copies in configuration))
        if whole:
            plan.append((dict(configuration), whole))
            for part, copies in configuration:
                left[part] -= whole * copies
    return plan


def best_fit(histogram: np.ndarray, capacity: int) -> Plan:
    """Best fit, longest pieces first, for all equal pieces and equally filled sequences at once."""
    groups: dict[int, list[tuple[Counter, int]]] = {capacity: []}
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            room = min((r for r, g in groups.items() if g and r >= length), default=capacity)
            content, bins = groups[room].pop() if groups[room] else (Counter(), left)
            copies = min(room // length, left)
            filled = min(bins, left // copies)
            if filled < bins and room < capacity:
                groups[room].append((content, bins - filled))
            groups.setdefault(room - copies * length, []).append((content + Counter({length: copies}), filled))
            left -= copies * filled
    return [(dict(content), bins) for room, group in groups.items() for content, bins in group if content]


class Places:
    """Where the n-th piece of each length goes, for a plan that holds them all."""

    def __init__(self, plan: Plan):
        rows, sequence, numbered = [], 0, Counter()
        for configuration, times in plan:
            offset = 0
            for length, copies in sorted(configuration.items(), reverse=True):
                rows.append((length, numbered[length], sequence, copies, offset))
                numbered[length] += copies * times
                offset += copies * length
            sequence += times
        self.length, self.first, self.sequence, self.copies, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.order = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length << 48) + number

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by their length and their number (from 0) among those of that length."""
        row = np.searchsorted(self.order, self._key(length, number), "right") - 1
        since = number - self.first[row]
        return self.sequence[row] + since // self.copies[row], self.offset[row] + since % self.copies[row] * length


# Words of Latin letters, perhaps with one mark behind: the tokenizer splits nothing else off them, and
# lower-cases them as Python does.
_plain_word = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)").fullmatch
_WORD_END = "</w>"
_WORDS_AT_ONCE = 1000
# Characters split at once, and the parts from which on a worker starts to learn them anew.
BATCH_CHARS, MOST_PARTS = 1 << 22, 1_500_000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class UnitEncoder:
    """Token ids of texts, from the ids of their parts between spaces.

    The tokenizer drops white space and joins nothing across it, so a text's ids are
    those of its parts.  Parts are numbered and encoded once; texts then are gathered
    from the ids of all parts.  Plain words are encoded many at a time; their last
    token carries the end mark of the word, which tells their ids apart.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        ends = [i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(_WORD_END)]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[ends] = True
        self.marks = dict(zip(".,;:!?", self._whole(list(".,;:!?")))) | {"": b""}
        self.words: dict[str, bytes] = {}
        self._forget_parts()

    def _forget_parts(self) -> None:
        self.numbers, self.flat, self.start = Numbers(), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _whole(self, units: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> None:
        for i in range(0, len(words), _WORDS_AT_ONCE):
            some = words[i : i + _WORDS_AT_ONCE]
            found = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts = (4 * np.flatnonzero(self.ends_word[found]) + 4).tolist()
            self.words.update(zip(some, map(found.tobytes().__getitem__, map(slice, [0, *cuts], cuts)), strict=True))

    def _learn(self) -> None:
        """Encode the parts that were numbered last."""
        units, self.numbers.new = self.numbers.new, []
        parts = [(p[1].lower(), p[2]) if p else None for p in map(_plain_word, units)]
        self._learn_words([w for w in {p[0] for p in parts if p} if w not in self.words])
        others = iter(self._whole([u for u, p in zip(units, parts) if not p]))
        words, marks = self.words, self.marks
        ids = [words[p[0]] + marks[p[1]] if p else next(others) for p in parts]
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(ids), "<u4")])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4])

    def ids(self, texts) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; null and empty texts have none."""
        batch, size = [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= BATCH_CHARS:
                yield from self._batch_ids(batch)
                batch, size = [], 0
        yield from self._batch_ids(batch)

    def _batch_ids(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.words) > MOST_PARTS // 2:
            self.words = {}
        if len(self.numbers) > MOST_PARTS:
            self._forget_parts()
        number, found = self.numbers.__getitem__, []
        for text in texts:
            units = text.replace("\n", " ").split(" ")
            found.append(np.fromiter(map(number, units), np.int64, len(units)))
        if self.numbers.new:
            self._learn()
        for units in found:
            first = self.start[units]
            length = self.start[units + 1] - first
            end = np.cumsum(length)
            yield self.flat[np.arange(end[-1]) + np.repeat(first - end + length, length)].tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> UnitEncoder:
    """The encoder of this Python worker; later tasks in it start with the words met before."""
    return UnitEncoder(tokenizer_file)


def _piece_rows(encoder: UnitEncoder, texts, capacity: int, end_id: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, piece, start, length, checksum) of every piece; a text's ids are followed by ``end_id``."""
    end = end_id.to_bytes(4, "little")
    for row, ids in enumerate(encoder.ids(texts)):
        ids += end
        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[start : start + 4 * capacity]
            yield row, piece, start // 4, len(part) // 4, zlib.crc32(part)


def _cut(name: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, met, part = _encoder(SparkFiles.get(name)), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            found = np.array(list(_piece_rows(encoder, batch["text"], capacity, end_id)), np.int64).reshape(-1, 5)
            out = pd.DataFrame(found[:, 1:], columns=["piece", "start", "length", "ids_crc32"])
            out.insert(0, "key", batch["key"].to_numpy()[found[:, 0]])
            by_length = out.groupby("length")["length"]
            out["part"], out["nth"] = part, by_length.cumcount() + out["length"].map(met).astype("int64")
            met.update(by_length.size().to_dict())
            yield out

    return cut


def pack(documents: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    A document is its ids, without special tokens added, and ``end_id`` behind them;
    null and empty texts are that id alone.  Only documents longer than ``capacity`` are
    cut, into pieces of which the last may be shorter.

    Returns one row per piece: the key, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).
    Repeated rows are packed each time.  The driver reads ``tokenizer_file``; executors get
    a copy through Spark's file distribution.
    """
    spark: SparkSession = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
    pieces = write_out(texts.mapInPandas(_cut(os.path.basename(tokenizer_file), capacity, end_id), schema), "pieces")

    # Pieces are numbered within the task that made them; numbers go on from one task to the next.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = write_out(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    left, plan = histogram.copy(), solve_configurations(histogram, capacity)
    for configuration, times in plan:
        for length, copies in configuration.items():
            left[length] -= copies * times
    places = spark.sparkContext.broadcast(Places(plan + best_fit(left, capacity)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(counts.select("length", "part", "before"), ["length", "part"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
