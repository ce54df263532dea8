"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern of this family of tokenizers reads: a contraction (``'s 't 're
've 'm 'll 'd``), or an optional space and a run of letters, of numbers or of
other marks, or white space up to the last one before a word.  Here no regular
expression runs.  Each code point maps to a symbol, each symbol is a transition
function of a small automaton, and the composition of such functions is
associative, so a scan over blocks finds the state before every character of
many texts at once.  The slices between token starts then go through pair
merging, whose results are remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .common import Remembered, text_slices

# Texts are split and merged this many characters at a time, and so many merged pieces are remembered: with the
# Python objects for each piece, a worker then takes some 100 MB beside the texts it is given.
BATCH_CHARS = 1 << 18
HELD_PIECES = 150_000

# Symbols of the automaton.
LETTER, NUMBER, MARK, SHORT, LONG, SPACES, LAST_SPACE, LAST_OTHER, END = range(9)
# SHORT and LONG: an apostrophe followed by one or two letters of a contraction.  SPACES: white space before
# more white space or the end; LAST_SPACE and LAST_OTHER: the space, or another one, before something else.

# States: 0 nothing open, 1 letters, 2 numbers, 3 marks, 4 white space, 5 a space that joins what
# follows, 6 and 7 one and two letters of a contraction to come.  Rows: the state before a
# character; columns: the state after it, by symbol.
_NEXT = np.array([
    [1, 2, 3, 6, 7, 4, 5, 0, 0],
    [1, 2, 3, 6, 7, 4, 5, 0, 0],
    [1, 2, 3, 6, 7, 4, 5, 0, 0],
    [1, 2, 3, 3, 3, 4, 5, 0, 0],
    [1, 2, 3, 6, 7, 4, 5, 0, 0],
    [1, 2, 3, 3, 3, 4, 5, 0, 0],
    [0, 0, 0, 0, 0, 0, 0, 0, 0],
    [6, 6, 6, 6, 6, 6, 6, 6, 0],
], np.uint8)
# Where a character goes on with the token before it instead of starting one.
_JOINS = np.zeros((8, 9), bool)
_JOINS[1, LETTER] = _JOINS[2, NUMBER] = _JOINS[4, SPACES] = True
_JOINS[3, [MARK, SHORT, LONG]] = _JOINS[5, [LETTER, NUMBER, MARK, SHORT, LONG]] = True
_JOINS[6:8] = True


@cache
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """Every function that symbols compose to: its table of composition, and its value at state 0."""
    functions = [tuple(_NEXT[:, s].tolist()) for s in range(9)]
    number = {}
    for f in functions:
        number.setdefault(f, len(number))
    pending = list(number)
    while pending:
        f = pending.pop()
        for g in functions:
            h = tuple(g[x] for x in f)
            if h not in number:
                number[h] = len(number)
                pending.append(h)
    every = list(number)
    table = np.array([[number[tuple(g[x] for x in f)] for g in every] for f in every], np.uint16)
    return table, np.array([f[0] for f in every], np.uint8)


@cache
def _symbol_functions() -> np.ndarray:
    """Number, among the compositions, of each symbol's own function."""
    number = {}
    for s in range(9):
        number.setdefault(tuple(_NEXT[:, s].tolist()), len(number))
    return np.array([number[tuple(_NEXT[:, s].tolist())] for s in range(9)], np.uint16)


def _scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of all functions up to each place: inside blocks side by side, then over the blocks' totals."""
    table, _ = _compositions()
    if len(functions) <= width:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = table[out[i - 1], out[i]]
        return out
    blocks = -(-len(functions) // width)
    padded = np.zeros(blocks * width, np.uint16)
    padded[: len(functions)] = functions
    grid = np.ascontiguousarray(padded.reshape(blocks, width).T)
    for j in range(1, width):
        grid[j] = table[grid[j - 1], grid[j]]
    before = _scan(grid[-1], width)
    grid[:, 1:] = table[before[:-1][None, :], grid[:, 1:]]
    return grid.T.reshape(-1)[: len(functions)]


@cache
def _classes() -> np.ndarray:
    """Class of every code point: LETTER, NUMBER, MARK or SPACES.

    Python and tiktoken follow different Unicode versions, so tiktoken is asked: with
    a pattern of one class, it encodes the characters of that class and skips all others.
    """
    single_bytes = {bytes([i]): i for i in range(256)}
    out = np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACES, r"\s+")):
        only = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        for first in range(0, 0x110000, 0x800):
            if first != 0xD800:  # the surrogates, which no text holds
                members = bytes(only.encode_ordinary("".join(map(chr, range(first, first + 0x800)))))
                out[np.frombuffer(members.decode("utf-8").encode("utf-32-le"), np.uint32)] = kind
    return out


def token_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places where pre-tokens start in joined texts; ``ends`` marks the one separator after each text."""
    kind = _classes()[points]
    kind[ends] = END
    after = np.append(points[1:], 0), np.append(points[2:], [0, 0])
    follows = np.append(kind[1:], END)
    symbol = kind.copy()
    last = (kind == SPACES) & (follows != SPACES) & (follows != END)
    symbol[last] = np.where(points[last] == 32, LAST_SPACE, LAST_OTHER)
    mark = np.flatnonzero((points == 39) & (kind == MARK))
    one, two = after[0][mark], after[1][mark]
    inside = follows[mark] == LETTER
    symbol[mark[inside & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbol[mark[inside & np.logical_or.reduce(pair)]] = LONG
    _, at_start = _compositions()
    state = at_start[_scan(_symbol_functions()[symbol])]
    before = np.append(np.uint8(0), state[:-1])
    return np.flatnonzero(~_JOINS[before, symbol] | (symbol == END))


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair of lowest rank joins first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) <= 64:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [ranks.get(a + b, 1 << 62) for a, b in zip(parts, parts[1:])]
            least = min(pairs)
            if least == 1 << 62:
                break
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]
    # Long pieces: a heap of pairs over a linked list keeps the work near n log n.
    end = list(range(1, len(piece) + 1))
    left = list(range(-1, len(piece) - 1))
    heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= len(piece) or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < len(piece):
            left[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if left[i] >= 0 and (r := ranks.get(piece[left[i] : stop])) is not None:
            heapq.heappush(heap, (r, left[i], stop))
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class PairMerger:
    """Merges many short pre-tokens at once: each step joins the best pair of every one of them."""

    NONE = np.int64(1) << 40

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.joined[at], self.NONE)

    def _merge_block(self, pieces: list[bytes], width: int) -> list[bytes]:
        count = len(pieces)
        size = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width + 2, b"\0") for p in pieces), np.uint8).reshape(count, width + 2)
        columns = np.arange(width + 2)
        ids = np.where(columns < size[:, None], self.byte_ids[raw], -1)
        rank = np.full((count, width + 2), self.NONE)
        rank[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        done, rows = [b""] * count, np.arange(count)
        while len(rows):
            at, line = rank.argmin(axis=1), np.arange(len(rows))
            best = rank[line, at]
            if (over := best == self.NONE).any():
                kept = ids[over]
                for row, line_ids, n in zip(rows[over].tolist(), kept.astype("<u4"), (kept >= 0).sum(axis=1).tolist()):
                    done[row] = line_ids[:n].tobytes()
                rows, ids, rank, at, best = rows[~over], ids[~over], rank[~over], at[~over], best[~over]
                line = np.arange(len(rows))
                if not len(rows):
                    break
            # Close the gap: what stands right of the joined pair moves one place to the left.
            moved = np.minimum(columns + (columns > at[:, None]), width + 1)
            ids, rank = np.take_along_axis(ids, moved, 1), np.take_along_axis(rank, moved, 1)
            ids[line, at] = best
            rank[line, at] = self._rank(best, ids[line, at + 1])
            has_left = np.flatnonzero(at)
            left = at[has_left] - 1
            rank[has_left, left] = self._rank(ids[has_left, left], best[has_left])
        return done

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        out: list[bytes] = [b""] * len(raw)
        groups: dict[int, list[int]] = {8: [], 16: [], 32: []}
        for i, piece in enumerate(raw):
            if piece in self.ranks or len(piece) > 32:
                out[i] = np.array(merge(piece, self.ranks), "<u4").tobytes()
            else:
                groups[8 if len(piece) <= 8 else 16 if len(piece) <= 16 else 32].append(i)
        for width, group in groups.items():
            for start in range(0, len(group), 20_000):
                part = group[start : start + 20_000]
                for i, ids in zip(part, self._merge_block([raw[i] for i in part], width)):
                    out[i] = ids
        return out


class ByteBpe:
    """Encoder and decoder for a rank file (base64 token, space, rank on each line)."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known = Remembered(PairMerger(self.ranks), HELD_PIECES)

    def _encode(self, texts: list[str]) -> list[bytes]:
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = token_starts(points, ends)
        first = np.searchsorted(starts, ends).tolist()  # a separator is a piece of its own
        places = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(places, places[1:])]
        bounds = [slice(a, b) for a, b in zip([0, *(f + 1 for f in first)], first)]
        ids = self.known.lookup([pieces])
        return [b"".join(map(ids, pieces[b])) for b in bounds]

    def encode(self, texts) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null and empty texts."""
        batch, size = [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= BATCH_CHARS:
                yield from self._encode(batch)
                batch, size = [], 0
        if batch:
            yield from self._encode(batch)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token in its text."""
        length = np.array([len(self.tokens[i]) for i in ids.tolist()], np.int64)
        return np.cumsum(length) - length

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def encoded_rows(self, batches: Iterable[pd.Series]) -> Iterator[pd.DataFrame]:
        """``ids``, ``offsets`` and ``exact`` of each text, about a million characters at a time: a batch's ids, held at once, need several times its size."""
        for texts in chain.from_iterable(map(text_slices, batches)):
            ids = [np.frombuffer(b, "<i4") for b in self.encode(texts)]
            exact = [self.decode(i.tolist()) == t.encode() for i, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": ids, "offsets": [self.offsets(i).astype(np.int32) for i in ids], "exact": exact})


def _shared_file(path: str) -> str:
    """Hand a file that the driver can read to every executor; returns its name there."""
    SparkSession.getActiveSession().sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(text: Column, rank_file: str) -> Column:
    """Struct of token ``ids``, each token's byte ``offsets`` in the text, and ``exact``: whether the ids decode to it.

    Null and empty texts have no tokens.
    """
    name = _shared_file(rank_file)

    @F.pandas_udf("ids array<int>, offsets array<int>, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from ByteBpe(SparkFiles.get(name)).encoded_rows(batches)

    return encoded(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Text of token ids; null for null.  Bytes that are no valid UTF-8 become replacement characters."""
    name = _shared_file(rank_file)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(SparkFiles.get(name))
        for rows in batches:
            yield pd.Series([None if r is None else bpe.decode(r).decode("utf-8", "replace") for r in rows], dtype="object")

    return decoded(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """Encode and decode inside the worker; struct of ``n_tokens`` and SHA-256 digests of ids and decoded bytes."""
    name = _shared_file(rank_file)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(SparkFiles.get(name))
        for texts in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                 hashlib.sha256(bpe.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
                for ids in bpe.encode(texts)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
