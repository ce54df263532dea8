"""Token counts of whole texts under a SentencePiece BPE model.

Only lengths leave the workers, never token ids.  No piece of the model joins a
character to a space that follows it, so a text may be cut in front of every run
of spaces without changing its tokens.  Texts are cut into segments at such
places, segments are gathered into batches of about equal bytes, and each batch
encodes, in one call, the space-delimited units that the worker hasn't met yet.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .common import Remembered

SEGMENT_CHARS = 1 << 16
BATCH_CHARS = 1 << 20

_units = re.compile(" +[^ ]*").findall


def segments(text: str, longest: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a text that starts with a space into parts of about ``longest`` characters, each in front of a run of spaces."""
    start = 0
    while len(text) - start > longest:
        cut = text.find(" ", start + longest)
        while cut > 0 and text[cut - 1] == " ":  # inside a run: look for the next one
            cut = next((i for i in range(cut, len(text)) if text[i] != " "), -1)
            cut = text.find(" ", cut) if cut > 0 else -1
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class TokenCounter:
    """Counts tokens batch by batch and remembers the counts of units."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.known = Remembered(self._unit_counts)

    def _unit_counts(self, units: list[str]) -> list[int]:
        # The library puts one space in front of what it encodes, so a unit goes in without its
        # first one; of the empty text it makes no token, where a lone space is one.
        return [max(1, len(ids)) for ids in self.model.encode([u[1:] for u in units], num_threads=1)]

    def _count(self, batch: list[str]) -> list[int]:
        cut = [_units(s) for s in batch]
        tokens = self.known.lookup(cut)
        return [sum(map(tokens, units)) for units in cut]

    def counts(self, texts) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        total, batch, owners, size = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            # The model writes spaces as this mark, so a mark in a text is a space to it.
            for part in segments(" " + text.replace("▁", " ")):
                batch.append(part)
                owners.append(i)
                size += len(part)
                if size >= BATCH_CHARS:
                    np.add.at(total, owners, self._count(batch))
                    batch, owners, size = [], [], 0
        if batch:
            np.add.at(total, owners, self._count(batch))
        return total


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each whole text, without begin, end or other added tokens; 0 for null.

    The driver reads ``model_file``; executors get a copy through Spark's file distribution.
    """
    SparkSession.getActiveSession().sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(SparkFiles.get(name))
        for texts in batches:
            yield pd.Series(counter.counts(texts))

    return tokens(text)
