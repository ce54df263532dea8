"""Language of text by a linear-chain conditional random field over words.

Each word's label scores come from its own entry (the lexicon), its affixes and
its character n-grams; learned transitions say how likely the language changes
from one word to the next.  Forward-backward gives every word's label
probabilities, so code-switched text gets its parts right.  A text's language is
the one with the largest expected number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import Remembered, SparsePairs, id_bucket, subwords, word_parts

UNKNOWN = "und"
SIZES = (2, 3, 4)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word and, if asked for, expected label pairs summed over all places.

    ``scores``: sequences x words x labels, padded at the end; ``lengths``: words of each sequence.
    """
    count, longest, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        now = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    inside = np.arange(longest) < lengths[:, None]
    pairs = np.zeros((labels, labels))
    for t in range(longest - 2, -1, -1):
        after = local[:, t + 1] * backward[:, t + 1]
        now = after @ step.T
        now /= now.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(inside[:, t + 1, None], now, 1.0)
        if not count_pairs:
            continue
        both = forward[:, t, :, None] * step * after[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        pairs += both[inside[:, t + 1]].sum(axis=0)
    marginal = forward * backward
    marginal /= marginal.sum(axis=2, keepdims=True)
    return marginal * inside[:, :, None], pairs


@dataclass(frozen=True)
class LanguageModel:
    """Label weights of every feature bucket, and the transitions between labels."""

    labels: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Label scores of each word on its own."""
        word, bucket = subwords(words, len(self.weights), SIZES)
        share = 1 / np.bincount(word, minlength=len(words))
        return np.stack([np.bincount(word, w[bucket], len(words)) * share for w in self.weights.T], axis=1)

    def _packed(self, words: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            letters = [[any(map(str.isalpha, w))] for w in part]
            out += map(bytes, np.hstack([self.word_scores(part), letters]).astype("<f4"))
        return out

    def predictor(self, cells: int = 400_000):
        """A function from a batch of texts to (language, score) pairs; ``cells`` bounds the padded words held at once."""
        known = Remembered(self._packed)

        def predict(texts) -> list[tuple[str, float]]:
            found = [word_parts((t or "").lower()) for t in texts]
            value = known.lookup(found)
            out = [(UNKNOWN, 0.0)] * len(found)
            order = sorted((i for i, w in enumerate(found) if w), key=lambda i: len(found[i]))
            while order and self.labels:
                size = max(1, min(len(order), cells // len(found[order[-1]])))
                group, order = order[-size:], order[:-size]
                lengths = np.array([len(found[i]) for i in group])
                rows = np.zeros((len(group), lengths.max(), len(self.labels) + 1), np.float32)
                rows[np.arange(lengths.max()) < lengths[:, None]] = np.frombuffer(
                    b"".join(value(w) for i in group for w in found[i]), "<f4").reshape(-1, rows.shape[2])
                marginal, _ = forward_backward(rows[:, :, :-1], lengths, self.transitions.astype(np.float32))
                expected = (marginal * rows[:, :, -1:]).sum(axis=1, dtype=float)
                for i, e in zip(group, expected):
                    if e.sum() > 0:
                        out[i] = self.labels[int(e.argmax())], float(min(1.0, e.max() / e.sum()))
            return out

        return predict


def fit(texts: list[str], languages: list[str], *, length: int = 40, buckets: int = 1 << 16, rounds: int = 40, seed: int = 11) -> LanguageModel:
    """Train on made-up code-switching: stretches of texts in different languages joined to sequences of ``length`` words."""
    labels = tuple(sorted(set(languages)))
    if not labels:
        return LanguageModel((), np.zeros((buckets, 0)), np.zeros((0, 0)))
    rng, stretches = np.random.default_rng(seed), []
    for text, language in zip(texts, languages):
        words, at = word_parts(text.lower()), 0
        while at < len(words):
            size = int(rng.integers(4, 36))
            stretches.append([(w, labels.index(language)) for w in words[at : at + size]])
            at += size
    stream = [x for i in rng.permutation(len(stretches)) for x in stretches[i]]
    if not stream:
        return LanguageModel(labels, np.zeros((buckets, len(labels))), np.zeros((len(labels),) * 2))
    count = -(-len(stream) // length)
    lengths = np.full(count, length)
    lengths[-1] = len(stream) - length * (count - 1)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in stream))}
    row, col = subwords(list(vocabulary), buckets, SIZES)
    used, col = np.unique(col, return_inverse=True)
    features = SparsePairs(row, col, 1 / np.bincount(row)[row], (len(vocabulary), len(used)))
    place = np.zeros(count * length, np.int64)
    place[: len(stream)] = [vocabulary[w] for w, _ in stream]
    truth = np.zeros((count * length, len(labels)))
    truth[np.arange(len(stream)), [y for _, y in stream]] = 1
    y = truth.reshape(count, length, -1)
    seen_pairs = np.einsum("nti,ntj->ij", y[:, :-1], y[:, 1:])
    params = [np.zeros((len(used), len(labels))), np.zeros((len(labels), len(labels)))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    for step in range(1, rounds + 1):
        scores = features.dot(params[0])[place].reshape(count, length, -1)
        marginal, pairs = forward_backward(scores, lengths, params[1], count_pairs=True)
        error = (marginal - y).reshape(-1, len(labels)) / len(stream)
        by_word = np.stack([np.bincount(place, e, len(vocabulary)) for e in error.T], axis=1)
        slopes = [features.t_dot(by_word) + 1e-7 * params[0], (pairs - seen_pairs) / len(stream) + 1e-4 * params[1]]
        for k, (g, (m, v)) in enumerate(zip(slopes, moments)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            params[k] = params[k] - 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros((buckets, len(labels)))
    weights[used] = params[0]
    return LanguageModel(labels, weights, params[1])


def train(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang",
    folds: int = 3, held_out_fold: int = 1, sample: int = 150, longest: int = 20_000,
) -> LanguageModel:
    """Fit on rows outside the held-out fold whose language is known.

    Every language trains on up to ``sample`` keys, those with its smallest hashes,
    so a rare language is learnt as well as a common one.  ``longest`` bounds the
    characters of a text that may train.
    """
    known = (
        documents.select(F.xxhash64(key).alias("h"), F.col(text).alias("t"), F.col(language).alias("l"))
        .where(F.col("l").isNotNull() & F.col("t").isNotNull() & (F.length("t") <= longest) & (id_bucket(F.col(key), folds) != held_out_fold))
    )
    first = F.row_number().over(Window.partitionBy("l").orderBy("h"))
    chosen = known.select("l", "h").distinct().withColumn("n", first).where(F.col("n") <= sample).select("l", "h")
    rows = known.join(F.broadcast(chosen), ["l", "h"]).groupBy("l", "h").agg(F.min("t").alias("t")).orderBy("h", "l").collect()
    return fit([r["t"] for r in rows], [r["l"] for r in rows])


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of the text's language and its share of the expected words; ``und`` and 0 for null or letterless text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = shared.value.predictor()
        for texts in batches:
            yield pd.DataFrame(predict(texts), columns=["lang_pred", "score"])

    return predicted(text)
