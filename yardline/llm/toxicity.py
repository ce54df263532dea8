"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself, all hashed into a fixed number of buckets; a text's vector is the
mean over its words.  A linear softmax on top gives the class probabilities.
Embeddings and softmax are trained jointly.  A misspelt word that training never
saw still shares most of its n-grams, and so most of its vector, with the word
it imitates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import Remembered, SparsePairs, id_bucket, subwords, text_slices, word_parts, write_out


@dataclass(frozen=True)
class ToxicityModel:
    """Score contribution of every subword bucket; ``bias`` is the score of a text without words."""

    weights: np.ndarray
    bias: float

    def word_logits(self, words: list[str]) -> list[float]:
        """Mean weight of each word's subwords."""
        if len(words) > 50_000:
            return self.word_logits(words[:50_000]) + self.word_logits(words[50_000:])
        word, bucket = subwords(words, len(self.weights))
        return (np.bincount(word, self.weights[bucket], len(words)) / np.bincount(word, minlength=len(words))).tolist()

    def scorer(self):
        """A function from a batch of texts to probabilities; it keeps the scores of words that it has met."""
        known = Remembered(self.word_logits)

        def score(texts) -> np.ndarray:
            means = []
            for part in text_slices(texts):
                bags = [word_parts(t.lower()) for t in part]
                logit = known.lookup(bags)
                means.extend(sum(map(logit, w)) / len(w) if w else 0.0 for w in bags)
            z = np.array(means) + self.bias
            return 1 / (1 + np.exp(-np.clip(z, -60, 60)))

        return score


def fit_shares(
    vocabulary: list[str], shares: SparsePairs, labels: np.ndarray, *, buckets: int = 1 << 16, size: int = 4, patience: int = 10, rate: float = 0.05, decay: float = 1e-4, seed: int = 7,
) -> ToxicityModel:
    """Train embeddings and softmax jointly by full-batch Adam, from the share of each text's words that each word makes up.

    Every fifth text only validates.  Training goes on until its loss there has not
    improved for ``patience`` steps, and keeps the parameters of the best step; no
    step counts before the training loss has fallen below its first value.
    """
    parts = [subwords(vocabulary[i : i + 10_000], buckets) for i in range(0, len(vocabulary), 10_000)]
    row = np.concatenate([(word + 10_000 * i).astype(np.int32) for i, (word, _) in enumerate(parts)])
    col = np.concatenate([bucket.astype(np.int32) for _, bucket in parts])
    found = np.bincount(col, minlength=buckets) > 0
    used, col = np.flatnonzero(found), (np.cumsum(found, dtype=np.int32) - 1)[col]
    del parts
    subwords_of = SparsePairs(row, col, (1 / np.bincount(row))[row].astype(np.float32), (len(vocabulary), len(used)))

    # A mean over hundreds of words hardly moves for one of them, so the text vector is scaled up.
    scale, rng, y = 100.0, np.random.default_rng(seed), np.eye(2)[labels]
    learns = np.arange(len(labels)) % 5 > 0
    if len(set(labels[learns])) < 2 or learns.all():
        learns = np.ones(len(labels), bool)
    checks = ~learns if not learns.all() else learns
    params = [rng.normal(0, 0.01, (len(used), size)), rng.normal(0, 0.3, (size, 2)), np.log(y[learns].mean(axis=0))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    first, best, kept, step, since = np.inf, np.inf, params, 0, 0
    while since < patience:
        vectors, softmax, bias = params
        hidden = scale * shares.dot(subwords_of.dot(vectors))
        z = hidden @ softmax + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        loss = -np.log(np.maximum((p * y).sum(axis=1), 1e-300))
        step, since = step + 1, since + 1
        if step == 1:
            first = loss[learns].mean()
        elif loss[learns].mean() >= first and step < 1000:
            since = 0
        elif loss[checks].mean() < best - 1e-5:
            best, kept, since = loss[checks].mean(), params, 0
        error = (p - y) * learns[:, None] / learns.sum()
        back = scale * subwords_of.t_dot(shares.t_dot(error @ softmax.T))
        slopes = [back + decay * vectors, hidden.T @ error + 1e-4 * softmax, error.sum(axis=0)]
        params = list(params)
        for k, (g, (m, v)) in enumerate(zip(slopes, moments)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            params[k] = params[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    vectors, softmax, bias = kept
    weights = np.zeros(buckets)
    weights[used] = scale * vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def constant_model(share: float, buckets: int = 1 << 16) -> ToxicityModel:
    """A model that gives every text the same score."""
    return ToxicityModel(np.zeros(buckets), float(np.clip(np.log(max(share, 1e-9) / max(1 - share, 1e-9)), -6, 6)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, and the share of its words that each makes up."""
    for batch in batches:
        keys, words, shares = [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            bag = Counter(word_parts(text.lower()))
            total = bag.total()
            keys.extend([key] * len(bag))
            words.extend(bag)
            shares.extend(n / total for n in bag.values())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(words, pa.string()), pa.array(shares, pa.float32())], ["number", "word", "share"])


def fit(texts: DataFrame, labels: np.ndarray, *, min_texts: int = 4) -> ToxicityModel:
    """Fit on texts with a ``number`` that is their place in ``labels``.

    Words are counted on the executors.  The driver gets those found in at least
    ``min_texts`` texts, and their shares as packed numbers.
    """
    if len(set(labels.tolist())) < 2:
        return constant_model(float(labels.mean()) if len(labels) else 0.0)
    bags = write_out(texts.select("number", "text").mapInArrow(_bags, "number int, word string, share float"), "bags")
    words = bags.groupBy("word").count().where(F.col("count") >= min_texts).select("word").orderBy("word").toArrow()["word"].to_pylist()
    if not words:
        return constant_model(float(labels.mean()))
    column = texts.sparkSession.createDataFrame(pa.table({"word": pa.array(words, pa.string()), "column": pa.array(range(len(words)), pa.int32())}))
    # Sorted by the executors: sums then don't depend on the order in which tasks end, and the driver holds the cells once.
    cells = bags.join(F.broadcast(column), "word").select("number", "column", "share").orderBy("number", "column").toArrow()
    shares = SparsePairs(*(cells[c].to_numpy() for c in ("number", "column", "share")), (len(labels), len(words)))
    del cells
    pa.default_memory_pool().release_unused()
    return fit_shares(words, shares, labels)


def train(
    documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
    folds: int = 5, held_out_fold: int = 0, most_toxic: int = 5000, most_clean: int = 10_000, longest: int = 100_000,
) -> ToxicityModel:
    """Fit on labelled rows outside the held-out fold.

    Toxic rows are rare, so all of them train, up to ``most_toxic``, beside up to
    ``most_clean`` others (those with the smallest hashes of the key); the model's
    bias is then moved back to the share of toxic rows among all labels.
    ``longest`` bounds the characters of a text that may train, so the driver gets a
    bounded number of words however large the tables are.  Null keys, labels and texts do
    not train; a key labelled more than once counts as its largest label.
    """
    fold = id_bucket(F.col(key), folds)
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (fold != held_out_fold))
        .groupBy(F.col(key).alias("label_key")).agg(F.max(label).alias("label_value"))
    )
    is_toxic, by_hash = F.col("label_value") > 0, (F.xxhash64("label_key"), "label_key")
    chosen = known.where(is_toxic).orderBy(*by_hash).limit(most_toxic).union(known.where(~is_toxic).orderBy(*by_hash).limit(most_clean))
    rows = write_out(
        documents.select(F.col(key).alias("text_key"), F.col(text).alias("text_value"))
        .where(F.length("text_value") <= longest)
        .join(F.broadcast(chosen), F.col("text_key") == F.col("label_key"))
        .groupBy("text_key").agg(F.min("text_value").alias("text"), F.max("label_value").alias("label_value")), "training")
    # At most most_toxic + most_clean rows, so one task may number them.
    order = Window.orderBy(F.xxhash64("text_key"), "text_key")
    numbers = write_out(rows.select("text_key", is_toxic.cast("int").alias("y"), (F.row_number().over(order) - 1).alias("number")), "numbers")
    drawn = np.array([r["y"] for r in numbers.orderBy("number").select("y").collect()], np.int64)
    model, toxic = fit(rows.join(F.broadcast(numbers.select("text_key", "number")), "text_key"), drawn), int(drawn.sum())
    if not 0 < toxic < len(drawn):
        return model
    all_toxic, all_clean = known.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    return replace(model, bias=model.bias + float(np.log(all_toxic / all_clean) - np.log(toxic / (len(drawn) - toxic))))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, 0 to 1; null and empty texts get the model's base rate."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield pd.Series(of(texts))

    return score(text)
