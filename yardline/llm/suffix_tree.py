"""Language-model scores from a probabilistic suffix tree.

The tree predicts the next word from a variable number of words before it, as far
back as the counts support.  A context stays in the tree if it was seen often
enough to be judged and if what follows it differs enough from what follows its
own suffix.  Both tests are on counts, not shares, so the tree grows with the
corpus and keeps what a rare language has ample counts for.  No depth is set, but
only a kept context is lengthened: one that tells more only through a longer context
is missed if the step between them tells nothing.  Each context's distribution is smoothed with that
of its longest suffix in the tree, and the longest matching context makes the
prediction.  Words rarely seen after a context share what its frequent followers leave.

At the root, without a context, a word has its share of all words.  Those never
seen share what is left by their spelling, which a tree of characters predicts.

A word that a context was not often seen with costs the same factor whatever the
word is.  The logarithm of a text's probability is therefore a sum of weights over
its words and over those of its longer runs that are in the tree.  The most
frequent runs (``HELD`` at most) go to every worker; the others are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .collocations import FrequentParts, pair_keys, word_keys
from .common import WORD_PATTERN, lower_ascii_column, text_slices, write_out

# Characters before the next one that the spelling of a word looks back.
DEPTH = 5
# Occurrences in training that a context needs.
LEAST_COUNT = 10
# Gain in log-likelihood (natural) over its suffix that keeps a context.
LEAST_GAIN = 12.0
# Weight of the suffix's distribution, in observations.
SMOOTHING = 4.0
# Words and longer runs whose weights every worker holds.
HELD = 1 << 21

GAP, END = " ", "\n"  # neither occurs in a word
_END_BYTE = b"\xff"  # nor does this in any text
_SPACES = np.zeros(256, np.uint8)
_SPACES[[*b" \t\n\x0b\x0c\r"]] = 1
_space = re.compile(rb"[ \t-\r]")


def word_counts(documents: DataFrame, text: str, learns: Column) -> DataFrame:
    """Every distinct lower-cased word of the table, and how often it occurs in rows that ``learns`` picks.

    The end of each text counts as one more token, written as ``END``.
    """
    words = F.regexp_extract_all(lower_ascii_column(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))
    tokens = documents.select(F.explode(F.array_append(words, F.lit(END))).alias("word"), learns.cast("long").alias("n"))
    return tokens.groupBy("word").agg(F.sum("n").alias("n"))


def predictions(words: DataFrame, *columns: str) -> DataFrame:
    """One row per character to predict in each word: ``columns``, and ``run``, the character after its longest context."""
    spelt = F.when(F.col("word") == END, F.lit(GAP + END)).otherwise(F.concat(F.lit(GAP), "word", F.lit(GAP)))
    steps = words.select(*columns, spelt.alias("s")).select(*columns, "s", F.explode(F.sequence(F.lit(2), F.length("s"))).alias("i"))
    return steps.select(*columns, F.expr(f"substring(s, greatest(1, i - {DEPTH}), least(i, {DEPTH + 1}))").alias("run"))


def grow(words: DataFrame) -> DataFrame:
    """The spelling's probability ``p`` of the last character of every ``run`` in the words, after the characters before it.

    Words with ``n`` = 0 teach nothing, but their runs get probabilities too.
    """
    longest = predictions(words, "n").groupBy("run").agg(F.sum("n").alias("n"))
    ends = longest.select("n", "run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("size"))
    runs = write_out(ends.select("size", F.expr("right(run, size)").alias("run"), "n").groupBy("size", "run").agg(F.sum("n").alias("n")), "runs")
    everything = runs.where("size = 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # One observation stands for all characters never seen, spread over the code points.
    seen = F.when(F.col("n") > 0, F.col("n")).otherwise(F.lit(1 / 0x110000)) / (everything + 1)
    levels = [write_out(runs.where("size = 1").select("run", (F.col("n") / max(1, everything)).alias("share"), seen.alias("p")), "level")]
    for size in range(2, DEPTH + 2):
        shorter = levels[-1].select(F.col("run").alias("suffix"), F.col("share").alias("before"), F.col("p").alias("shorter"))
        context = Window.partitionBy(F.expr("left(run, size - 1)"))
        evidence = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("before"))).otherwise(0.0)
        judged = (
            runs.where(F.col("size") == size).withColumn("suffix", F.expr("substring(run, 2)")).join(shorter, "suffix")
            .withColumn("total", F.sum("n").over(context)).withColumn("evidence", F.sum(evidence).over(context))
        )
        kept = (F.col("total") >= LEAST_COUNT) & (F.col("evidence") - F.col("total") * F.log("total") >= LEAST_GAIN)
        smoothed = (F.col("n") + SMOOTHING * F.col("shorter")) / (F.col("total") + SMOOTHING)
        levels.append(write_out(judged.select("run", F.try_divide("n", "total").alias("share"), F.when(kept, smoothed).otherwise(F.col("shorter")).alias("p")), "level"))
    return reduce(DataFrame.union, levels).select("run", "p")


def token_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Key of every token of the texts, end to end, and the place of its text in the list.  Each text's end is a token."""
    encoded = [t.encode() for t in texts]
    keys, _, start, _ = word_keys(b"".join(t + b" " + _END_BYTE + b" " for t in encoded), 0, _SPACES, _space)
    first = np.searchsorted(start, np.cumsum([0, *(len(t) + 3 for t in encoded)]))
    return keys, np.repeat(np.arange(len(texts)), np.diff(first))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the key that ``token_keys`` gives to each word."""
    for batch in batches:
        words = [_END_BYTE if w == END else w.encode() for w in batch.column("word").to_pylist()]
        yield batch.append_column("key", pa.array(word_keys(b" ".join(words), 0, _SPACES, _space)[0].view(np.int64)))


def _count_runs(size: int, parts: FrequentParts):
    """Runs of ``size`` tokens whose two parts, without the last and without the first token, are frequent."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64),) * 2]
            for texts in text_slices(batch.column(0).to_pylist()):
                keys, owner = token_keys(texts)
                if len(keys) < size:
                    continue
                for _ in range(size - 2):
                    keys = pair_keys(keys[:-1], keys[1:])
                frequent = parts.may_hold(keys)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (owner[: len(keys) - 1] == owner[size - 1 :]))
                found.append((keys[at], keys[at + 1]))
            context, shorter = map(np.concatenate, zip(*found))
            key, first, n = np.unique(pair_keys(context, shorter), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in (key, context[first], shorter[first])] + [pa.array(n, pa.int64())], ["key", "context", "shorter", "n"])

    return counted


def contexts(texts: DataFrame, words: DataFrame) -> list[DataFrame]:
    """Weights of what the tree has at each level: ``key``, count ``n`` and ``weight`` of runs and, in rows that add to theirs, of contexts.

    ``words`` has the ``key``, count ``n`` and probability ``p`` of every word.  At
    each level contexts are a token longer.  Only what is kept is lengthened, so the
    levels end where longer contexts tell no more, as within passages that many texts share.
    """
    level, levels = words.where(F.col("n") >= LEAST_COUNT).select("key", "n", "p", F.lit(True).alias("grows")), []
    for size in count(2):
        counted = texts.mapInArrow(_count_runs(size, FrequentParts(level.select("key"))), "key bigint, context bigint, shorter bigint, n bigint")
        runs = counted.groupBy("key", "context", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
        runs = write_out(
            runs.join(level.select(F.col("key").alias("context"), F.col("n").alias("total"), "grows"), "context")
            .join(level.select(F.col("key").alias("shorter"), F.col("p").alias("before")), "shorter"), "runs")
        # Followers seen less often count together.
        rest, others = F.col("total") - F.sum("n"), F.greatest(F.lit(1e-9), 1 - F.sum("before"))
        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("before"))) + F.when(
            rest > 0, rest * F.log(rest / F.col("total") / others)).otherwise(0.0)
        # They share what is left in the suffix's proportions; none of it goes to those counted on their own.
        left = (rest / others + SMOOTHING) / (F.col("total") + SMOOTHING)
        judged = runs.where("grows").groupBy("context", "total").agg(gain.alias("gain"), left.alias("left"))
        kept = write_out(judged.where(F.col("gain") >= LEAST_GAIN).select("context", "total", "left"), "contexts")
        if kept.isEmpty():
            return levels
        p = F.when(F.col("left").isNull(), F.col("before")).otherwise((F.col("n") + SMOOTHING * F.col("before")) / (F.col("total") + SMOOTHING))
        weight = F.coalesce(F.log10(p / F.col("left") / F.col("before")), F.lit(0.0))
        suffixes = kept.select(F.col("context").alias("shorter"), F.lit(True).alias("suffix_kept"))
        level = write_out(
            runs.join(kept.drop("total"), "context", "left").join(suffixes, "shorter", "left")
            .select("key", "n", p.alias("p"), weight.alias("weight"), F.col("suffix_kept").isNotNull().alias("grows")), "level")
        levels.append(level.select("key", "n", "weight").union(kept.select("context", "total", F.log10("left"))))


def score_texts(documents: DataFrame, learns: Column, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by the tree and by smoothed word frequencies, both learnt from the rows that ``learns`` picks.

    Returns one row per input row: the key, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens found in training), ``train_tokens``, ``base_score`` (sum
    of log10 of add-one word frequencies) and ``score`` (log10 probability under
    the tree).  A null text counts as empty; an empty text is one end token.
    """
    spark = documents.sparkSession
    learns = F.coalesce(learns, F.lit(False))
    body = F.coalesce(F.col(text), F.lit(""))
    words = write_out(word_counts(documents, text, learns).mapInArrow(_with_keys, "word string, n bigint, key bigint"), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    spelt = predictions(words, "key").join(grow(words), "run").groupBy("key").agg(F.sum(F.log10("p")).alias("spelling"))
    # As many observations as there are distinct words stand for those never seen.  A long word's spelling may pass the least double.
    unseen = F.log10(F.lit(distinct + 1.0)) + F.col("spelling")
    weight = F.when(F.col("n") > 0, F.log10(F.col("n") + F.pow(F.lit(10.0), unseen))).otherwise(unseen) - F.log10(F.lit(total + distinct + 1.0))
    base = F.log10(F.col("n") + 1) - F.log10(F.lit(total + distinct + 1.0))
    scored = write_out(words.join(spelt, "key").select("key", "n", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"), weight.alias("weight")), "word_weights")
    levels = contexts(documents.where(learns).select(body), scored.select("key", "n", F.pow(F.lit(10.0), "weight").alias("p")))
    runs = [level.select("key", "n", F.lit(None).cast("long"), F.lit(0.0), "weight") for level in levels]
    weights = write_out(
        reduce(DataFrame.union, runs, scored).groupBy("key").agg(
            F.max("n").alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("weight").alias("weight"))
        .withColumn("power", F.floor(F.log2(F.col("n") + 1))), "weights")

    # The most frequent that fit, by powers of two of their counts.
    least, size = 64, 0
    for power, more in weights.groupBy("power").count().orderBy(F.desc("power")).collect():
        size += more
        if size > HELD:
            break
        least = power
    few = weights.where(F.col("power") < least)
    held = weights.where(F.col("power") >= least).select("key", "n", F.coalesce("known", F.lit(0)).alias("known"), "base", "weight").toArrow()
    keys = held["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = [np.append(held[c].to_numpy()[order], 0) for c in ("n", "known", "base", "weight")]
    longest = len(levels) + 1
    shared = spark.sparkContext.broadcast((np.append(keys[order], ~np.uint64(0)), values, FrequentParts(few.where("known IS NULL").select("key"))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, (often, *values), others = shared.value
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(3).to_pylist()):
                runs, owner = token_keys(texts)
                tokens, sums, missing = np.bincount(owner, minlength=len(texts)), np.zeros((3, len(texts))), []
                at = np.arange(len(runs))
                for size in range(1, longest + 1):
                    place = np.searchsorted(known_keys, runs[at])
                    found = known_keys[place] == runs[at]
                    to, place, rare = owner[at[found]], place[found], at[~found]
                    for k, value in enumerate(values):
                        sums[k] += np.bincount(to, value[place], len(texts))
                    if size > 1:
                        rare = rare[others.may_hold(runs[rare])]
                    missing.append((owner[rare], runs[rare]))
                    # A longer run is in the tree only if both its parts are.
                    frequent = np.zeros(len(runs), bool)
                    frequent[at[found][often[place] >= LEAST_COUNT]] = frequent[rare] = True
                    at = np.flatnonzero(frequent[:-1] & frequent[1:] & (owner[: len(owner) - size] == owner[size:]))
                    runs = pair_keys(runs[:-1], runs[1:])
                    if not len(at):
                        break
                to, rare = map(np.concatenate, zip(*missing))
                ends = np.cumsum([0, *np.bincount(to, minlength=len(texts))])
                rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare[np.argsort(to, kind="stable")].view(np.int64)))
                rows = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array(tokens, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), rare],
                    ["row", "key", "held_out", "n_tokens", "n_known", "base", "weight", "rare"])

    kind = documents.schema[key].dataType.simpleString()
    partly = write_out(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), (~learns).alias("held_out"), body.alias("body"))
        .mapInArrow(look_up, f"row bigint, key {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, weight double, rare array<bigint>"),
        "partial_scores",
    )
    rest = (
        partly.select("row", F.explode("rare").alias("key")).join(few, "key")
        .groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("weight").alias("more_weight"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return partly.join(rest, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"), plus("weight", "more_weight").alias("score"))
