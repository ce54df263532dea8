"""Exact Jaccard join of texts as sets of word n-grams, with set-relation skipping.

Only the first few n-grams of each set, in one global order, are indexed: two sets
that are similar enough must share one of those.  The index lists are ordered by
set size and carry each n-gram's position, so entries that cannot reach the
threshold from where they stand are skipped without looking at the sets.

Sets are not compared with all partners.  Equal sets form one class.  In each list
a set is first compared with the list's representatives only; once it is linked to
one, it takes over that set's answers: it belongs to the same component, and the
list's other members of that component are skipped.  What remains are pairs from
different components, and every one of those is checked.  So no link between
components is lost, and a group of thousands of near copies costs about as many
comparisons as it has members.

That leaves copies of one text that have each changed a little too much: they share
most n-grams with hundreds of others, yet are linked with few.  Such a crowd is
compared by what sets its members apart from the n-grams that most of them have.
Two members far from those can only be similar if they differ in the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from .common import Remembered, find_words, id_bucket, lower_ascii, text_hashes, text_slices, write_out
from .components import components
from .url_rules import BloomFilter

# N-grams found in at least this many texts of the sample stand last in the global order.
# This decides how long the index lists are, never what is found.
COMMON_SAMPLE = 4000
COMMON_TEXTS = 3
# Entries of a list with which each entry is compared before all remaining pairs are; this changes speed, not results.
CHANCES = 16
# A set that shares an n-gram with more sets of other components than this is compared within its crowd; this changes speed, not results.
CROWD = 64


class Shingler:
    """Sorted 64-bit hashes of the distinct n-grams of a text's words."""

    def __init__(self, size: int):
        self.size = size
        self.known = Remembered(lambda words: [h.tobytes() for h in text_hashes(words)])

    def sets(self, texts) -> Iterator[np.ndarray]:
        for part in text_slices(texts):
            yield from self._sets(part)

    def _sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        found = [find_words(lower_ascii(t)) for t in texts]
        value = self.known.lookup(found)
        for words in found:
            h = np.frombuffer(b"".join(map(value, words)), np.uint64)
            size = min(self.size, len(h))
            mixed = np.full(len(h) - size + 1 if len(h) else 0, size, np.uint64)
            for i in range(size):
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + h[i : len(h) - size + 1 + i]
            yield np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def _common(documents: DataFrame, key: str, text: str, size: int) -> np.ndarray:
    """N-grams that many texts of a bounded sample share, counted on the executors."""
    drawn = documents.select(id_bucket(F.col(key), 1 << 30).alias("h"), F.col(text).alias("t")).where(F.length("t") < 20_000)
    last = drawn.select("h").orderBy("h").limit(COMMON_SAMPLE).agg(F.max("h")).first()[0]
    if last is None:
        return np.zeros(0, np.int64)
    grams = drawn.where(F.col("h") <= last).select("t").distinct().select(F.explode(_full_sets(size, F.col("t"))).alias("gram"))
    return np.sort(grams.groupBy("gram").count().where(F.col("count") >= COMMON_TEXTS).select("gram").toArrow()["gram"].to_numpy())


def _indexed(size: int, percent: int, common: np.ndarray, text: Column) -> Column:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(common)

    @F.pandas_udf("n int, digest binary, prefix array<bigint>")
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from hashlib import blake2b

        shingler = Shingler(size)
        for texts in batches:
            out = []
            for s in shingler.sets(texts):
                late = np.isin(s, shared.value, assume_unique=True)
                first = np.concatenate([s[~late], s[late]])[: len(s) - -(-percent * len(s) // 100) + 1] if len(s) else s
                out.append((len(s), blake2b(s.tobytes(), digest_size=16).digest(), first))
            yield pd.DataFrame(out, columns=["n", "digest", "prefix"])

    return index(text)


def _full_sets(size: int, text: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def full(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = Shingler(size)
        for texts in batches:
            yield pd.Series(list(shingler.sets(texts)), dtype="object")

    return full(text)


# A filter of row numbers is built for at most this many; with more rows it lets more through to the join behind it.
FILTERED_ROWS = 2_000_000


def _row_filter(rows: DataFrame) -> BloomFilter:
    """A filter that passes every ``row`` of the table and few others, so that long texts needn't be shuffled to a join."""
    return BloomFilter(rows.select(F.col("row").alias("key")), min(FILTERED_ROWS, rows.count()), 0.05, 1)


def _sets_of(rows: DataFrame, docs: DataFrame, text: str, size: int) -> DataFrame:
    """The whole set of ``grams`` of each ``row``."""
    texts = docs.where(_row_filter(rows).passes(F.col("row"))).select("row", F.col("document")[text].alias("text"))
    return write_out(texts.join(rows, "row").select("row", _full_sets(size, F.col("text")).alias("grams")), "sets")


def _check(pairs: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets are similar enough.

    The prefixes come first.  All that two sets share beyond their common prefix
    n-grams lies in the rest of one of them, which leaves few false pairs.  Only
    for the others are the whole sets made.
    """
    brief = docs.select("row", "n", F.transform("prefix", lambda g: g.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("p"))
    left = pairs.join(brief.withColumnsRenamed({"row": "a", "n": "na", "p": "pa"}), "a")
    both = left.join(brief.withColumnsRenamed({"row": "b", "n": "nb", "p": "pb"}), "b")
    # Shortened hashes can only make the common part look larger.
    common = F.least(F.size("pa"), F.size("pb"), F.size(F.array_intersect("pa", "pb")) + F.size("pa") - F.size(F.array_distinct("pa")))
    most = common + F.greatest(F.col("na") - F.size("pa"), F.col("nb") - F.size("pb"))
    near_size = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    likely = write_out(both.where(near_size & ((100 + percent) * most >= percent * (F.col("na") + F.col("nb")))).select("a", "b"), "likely")
    sets = _sets_of(write_out(likely.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "rows"), docs, text, size)
    full = likely.join(sets.select(F.col("row").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("row").alias("b"), F.col("grams").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return write_out(full.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"), "found")


def _could_link(x: Column, y: Column, percent: int) -> Column:
    """Whether the sets of two entries of a list could be similar enough, by their sizes and by what follows the entries' places."""
    reach = F.least(x["n"] - x["at"], y["n"] - y["at"])
    return (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"])) & ((100 + percent) * reach >= percent * (x["n"] + y["n"])) & (x["id"] != y["id"])


def _distinct_pairs(entries: DataFrame) -> DataFrame:
    return entries.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _open_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries, with their ``root``, of the lists that hold more than one component."""
    told = lists.select("gram", "id", "n", "at").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    several = told.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    return write_out(told.join(several, "gram"), "open")


def _crowds(told: DataFrame) -> DataFrame:
    """The sets that have more than ``CROWD`` sets of other components in one of their lists, and the ``crowd`` of each.

    A crowd is named after the least root of most such lists of a set.
    """
    whole = Window.partitionBy("gram")
    parts = told.groupBy("gram", "root").agg(F.count("*").alias("own"))
    full = parts.select("gram", "root", (F.sum("own").over(whole) - F.col("own")).alias("others"), F.min("root").over(whole).alias("crowd"))
    return write_out(told.join(full.where(F.col("others") > CROWD), ["gram", "root"]).groupBy("id", "root").agg(F.mode("crowd", True).alias("crowd")), "crowds")


def _crowd_links(crowds: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all similar sets of each crowd.

    ``unlike`` is what a set has or lacks against the n-grams that most of its crowd
    have.  Sets are similar if the n-grams in only one of them are few for their
    sizes, and those are what is ``unlike`` in one of them alone.  ``excess`` is how
    far a set exceeds its half of that allowance: two sets whose excesses sum to zero
    or less are similar anyway, others only if enough of what is ``unlike`` is the same.
    """
    sets = _sets_of(crowds.select(F.col("id").alias("row")), docs, text, size).join(crowds.withColumnRenamed("id", "row"), "row")
    counted = sets.select("crowd", F.explode("grams").alias("gram")).groupBy("crowd", "gram").agg(F.count("*").alias("sets"))
    usual = counted.join(crowds.groupBy("crowd").agg(F.count("*").alias("members")), "crowd").where("2 * sets > members")
    told = sets.join(usual.groupBy("crowd").agg(F.collect_list("gram").alias("usual")), "crowd", "left").withColumn(
        "usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    unlike = told.select("row", "root", "crowd", F.size("grams").alias("n"), F.concat(F.array_except("grams", "usual"), F.array_except("usual", "grams")).alias("unlike"))
    excess = (100 + percent) * F.size("unlike") - (100 - percent) * F.col("n")
    unlike = write_out(unlike.withColumn("excess", excess.cast("long")), "unlike")
    # The most usual set is linked with every set that is close enough to the usual n-grams.
    least = unlike.groupBy("crowd").agg(F.min(F.struct("excess", "row")).alias("least"))
    placed = unlike.join(least, "crowd").withColumn("close", F.col("excess") + F.col("least.excess") <= 0)
    close = placed.where(F.col("close") & (F.col("row") != F.col("least.row"))).select(F.col("least.row").alias("a"), F.col("row").alias("b"))
    # Rare differences first: what two sets share from any place on is then too little for most pairs.
    entries = placed.select("row", "root", "crowd", "n", "excess", "close", "least", F.size("unlike").alias("size"), F.explode("unlike").alias("gram"))
    often = entries.withColumn("often", F.count("*").over(Window.partitionBy("crowd", "gram")))
    reach = F.col("size") + 1 - F.row_number().over(Window.partitionBy("row").orderBy("often", "gram"))
    shared = lambda reach, excess: 2 * (100 + percent) * reach >= excess
    lists = often.withColumn("reach", reach).where((F.col("often") > 1) & shared(F.col("reach"), F.col("excess") + F.col("least.excess")))
    lists = write_out(lists.select("crowd", "gram", F.struct(F.col("row").alias("id"), "root", "n", "excess", "close", "reach").alias("e")), "differences")
    x, y = F.col("x"), F.col("y")
    both = lists.withColumnRenamed("e", "x").join(lists.withColumnRenamed("e", "y"), ["crowd", "gram"]).where(
        (x["root"] < y["root"]) & ~(x["close"] & y["close"]) & (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"]))
        & shared(F.least(x["reach"], y["reach"]), x["excess"] + y["excess"]))
    side = lambda end: unlike.select(F.col("row").alias(end), F.col("unlike").alias(f"unlike_{end}"), F.col("excess").alias(f"excess_{end}"))
    full = _distinct_pairs(both).join(side("a"), "a").join(side("b"), "b")
    similar = shared(F.size(F.array_intersect("unlike_a", "unlike_b")), F.col("excess_a") + F.col("excess_b"))
    return write_out(close.union(full.where(similar).select("a", "b")), "crowd_links")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links; the search goes on between the known roots alone."""
    root_of = lambda end: roots.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}"))
    between = links.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left").select(
        F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    merged = components(between).select(F.col("id").alias("root"), F.col("root").alias("least"))
    everyone = roots.union(merged.select("root", "root")).distinct()
    return write_out(everyone.join(merged, "root", "left").select("id", F.coalesce("least", "root").alias("root")), "roots")


def _grouped(documents: DataFrame, key: str, text: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Two tables: every row as ``document``, with ``row`` (a number given here) and its ``n`` n-grams; and the ``root`` of each ``row``."""
    common = _common(documents, key, text, size)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    docs = write_out(rows.select("row", _indexed(size, percent, common, F.col("document")[text]).alias("s"), "document").select("row", "s.*", "document"), "texts")
    classes = docs.where("n > 0").groupBy("digest").agg(F.min("row").alias("id"))
    named = docs.select("row", "n", "digest", "prefix").join(classes.select(F.col("id").alias("row")), "row")
    # Entries that share their n-gram with another set, beside the list's first entry and the one before.
    entries = named.select(F.col("row").alias("id"), "n", F.posexplode("prefix").alias("at", "gram"))
    by_size = Window.partitionBy("gram").orderBy("n", "id")
    entry = F.struct("id", "n", "at")
    lists = write_out(
        entries.select("*", F.lag(entry).over(by_size).alias("before"), F.lead("id").over(by_size).alias("after"), F.first(entry).over(by_size).alias("head"))
        .where("before IS NOT NULL OR after IS NOT NULL"), "lists")
    heads = lists.where("before IS NOT NULL").select(entry.alias("x"), F.explode(F.array("head", "before")).alias("y"))
    could = lambda x, y: _could_link(x, y, percent)
    known = write_out(_distinct_pairs(heads.where(could(F.col("x"), F.col("y")))), "pairs")
    roots = write_out(components(_check(known, docs, text, size, percent)), "roots")
    # Crowds are settled apart, by what is unlike in their members.
    told = _open_lists(lists, roots)
    crowds = _crowds(told)
    links = _crowd_links(crowds, docs, text, size, percent)
    crowds = crowds.select("id", "crowd")
    apart = lambda x, y: (x["root"] != y["root"]) & ~F.coalesce(x["crowd"] == y["crowd"], F.lit(False)) & could(x, y)
    # Chance neighbours in each list join most of what is left of a large group, so that few pairs remain for the last step.
    by_chance = Window.partitionBy("gram").orderBy(F.xxhash64("id", "gram"), "id").rowsBetween(-CHANCES, -1)
    entry = F.struct("id", "n", "at", "root", "crowd")
    near = told.join(crowds, "id", "left").select(entry.alias("x"), F.collect_list(entry).over(by_chance).alias("near"))
    open_pairs = F.filter("near", lambda y: apart(F.col("x"), y))
    pairs = write_out(_distinct_pairs(near.select("x", F.explode(open_pairs).alias("y"))).join(known, ["a", "b"], "left_anti"), "chance")
    roots = _merged(roots, _check(pairs, docs, text, size, percent).union(links))
    # Every other pair of one list that is still in different components, and could be similar by size and position.
    told = _open_lists(lists, roots).join(crowds, "id", "left").select("gram", entry.alias("e"))
    both = told.withColumnRenamed("e", "x").join(told.withColumnRenamed("e", "y"), "gram").where("x.root < y.root")
    pairs = write_out(_distinct_pairs(both.where(apart(F.col("x"), F.col("y")))).join(known.union(pairs), ["a", "b"], "left_anti"), "rest")
    roots = _merged(roots, _check(pairs, docs, text, size, percent))
    of_class = classes.join(roots, "id", "left").select("digest", F.coalesce("root", "id").alias("root"))
    full = docs.where("n > 0").select("row", "digest").join(of_class, "digest").select("row", "root")
    return docs, write_out(full.union(docs.where("n = 0").select("row", F.col("row").alias("root"))), "members")


def similar_sets(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """Group texts whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: the key, ``n_shingles`` and ``root``, a number
    that the documents of a component share.  Shorter texts are one n-gram; texts
    without words have an empty set, linked with nothing.
    """
    docs, roots = _grouped(documents.select(key, text), key, text, size, percent)
    return docs.select("row", F.col("document")[key].alias(key), F.col("n").cast("long").alias("n_shingles")).join(roots, "row").drop("row")


def distinct_texts(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each component of ``similar_sets``, with all its columns."""
    docs, roots = _grouped(documents, key, text, size, percent)
    dropped = roots.where("row != root").select("row")
    doubtful = _row_filter(dropped).passes(F.col("row"))
    return docs.where(~doubtful).select("document.*").union(docs.where(doubtful).join(dropped, "row", "left_anti").select("document.*"))
