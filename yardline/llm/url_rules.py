"""URL rules answered by cascades of Bloom filters.

A rule is a host with a path prefix.  It fits its host and all subdomains, for
paths that start with its prefix, and the longest fitting rule wins.  So each URL
has a short list of keys (host suffix and path prefix) that a rule for it could
have, and the question is which of them are listed.

A Bloom filter never misses a listed key but lets some others through.  The keys
of a corpus are all known, so the first filter's false positives are listed in a
second filter, the second's in a third, and so on until none are left.  A key's
answer is then exact: it is listed if the first filter that refuses it is an even
one.  The first filter is so strict that the others hold no more keys than the
rules have; their size follows the rules, and hardly the corpus.
"""

from __future__ import annotations

from math import ceil, log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii_column


def url_host(url: Column) -> Column:
    """Host with port and user as they stand: after the first ``://`` up to ``/``, ``?`` or ``#``; A-Z lower-cased."""
    return F.coalesce(lower_ascii_column(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty if the url is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Keys that a rule for this URL could have, longest first; ``path_lengths`` are those of the rules' prefixes."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    return F.array_sort(F.array_distinct(keys), lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).when(a < b, -1).when(a > b, 1).otherwise(0))


class BloomFilter:
    """Bits of the keys of a table, as an array of 64-bit words that Spark itself builds and tests."""

    def __init__(self, keys: DataFrame, count: int, false_share: float, seed: int):
        """``keys`` has one column ``key`` of ``count`` values; ``false_share`` of other keys pass by mistake."""
        self.hashes = max(1, round(-log(false_share, 2)))
        self.words = max(1, ceil(count * self.hashes / log(2) / 64))
        self.seed = seed
        places = keys.select(F.explode(F.array(*[self._place(F.col("key"), i) for i in range(self.hashes)])).alias("bit"))
        words = places.groupBy(F.expr("shiftright(bit, 6)").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("word"))
        filled = keys.sparkSession.range(self.words).join(words, F.col("id") == F.col("at"), "left")
        packed = filled.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("w"))
        # Its length depends on the number of rules alone, so it can travel with the plan.
        self.bits = F.from_json(F.lit(packed.select(F.to_json(F.col("w.word"))).first()[0]), "array<bigint>")

    def _place(self, key: Column, number: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed * 64 + number)), F.lit(self.words * 64))

    def passes(self, key: Column) -> Column:
        """Whether the filter lets a key through."""
        bit = lambda i: F.call_function("getbit", F.get(self.bits, (self._place(key, i) / 64).cast("int")), F.pmod(self._place(key, i), F.lit(64)).cast("int")) == 1
        test = bit(0)
        for i in range(1, self.hashes):
            test = test & bit(i)
        return test


class Cascade:
    """Exact membership of listed keys within a universe of keys."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both tables have one column ``key`` of distinct values; only listed keys of the universe count."""
        inside = universe.join(listed, "key", "left_semi")
        outside = universe.join(listed, "key", "left_anti")
        ins, outs, self.filters = inside.count(), outside.count(), []
        while ins:
            # The first filter lets through about as many others as there are listed keys; later ones half.
            share = min(0.5, ins / max(1, outs) * sqrt(0.5)) if not self.filters else 0.5
            self.filters.append(bloom := BloomFilter(inside, ins, share, len(self.filters)))
            through = outside.where(bloom.passes(F.col("key")))
            inside, outside, ins, outs = through, inside, through.count(), ins

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(~self.filters[level].passes(key), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, *, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Apply rules (``host``, ``path``, ``verdict`` allow or block) to every URL.

    Returns one row per page: the key, ``host``, ``path``, ``rule`` (host and
    path of the longest fitting rule, else null) and ``verdict``.  A URL whose keys
    no list holds gets ``otherwise``.  Null URLs, and those without ``://``, have
    an empty host and path, which no rule fits.  A rule listed both ways blocks.
    """
    rules = rules.select("verdict", F.concat(lower_ascii_column(F.col("host")), "path").alias("key"), F.length("path").alias("n"))
    lengths = sorted(r["n"] for r in rules.select("n").distinct().collect())
    parts = pages.select(F.col(key).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = parts.select(F.explode("keys").alias("key")).distinct()
    block, allow = (Cascade(universe, rules.where(F.col("verdict") == v).select("key").distinct()) for v in ("block", "allow"))
    # The first key that a list holds is the longest.
    hit = F.get(F.filter("keys", lambda k: block.holds(k) | allow.holds(k)), F.lit(0))
    found = parts.select("page", "host", "path", hit.alias("rule"))
    verdict = F.when(F.col("rule").isNull(), otherwise).when(block.holds(F.col("rule")), "block").otherwise("allow")
    return found.select(F.col("page").alias(key), "host", "path", "rule", verdict.alias("verdict"))
