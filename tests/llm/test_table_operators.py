"""Operators that relate rows to each other, against brute-force versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from yardline.llm import mixture, nn_descent, set_join, url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")]


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(1)
    hosts = ["example.com", "www.example.com", "a.www.EXAMPLE.com", "x.net", "net", "badexample.com", "example.org", ""]
    paths = ["/en/1", "/en", "/fr/2?x=/en/", "", "/", "#/en/", "/de/"]
    urls = [None, "no scheme", *(f"http{rng.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths)] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, rule, verdict)


def _brute_components(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(texts))]


def test_jaccard_components_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", "one two", "One  two", "one three"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = set_join.similar_sets(docs).collect()
    least = {}
    for r in found:
        least[r["root"]] = min(r["doc_id"], least.get(r["root"], r["doc_id"]))
    expected = _brute_components(texts, 4, 85)
    assert {r["doc_id"]: least[r["root"]] for r in found} == dict(enumerate(expected))
    kept = set_join.distinct_texts(docs.withColumn("row", F.lit("clash")))
    assert kept.columns == ["doc_id", "text", "row"]
    assert kept.count() == len(set(_brute_components(texts, 5, 80)))


def test_copies_that_changed_too_much_are_not_compared_in_pairs(spark, monkeypatch):
    rng, compared, check = random.Random(12), [], set_join._check
    monkeypatch.setattr(set_join, "_check", lambda pairs, *more: compared.append(pairs.count()) or check(pairs, *more))
    base, texts = [f"w{i}" for i in range(150)], []
    for i in range(240):
        copy = list(base)
        for j in range(3 if i % 40 else 1):
            copy[rng.randrange(len(copy))] = f"new{i}x{j}"
        texts.append(copy)
        if i % 12 == 5:  # a copy of the copy, linked with it alone
            texts.append([*copy[:-1], f"last{i}"])
    texts = [" ".join(t) for t in texts]
    found = set_join.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    groups, expected = {}, {}
    for r in found:
        groups.setdefault(r["root"], set()).add(r["doc_id"])
    for i, root in enumerate(_brute_components(texts, 4, 85)):
        expected.setdefault(root, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))
    assert len(expected) > 150 and sum(compared[1:]) < len(texts)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 3, 80, 700]), rng.choice(["a", "a", "b", "c", None])) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id int, text string, source string")
    got = mixture.taken_words(docs).collect()
    assert len(got) == 301 and all(r["taken"] <= 2 * r["size"] for r in got)
    by_target = {}
    for r in got:
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    total = sum(r["size"] for r in got)
    assert abs(sum(t for _, t in by_target) - 1.5 * total) < 1e-6 * total
    assert all(abs(sum(taken) - target) <= 2 * mixture.BLOCK_WORDS for (_, target), taken in by_target.items())
    again = mixture.taken_words(docs.repartition(3)).collect()
    assert sorted((r["doc_id"] or -1, r["taken"]) for r in again) == sorted((r["doc_id"] or -1, r["taken"]) for r in got)
    mixed = mixture.mixed_texts(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixture.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in got)


def test_permutation_reaches_every_place_once(spark):
    for size in (1, 2, 3, 7, 64, 1000, 1023):
        out = spark.range(size).select(mixture.permuted(F.col("id"), F.lit(size).cast("long"), 9).alias("p")).collect()
        assert sorted(r["p"] for r in out) == list(range(size))


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 16)).round(3)
    x[40:80] = x[40]  # equal vectors: ties go to the smaller key
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    found = {}
    for r in nn_descent.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, ids in found.items():
        products = x @ x[q]
        expected = sorted((i for i in range(600) if i != q), key=lambda i: (-round(products[i], 9), i))[:20]
        hits += len(set(ids) & set(expected))
    assert hits >= 0.95 * 20 * len(found)
