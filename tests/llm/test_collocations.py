"""Phrase mining against counting every phrase by hand."""

import random
import re
from collections import Counter, defaultdict

from yardline.llm import collocations as module
from yardline.llm.collocations import collocations

FIELDS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _by_hand(rows, least, best):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, lowered = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        subsumed = {
            p[i : i + size] for p, b in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * b >= 80 * f[p[i : i + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in subsumed:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def _texts():
    rng = random.Random(5)
    words = ["New", "new", "York", "city", "Über", " x", "a", "b", "日本", "\x1f", "endless" * 30]
    marks = [" ", " ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]
    texts = ["".join(rng.choices(words, range(len(words), 0, -1))[0] + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(150)]
    return texts + [None, "", " ", "...", "new york city " * 400, texts[0], texts[0]]


def test_phrases_equal_counting_by_hand(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]), t) for t in _texts()]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, phrase string").repartition(3)
    got = collocations(documents, least=5, best=40)
    assert tuple(got.columns) == FIELDS
    assert sorted(tuple(r) for r in got.collect()) == _by_hand(rows, 5, 40)


def test_long_texts_are_read_in_chunks(monkeypatch):
    text = ("ab " * 70 + "\n" + "c" * 90).encode() * 3
    whole = module.word_keys(text, 7)
    monkeypatch.setattr(module, "CHUNK_BYTES", 16)
    parts = module.word_keys(text, 7)
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_nothing_to_count_gives_no_phrases(spark):
    for rows in ([], [("en", None)], [("en", "one two")]):
        assert collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
