"""Packing token sequences: exact ids, whole documents and few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from yardline.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = [
    None, "", " ", "\n\t ", "don't STOP, it's 3 o'clock...", "a  b c d\x1ce\x0bf", "Straße ÉCOLE ÿ× ΟΔΟΣ ΟΔΟΣ. İstanbul",
    "é e ́x", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "日本語 テスト! 👍🏽", "word.\"'s? 'll ,,; !a a!", "x" * 5000, "the " * 9000,
]


@pytest.mark.parametrize("most_parts", [50, 1_000_000])
def test_ids_equal_the_library(tokenizer_file, monkeypatch, most_parts):
    monkeypatch.setattr(packing, "BATCH_CHARS", 500)
    monkeypatch.setattr(packing, "MOST_PARTS", most_parts)
    encoder = packing.UnitEncoder(tokenizer_file)
    rng = random.Random(3)
    pieces = ["the", "The", "ÉTÉ", "été", "'s", "'", ".", ",", "!?", " ", " ", " ", "\n", "\t", "12", "_", "ß", "é́", "<|endoftext|>", "　", "\x1f"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def _capacity_used(plan):
    return sum(times for _, times in plan), max((sum(a * b for a, b in c.items()) for c, _ in plan), default=0)


def test_heaviest_configuration_equals_trying_all():
    rng = np.random.default_rng(1)
    for _ in range(20):
        weight = np.where(rng.random(13) < 0.5, rng.random(13), 0)
        best = [0.0]
        for room in range(1, 13):
            best.append(max([best[room - 1], *(best[room - i] + weight[i] for i in range(1, room + 1) if weight[i])]))
        found = packing.Knapsack(weight, 12)
        assert np.allclose(found.value, best)
        chosen = found.configuration(12)
        assert sum(k * v for k, v in chosen.items()) <= 12 and np.isclose(sum(weight[k] * v for k, v in chosen.items()), best[12])


@pytest.mark.parametrize("pieces", [0, 1, 40, 20_000])
def test_plans_cover_every_piece_with_few_sequences(pieces):
    rng = np.random.default_rng(2)
    histogram = np.bincount(np.minimum(200, 1 + rng.exponential(60, pieces).astype(int)), minlength=201)
    plan = packing.solve_configurations(histogram, 200)
    left = histogram - sum((n * np.bincount(list(c), list(c.values()), 201).astype(int) for c, n in plan), np.zeros(201, int))
    assert (left >= 0).all()
    plan += packing.best_fit(left, 200)
    covered = sum((n * np.bincount(list(c), list(c.values()), 201).astype(int) for c, n in plan), np.zeros(201, int))
    assert (covered == histogram).all()
    sequences, fullest = _capacity_used(plan)
    assert fullest <= 200
    assert sequences <= 1.01 * np.ceil((histogram * np.arange(201)).sum() / 200) + 1


def test_large_pieces_need_the_sequences_that_they_need():
    histogram = np.bincount([6] * 10 + [5] * 7 + [3] * 4, minlength=11)  # 6 goes with 3, 5 with 5
    sequences, _ = _capacity_used(packing.best_fit(histogram, 10))
    assert sequences == 14


def test_documents_are_packed_whole(spark, tokenizer_file):
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rng.choices(["alpha", "beta,", "Gamma!", "12"], k=int(rng.expovariate(1 / 300)))) for _ in range(300)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(7, "twice", 0, "y")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, part string").repartition(5)
    got = packing.pack(documents, tokenizer_file).collect()
    library = packing.UnitEncoder(tokenizer_file).tokenizer
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == expected
    filled = defaultdict(list)
    for r in got:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in filled.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(filled) <= np.ceil(sum(r["length"] for r in got) / 2048) + 1


def test_no_documents_need_no_sequence(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0
