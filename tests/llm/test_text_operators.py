"""Operators that judge or encode one text at a time, against plain versions of themselves."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import functions as F

from yardline.llm import byte_bpe, compression_bands, language_crf, suffix_tree, token_counts, toxicity
from yardline.llm.common import find_words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: pieces that meet every branch of the splitting rules.
PIECES = ["'", "s", "t", "re", "ll", "a", "B", "the", " ", "  ", "\n", "\r\n", "\t", "1", "²", "é", "中", "💥", ".", "!!", "\0", "\x85", "\xa0", "x" * 90, "▁"]


def _texts(count, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(count)]


def _rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_equals_the_reference_library_and_decodes():
    bpe = byte_bpe.ByteBpe(_rank_file())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    # Letters of any age, with what splits differently after a letter than after a sign.
    letters = [f"{chr(c)}'s 1{chr(c)}" for c in [0x1C89, 0xA7CB, 0x105C0, *range(0xA0, 0xD800, 29), *range(0x10000, 0x32000, 97)]]
    texts = _texts(1500) + letters
    for text, ids in zip(texts, bpe.encode(texts)):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bpe.decode(ids).decode() == text


def test_byte_bpe_columns_keep_odd_rows(spark):
    rows = spark.createDataFrame([(1, "It's 12 o'clock"), (2, None), (3, ""), (3, "")], "doc_id int, text string")
    t = byte_bpe.encode(F.col("text"), _rank_file())
    out = rows.select("doc_id", "text", t.alias("t")).select("*", byte_bpe.decode(F.col("t.ids"), _rank_file()).alias("back")).collect()
    assert [len(r["t"]["ids"]) > 0 for r in out] == [True, False, False, False]
    assert all(r["t"]["exact"] and r["back"] == (r["text"] or "") for r in out)


def test_byte_bpe_rows_of_a_large_batch_come_in_parts():
    texts = pd.Series(["one two " * 40_000] * 12 + [None, ""])
    parts = list(byte_bpe.ByteBpe(_rank_file()).encoded_rows([texts]))
    assert max(map(len, parts)) <= 6 and sum(map(len, parts)) == len(texts)
    assert all(part["exact"].all() for part in parts)


def test_token_counts_equal_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(token_counts.segments, "__defaults__", (16,))  # so that short texts are cut too
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*_texts(1500, 2), "", " ", None]
    expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    assert token_counts.TokenCounter(path).counts(texts).tolist() == expected


def test_repeated_windows_match_counting_tuples():
    rng = random.Random(3)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randint(0, 60))
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = Counter(windows)
        covered = {j for i, w in enumerate(windows) if twice[w] > 1 for j in range(i, i + 8)}
        assert compression_bands.repeated_window_words(words) == len(covered)


def test_compression_bands_keep_prose_and_refuse_repeats_and_noise():
    compress = zstandard.ZstdCompressor(level=3).compress
    rng = random.Random(4)
    syllables = ["an", "ber", "co", "dri", "el", "fo", "gan", "hi", "lum", "mar", "no", "pe", "qui", "ros", "ta", "un"]
    prose = " ".join("".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3]))) for _ in range(600))
    noise = " ".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(9)) for _ in range(600))
    kept = lambda t: compression_bands.judge(t, compress)[-1]
    assert kept(prose)
    assert not kept("one two three four five six seven eight nine ten " * 50)
    assert not kept(noise)
    assert not kept(None) and not kept("") and not kept("too short")


def _made_up_posts(count, seed):
    """Made-up posts for the test: neutral words, and in every fourth one some insults."""
    rng = random.Random(seed)
    neutral = ["river", "stone", "market", "letter", "window", "garden", "travel", "music", "paper", "winter"]
    posts = []
    for i in range(count):
        words = rng.choices(neutral, k=40)
        if i % 4 == 0:
            words[5], words[20] = rng.choice(["idiot", "moron"]), rng.choice(["idiot", "moron"])
        posts.append((" ".join(words), int(i % 4 == 0)))
    return posts


def _toxicity_model(spark, posts):
    rows = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(posts)], "doc_id int, text string, toxic int")
    return toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), held_out_fold=-1)


def test_toxicity_learns_and_sees_through_misspellings(spark):
    score = _toxicity_model(spark, _made_up_posts(400, 5)).scorer()
    held_out = _made_up_posts(80, 6)
    assert np.mean((score([t for t, _ in held_out]) >= 0.5) == [y for _, y in held_out]) > 0.95
    clean = held_out[1][0]
    assert score([clean + " idiiot moronn"])[0] > score([clean + " rivver gardden"])[0]
    assert np.isfinite(score([None, "", "???"])).all()
    joined = ["_".join(words.split()) for words in ("river garden " * 20, "river garden " * 10 + "idiot moron " * 3 + "river garden " * 10)]
    assert score(joined[1:])[0] > score(joined[:1])[0]


def test_toxicity_without_both_labels_scores_the_only_one(spark):
    for posts, toxic in (([("a", 1)], True), ([("a", 0)], False), ([(None, 1)], False)):
        assert (_toxicity_model(spark, posts).scorer()(["text"])[0] > 0.5) == toxic


def test_forward_backward_equals_summing_over_all_label_paths():
    rng = np.random.default_rng(7)
    scores, step = rng.normal(size=(1, 4, 2)), rng.normal(size=(2, 2))
    expected, total = np.zeros((4, 2)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(step[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, y in enumerate(path):
            expected[t, y] += weight
    marginal, _ = language_crf.forward_backward(scores, np.array([4]), step)
    assert np.allclose(marginal[0], expected / total)


def test_language_of_plain_odd_and_mixed_text():
    english, german = "the water and the house with a friend of this town ", "das wasser und ein haus mit der freundin aus dieser stadt "
    predict = language_crf.fit([english * 5, german * 5] * 4, ["en", "de"] * 4).predictor()
    found = predict([english, german, english * 3 + german, None, "", "12 + 3"])
    assert [f[0] for f in found] == ["en", "de", "en", "und", "und", "und"]
    assert found[2][1] < found[0][1]


def test_suffix_tree_is_a_distribution_and_matches_word_counts(spark):
    rows = [(1, "The cat sat on the mat"), (2, "the dog"), (3, None), (None, "the new mat"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    out = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 5).collect()}
    counts = Counter(w for k, t in rows if k and k < 5 for w in [*find_words((t or "").lower()), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert len(out) == len(rows)
    for key, text in rows:
        tokens = [*find_words((text or "").lower()), "\n"]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        row = out[key]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    tree = {r["run"]: r["p"] for r in suffix_tree.grow(spark.createDataFrame([("ab", 400), ("aa", 0)], "word string, n long")).collect()}
    assert sum(tree[f" a{c}"] for c in "ab") == pytest.approx(1, abs=0.1)
    assert sum(tree[f" a{c}"] for c in "ab") < 1


def test_suffix_tree_keeps_contexts_of_rare_words_in_a_large_corpus(spark):
    words = spark.createDataFrame([("common", 10**9), ("zyxw", 300)], "word string, n long")
    tree = {r["run"]: r["p"] for r in suffix_tree.grow(words).collect()}
    assert tree[" zy"] > 0.9 and tree[" zyxw"] > 0.9


def test_suffix_tree_contexts_reach_across_words(spark, monkeypatch):
    spoken = ["north of snow", "south of sand"] * 60
    asked = ["north of snow", "north of sand", "south of snow", "south of sand"]
    docs = spark.createDataFrame([*enumerate(spoken), *enumerate(asked, 1000)], "doc_id int, text string").repartition(3)
    score = lambda: [r["score"] for r in suffix_tree.score_texts(docs, F.col("doc_id") < 1000).orderBy("doc_id").collect()[-4:]]
    right, wrong, wrong_too, right_too = first = score()
    # The first word is an eighth of all tokens; the rest follows from it.
    assert right == pytest.approx(np.log10(1 / 8), abs=0.3) and right_too == pytest.approx(right, abs=0.05)
    assert max(wrong, wrong_too) < right - 1
    monkeypatch.setattr(suffix_tree, "HELD", 3)
    assert score() == pytest.approx(first)


def test_suffix_tree_ends_where_longer_contexts_tell_no_more(spark, monkeypatch):
    written, write_out = [], suffix_tree.write_out
    monkeypatch.setattr(suffix_tree, "write_out", lambda rows, label: written.append(label) or write_out(rows, label))
    passage = "one two three four"
    texts = [f"{passage} {'snow' if i % 2 else f'rare{i}'}" for i in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    score = suffix_tree.score_texts(docs, F.lit(True)).where("doc_id = 1").first()["score"]
    # The first word is a sixth of all tokens, half of the passages end in snow, and the rest follows.
    assert score == pytest.approx(np.log10(1 / 12), abs=0.1)
    assert written.count("contexts") == 2


def test_toxicity_trains_on_every_toxic_row_and_keeps_their_share(spark, monkeypatch):
    drawn, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: drawn.extend(labels.tolist()) or fit(texts, labels))
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("same words").alias("text"), (F.col("id") % 100 == 0).cast("int").alias("toxic"))
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), held_out_fold=-1)
    assert sum(drawn) == 60
    assert model.scorer()(["same words"])[0] == pytest.approx(0.01, abs=0.005)


def test_toxicity_splits_a_large_batch_into_words_by_parts(monkeypatch):
    looked_up, lookup = [], toxicity.Remembered.lookup
    monkeypatch.setattr(toxicity.Remembered, "lookup", lambda self, bags: looked_up.append(sum(map(len, bags))) or lookup(self, bags))
    scores = toxicity.constant_model(0.2).scorer()(["one two " * 40_000] * 12 + [None, ""])
    assert scores == pytest.approx([0.2] * 14)
    assert sum(looked_up) == 12 * 80_000 and max(looked_up) <= 4 * 80_000


def test_a_rare_language_is_learnt_too(spark):
    # Made up for the test: six rows of a third language beside 900 others.
    english, german, swahili = "the water and the house with a friend", "das wasser und ein haus mit der freundin", "maji na nyumba pamoja na rafiki wa mji huu"
    rows = [(i, german if i % 2 else english, "de" if i % 2 else "en") for i in range(900)] + [(i, swahili, "sw") for i in range(900, 906)]
    model = language_crf.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"), sample=20)
    assert [found[0] for found in model.predictor()([english, german, swahili])] == ["en", "de", "sw"]


def test_short_noise_is_refused_and_short_prose_kept():
    compress = zstandard.ZstdCompressor(level=3).compress
    rng = random.Random(8)
    noise = " ".join("".join(chr(rng.randint(33, 126)) for _ in range(13)) for _ in range(24))
    prose = (
        "The ferry left the harbour before sunrise, and most of the passengers slept on the benches below. Only an old "
        "fisherman stayed on deck, watching the lamps of the town grow small behind the breakwater.")
    for size in (len(noise), 330):
        assert not compression_bands.judge(noise[:size], compress)[-1]
    assert compression_bands.judge(prose, compress)[-1]
