"""Corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe, collocations, compression_bands, language_crf, mixture, nn_descent, packing, set_join, suffix_tree, token_counts, toxicity, url_rules, whitening,
)
from .common import id_bucket

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the fifth of the ids that training never saw is marked ``held_out``."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, compression ratios and verdict of every document."""
    documents = _table(spark, folder, "documents")
    return documents.select("doc_id", compression_bands.compression_bands(F.col("text")).alias("q")).select("doc_id", "q.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the suffix tree, beside that of plain word frequencies."""
    return suffix_tree.score_texts(_table(spark, folder, "documents"), id_bucket(F.col("doc_id"), 7) != 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the third of the ids that training never saw is marked ``held_out``."""
    documents = _table(spark, folder, "documents")
    model = language_crf.train(documents)
    found = documents.select("doc_id", (id_bucket(F.col("doc_id"), 3) == 1).alias("held_out"), language_crf.language(model, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", "l.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds a 4,096-token context."""
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count(F.col("text"), _tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def byte_bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    digests = byte_bpe.round_trip(F.col("text"), _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return _table(spark, folder, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document, with sources weighted 5, 2, 1 in turn."""
    return mixture.taken_words(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's 4-word shingle set, and the smallest id that links of 85 % similarity reach."""
    found = set_join.similar_sets(_table(spark, folder, "documents"))
    least = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "root").select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nn_descent.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first eight whitened components; ``deviation`` is null where it passes 64 bits."""
    whitened = whitening.whiten(_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"))
