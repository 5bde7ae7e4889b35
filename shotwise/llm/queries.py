"""Corpus jobs over the tables under a base folder: ``fn(spark, base) -> DataFrame``.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``labels`` marks
some of them; ``benchmark`` holds test items that must not be trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.llm import (alignment, bpe, decontaminate, exact_dedup, language, line_dedup, near_dedup, packing, quality,
                          repeats, sharding)
from shotwise.sources.tables import read_table

KEEP_SCORE = 0.3


def key_fold(key: Column, folds: int) -> Column:
    """A fixed fold for each key, from its decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    vocabulary = bpe.load_vocabulary(spark)
    docs = read_table(spark, base, "documents")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out to measure it."""
    docs, held_out = read_table(spark, base, "documents"), F.coalesce(key_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = quality.fit(docs, read_table(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.quality_score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def shard_places(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(facts, ["doc_id", "size", "text_crc32"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out to measure it."""
    docs, held_out = read_table(spark, base, "documents"), F.coalesce(key_fold(F.col("doc_id"), 3) == 1, F.lit(False))
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact_dedup.exact_copies(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document tokenised and packed into training sequences of 2,048 ids."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the component of texts that share 90 % of their three-word shingles."""
    return near_dedup.near_copies(read_table(spark, base, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur again."""
    cut = repeats.without_repeats(read_table(spark, base, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document has too."""
    cut = line_dedup.without_repeated_lines(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document."""
    return alignment.aligned_tokens(read_table(spark, base, "documents"), alignment.load_tokenizers(spark))
