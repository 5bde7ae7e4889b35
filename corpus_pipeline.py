"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes the documents that the one before has kept and returns those
that it keeps, with the same columns; the last adds token ids.  ``run`` applies
them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from shotwise.llm.queries import KEEP_SCORE
from shotwise.session import materialize
from shotwise.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the labelled ones, doesn't reject.

    Null texts are scored as empty ones; repeated rows get the same score.
    """
    model = quality.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text"), F.col("n_chars")) >= KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal texts, by smallest id; null and empty texts are equal.

    Rows that repeat an id and its text stay once.
    """
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles.

    The smallest id stays.  Texts without words, null ones included, are alike to nothing and stay.
    """
    return near_dedup.without_near_copies(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none and stay."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` of the whole text; null and empty texts get an empty array."""
    return docs.withColumn("token_ids", bpe.encode(F.col("text"), bpe.load_vocabulary(spark)))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
