"""Exact de-duplication by content-defined chunks.

A text is cut where its own content says so, each distinct chunk gets an
identifier, and two texts are equal when their ordered lists of identifiers
are.  Chunks meet once to verify their identifiers; after that only the short
lists travel, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotwise.llm.near_dedup import keep_rows
from shotwise.session import frees_shuffles, materialize

MIN_CHUNK, MAX_CHUNK = 1024, 8192
# A chunk may end after a space that follows one of these characters: every eighth code point of the Latin blocks.
END_AFTER = "".join(rf"\x{{{c:x}}}" for c in range(0x21, 0x250) if c % 8 == 4)
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[{END_AFTER}] )|.{{1,{MAX_CHUNK}}}"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    # Single spaces, the bulk of all white space, are left as they are.
    runs = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def chunks(text: Column) -> Column:
    """Content-defined chunks that make up the text; none for an empty one."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """128 bits that name a chunk."""
    return F.struct(F.xxhash64(F.lit(2 * salt), chunk).alias("a"), F.xxhash64(F.lit(2 * salt + 1), chunk).alias("b"))


def verified_salt(texts: DataFrame, text: str) -> int:
    """The first salt for which no two different chunks share an identifier, practically always 0.

    This is the only step that moves text: each task sends a chunk once,
    however often it has met it.
    """
    salt = 0
    while True:
        distinct = (texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
                    .groupBy(identifier(F.col("chunk"), salt).alias("id"), "chunk").agg(F.lit(1).alias("one")))
        if distinct.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return salt
        salt += 1


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Returns ``key``, ``keep_id`` (smallest key among equal texts), ``group_size``
    (rows with this text), ``kept``, ``text_sha256`` (of the normalised text) and
    ``text_hash`` (of the text as it is).
    Rows that repeat a key with the same text are all marked alike.  Null keys
    never win against others; a group of null keys alone has a null ``keep_id``
    and is kept.
    """
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_hash"), normalised(F.col(text)).alias("_text"))
    salt = verified_salt(texts, "_text")
    listed = texts.select("_key", "text_hash", F.sha2("_text", 256).alias("text_sha256"),
                          F.transform(chunks(F.col("_text")), lambda c: identifier(c, salt)).alias("_recipe"))
    listed = materialize(listed, "recipes")
    groups = listed.groupBy("_recipe").agg(F.min("_key").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "_recipe").select(
        F.col("_key").alias(key), "keep_id", "group_size", F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "text_hash")


@frees_shuffles
def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the first of equal texts, with all their columns."""
    return keep_rows(docs, exact_copies(docs, key, text).where("kept"), key, text)

