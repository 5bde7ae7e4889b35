"""Reproducible global shuffle of a table into shards, computed row by row.

Every row gets a global row number, a keyed Feistel network permutes the
numbers, and the permuted number says where the row goes: its remainder is the
shard and its quotient the slot.  Nothing but two short columns per row is
shuffled, the result depends only on the rows and the seed, and shard sizes
differ by one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotwise.session import materialize

ROUNDS = 4
BUCKETS = 4096


def row_numbers(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number the rows from 0 without gaps, in an order that depends on the ``order`` columns alone.

    Rows are dealt to a fixed number of hash buckets and numbered inside them;
    the running total of the bucket counts, a table of fixed size, gives each
    bucket its first number.  Rows equal in all ``order`` columns take
    neighbouring numbers and are interchangeable.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    counts = dealt.groupBy("_bucket").agg(F.count("*").alias("_n"))
    first = counts.select(
        F.col("_bucket"), (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(F.broadcast(first), "_bucket")
            .withColumn(name, F.col("_first") + F.col("_within")).drop("_bucket", "_within", "_first"))


def feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """One pass of a keyed Feistel network, a bijection of ``0 .. left * right - 1``."""
    keys = F.array(*[F.lit(seed * ROUNDS + r) for r in range(ROUNDS)])
    sizes = (left, right)
    halves = F.struct((F.floor(number / right)).cast("long").alias("a"), (number % right).alias("b"),
                      F.lit(0).alias("r"))

    def turn(h: Column, key: Column) -> Column:
        size = F.when(h["r"] % 2 == 0, F.lit(sizes[0])).otherwise(F.lit(sizes[1])).cast("long")
        return F.struct(h["b"].alias("a"), F.pmod(h["a"] + F.pmod(F.xxhash64(h["b"], key), size), size).alias("b"),
                        (h["r"] + 1).alias("r"))

    return F.aggregate(keys, halves, turn, lambda h: h["a"] * right + h["b"])


def permuted(rows: DataFrame, number: str, total: int, seed: int, name: str) -> DataFrame:
    """Add ``name``, a keyed permutation of the numbers ``0 .. total - 1`` in column ``number``.

    The network permutes the smallest near-square that holds all numbers.  A
    number that leaves the range walks on along its cycle until it is back.
    How far the longest walk goes is measured on the few numbers beyond the
    range, about twice the square root of ``total``.
    """
    if not total:
        return rows.withColumn(name, F.col(number))
    left = right = isqrt(total - 1) + 1
    spark = rows.sparkSession
    steps, outside = 1, spark.range(total, left * right).select(F.col("id").alias("n"))
    while outside.where(F.col("n") >= total).limit(1).count():
        outside = outside.where(F.col("n") >= total).select(feistel(F.col("n"), left, right, seed).alias("n"))
        steps += 1
    out = rows.withColumn(name, feistel(F.col(number), left, right, seed))
    for _ in range(steps - 1):
        out = out.withColumn(name, F.when(F.col(name) < total, F.col(name))
                             .otherwise(feistel(F.col(name), left, right, seed)))
    return out


def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps in each shard).

    ``order`` names the columns that identify a row.  Keep ``rows`` narrow:
    its columns are written once to the checkpoint folder and numbered there.
    An empty table stays empty.
    """
    facts = materialize(rows, "rows")
    total = facts.count()
    spread = permuted(row_numbers(facts, order, "_row"), "_row", total, seed, "_place")
    return spread.select(*rows.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).cast("long").alias("slot"))
