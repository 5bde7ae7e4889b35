"""Fixity audit of two replicas of a web archive with Merkle trees.

Each record is hashed where it lies.  Its place in the archive files, by
offset, orders the hashes into ranges, ranges into larger ranges, and these
into one root per file.  Replicas whose roots agree are the same.  Elsewhere
the audit descends, level by level, into the branches that differ, and ends at
the damaged records; only hashes are compared and moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotwise.session import ensure_local_checkpoint_dir, frees_shuffles, materialize

FILE_BYTES = 1 << 30
RANGE_BYTES = 1 << 20
FAN_OUT = 32
LEVELS = 3


def response_record(url: Column, body: Column, key: Column) -> Column:
    """A WARC 1.0 response record as bytes; null parts count as empty."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"),
                    F.coalesce(key.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
                    F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "), F.length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame, key: str, record: str) -> DataFrame:
    """``key``, ``length`` and ``digest`` of the records; those that share a key, or have none, count as one."""
    own = records.select(F.col(key).alias("key"), F.length(record).cast("long").alias("length"),
                         F.sha2(record, 256).alias("digest"))
    several = F.sha2(F.concat_ws(":", F.count("*").cast("string"), F.min("digest"), F.max("digest"),
                                 F.bit_xor(F.xxhash64("digest")).cast("string")), 256)
    return own.groupBy("key").agg(F.sum("length").alias("length"),
                                  F.when(F.count("*") == 1, F.min("digest")).otherwise(several).alias("digest"))


def placed(hashes: DataFrame) -> DataFrame:
    """Add the archive ``file`` and the ``offset`` of each record: files of about half a GiB, records by key."""
    total = hashes.agg(F.sum("length")).first()[0] or 0
    files = 1 + 2 * total // FILE_BYTES
    dealt = hashes.withColumn("file", F.pmod(F.xxhash64("key"), F.lit(files)))
    before = Window.partitionBy("file").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _parents(nodes: DataFrame, parent: Column) -> DataFrame:
    """One hash for each range of neighbours, over their hashes in order."""
    ordered = F.array_sort(F.collect_list(F.struct("node", "digest")))
    return (nodes.groupBy("file", parent.alias("parent"))
            .agg(F.sha2(F.array_join(F.transform(ordered, lambda x: x["digest"]), ""), 256).alias("digest"))
            .withColumnRenamed("parent", "node"))


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """``(file, node, digest)`` of each level, from ranges of a MiB up to one root per file."""
    levels = [_parents(leaves.withColumn("node", F.col("offset")), F.floor(F.col("offset") / RANGE_BYTES))]
    for _ in range(LEVELS - 2):
        levels.append(_parents(levels[-1], F.floor(F.col("node") / FAN_OUT)))
    return [*levels, _parents(levels[-1], F.lit(0).cast("long"))]


@frees_shuffles
def audit(original: DataFrame, replica: DataFrame, key: str, record: str) -> DataFrame:
    """The records in which a replica differs from the original.

    Returns ``key``, ``file``, ``offset``, ``status`` (``changed``, ``missing``
    from the replica or ``extra`` in it), ``expected`` and ``found`` (SHA-256).
    Two equal or two empty archives give no rows.
    """
    ensure_local_checkpoint_dir(original.sparkSession)
    ours = materialize(placed(materialize(record_hashes(original, key, record), "records")), "original")
    files = ours.agg(F.max("file")).first()[0] or 0
    # Records that the original lacks get places before the first one, spread over as many ranges as a file has.
    theirs = (materialize(record_hashes(replica, key, record), "records").alias("r")
              .join(ours.select("key", "file", "offset").alias("o"), F.expr("r.key <=> o.key"), "left")
              .select("r.key", "r.digest",
                      F.coalesce("o.file", F.pmod(F.xxhash64("r.key"), F.lit(files + 1))).alias("file"),
                      F.coalesce("o.offset", -1 - F.pmod(F.xxhash64(F.lit(1), "r.key"), F.lit(FILE_BYTES))).alias("offset"))
              .checkpoint())
    suspects = None
    tops = list(zip(merkle_levels(ours), merkle_levels(theirs)))[::-1]
    for level, (a, b) in enumerate(tops):
        if suspects is not None:
            up = F.lit(0).cast("long") if level == 1 else F.floor(F.col("node") / FAN_OUT)
            a, b = (x.withColumn("up", up).join(suspects, ["file", "up"], "left_semi").drop("up") for x in (a, b))
        differing = (a.withColumnRenamed("digest", "a").join(b.withColumnRenamed("digest", "b"), ["file", "node"], "full")
                     .where(~F.col("a").eqNullSafe(F.col("b"))))
        suspects = differing.select("file", F.col("node").alias("up"))
    ranged = [x.withColumn("up", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "up"], "left_semi")
              .select("key", "file", "offset", "digest") for x in (ours, theirs)]
    both = ranged[0].alias("a").join(ranged[1].alias("b"), F.expr("a.file = b.file and a.offset = b.offset and a.key <=> b.key"), "full")
    status = (F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "extra").otherwise("changed"))
    return (both.where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
            .select(F.coalesce("a.key", "b.key").alias(key), F.coalesce("a.file", "b.file").alias("file"),
                    F.coalesce("a.offset", "b.offset").alias("offset"), status.alias("status"),
                    F.col("a.digest").alias("expected"), F.col("b.digest").alias("found")))
