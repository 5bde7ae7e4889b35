"""Near-duplicate texts by an exact Jaccard join on word shingles.

Two texts are linked when their sets of shingles are similar enough, and linked
texts form a component.  The join collapses before it compares: equal sets
become one class, and only classes that share a token of their prefixes can be
linked.

*Likely neighbours.*  The tokens of a set are ordered by hash, and a prefix a
little longer than the classic one must share several tokens with that of any
linked set.  Of these, each class keeps the rarest, counted over all classes, so
that a passage common to many texts brings none of them together.  Each class is
verified against a few others under its tokens, twice, which joins nearly
everything that belongs together without comparing a large group pair by pair.

*Groups.*  What is still apart goes through a grouped prefix join.  Whole sets
are ordered by how many of them hold a token, the rarest first, and classes of
one size and with one prefix become a group.  Groups that share a token are
paired if their sizes and the places of the token leave room for enough common
tokens.  Only then are their members paired, and verified.  Texts made from one
template that differ too much never meet: their own tokens fill the prefix.  A
parity bitmap of each set gives a lower bound of the difference, so that few
pairs need their sets.  No link between two components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotwise.llm.components import components
from shotwise.llm.shingles import mixed, shingle_hashes, words_of
from shotwise.session import ensure_local_checkpoint_dir, frees_shuffles, materialize

BITS = 1024
NEIGHBOURS = 6
AHEAD = 4
CHAIN_TOKENS = 8
BUCKET = 1000
SKETCH = "struct<n: int, digest: binary, tokens: array<bigint>, keep: int, bits: array<bigint>>"


def _shared(n: int, percent: int) -> int:
    """Tokens that the long prefixes of two linked sets share at least, the smaller of size ``n``."""
    return max(1, (n - -(-n * percent // 100) + 1) // 2)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as hashes in increasing order."""
    return np.unique(mixed(shingle_hashes(words_of(text), width)))


def sketch(text: str | None, width: int, percent: int) -> dict:
    """Size, digest, long prefix, number of its tokens to keep, and parity bitmap of a text's set."""
    own = shingle_set(text, width)
    n = len(own)
    prefix = own[: n - -(-n * percent // 100) + _shared(n, percent)]
    parity = np.bincount((own >> np.uint64(20)).astype("i8") % BITS, minlength=BITS) & 1
    return {"n": n, "digest": xxhash.xxh3_128_digest(own.tobytes()), "tokens": prefix.view("i8"),
            "keep": len(prefix) - _shared(-(-n * percent // 100), percent) + 1,
            "bits": np.packbits(parity.astype(bool)).view("i8")}


def sketches(text: Column, width: int, percent: int) -> Column:
    kind = pa.struct([("n", pa.int32()), ("digest", pa.binary()), ("tokens", pa.list_(pa.int64())), ("keep", pa.int32()),
                      ("bits", pa.list_(pa.int64()))])

    @F.arrow_udf(SKETCH)
    def sketched(texts: pa.Array) -> pa.Array:
        return pa.array([sketch(t.as_py(), width, percent) for t in texts], kind)

    return sketched(text)


def shingle_sets(text: Column, width: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).view("i8") for t in texts], pa.list_(pa.int64()))

    return sets(text)


def _difference() -> Column:
    """Elements in which the sets of ``a`` and ``b`` differ at least, from their bitmaps."""
    return sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(BITS // 64))


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of ``a`` and ``b`` allow a link."""
    n, m = F.col("a.n"), F.col("b.n")
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (_difference() * (100 + percent) <= (n + m) * (100 - percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough."""
    common = F.size(F.array_intersect("own", "other"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("own")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("other")), "b")
            .where(common * 100 >= (F.size("own") + F.size("other") - common) * percent).select("a", "b"))


def _edges(stars: DataFrame) -> DataFrame:
    """Components as links of their nodes to their names."""
    return stars.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _placed(facts: DataFrame, stars: DataFrame | None) -> DataFrame:
    """The classes with their ``part``: size and name of the component that they are in so far."""
    if stars is None:
        return facts.select("id", "n", "bits", F.struct(F.lit(1).cast("long").alias("members"), F.col("id").alias("component")).alias("part"))
    named = stars.join(stars.groupBy("component").agg(F.count("*").alias("members")), "component")
    part = F.struct(F.coalesce("members", F.lit(1)).alias("members"), F.coalesce("component", "id").alias("component"))
    return facts.join(named, F.col("id") == F.col("node"), "left").select("id", "n", "bits", part.alias("part"))


def _apart(index: DataFrame, placed: DataFrame) -> DataFrame:
    """Index entries of the tokens whose classes lie in several parts, with the largest as ``high``."""
    entries = index.select("token", "df", "id").join(placed, "id").checkpoint()
    several = entries.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return entries.join(several.drop("low"), "token")


def _neighbours(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each class the likeliest links ``(a, b)`` among those that follow it, in random order, under its tokens.

    The order and the bucket of a class differ by token and ``turn``, so that a large group hangs together.
    """
    bucket = F.pmod(F.xxhash64("id", "token", F.lit(turn)), F.ceil(F.col("df") / BUCKET))
    place = Window.partitionBy("token", bucket).orderBy(F.xxhash64("token", "id", F.lit(turn)))
    me = F.struct("id", "n", "bits", "part")
    ahead = F.collect_list(me).over(place.rowsBetween(1, AHEAD))
    near = (entries.select(me.alias("a"), ahead.alias("ahead")).select("a", F.explode("ahead").alias("b"))
            .where("a.part != b.part").where(_may_link(percent))
            .select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b"),
                    (_difference() / (F.col("a.n") + F.col("b.n"))).alias("far")).distinct())
    best = Window.partitionBy("a").orderBy("far", F.xxhash64("a", "b"))
    return near.withColumn("r", F.row_number().over(best)).where(F.col("r") <= NEIGHBOURS).select("a", "b")


def _groups(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """The sets with the ``group`` of those in one part that have the same size and the same prefix.

    ``prefix`` holds the tokens that other sets have too, the rarest first, and
    ``alone`` the number of those before them that no other set has.  Sets with
    too many of these are linked with nothing and left out.
    """
    tokens = sets.select("id", F.explode("hashes").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    common = tokens.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("common"))
    alone = (F.col("n") - F.size("common")).alias("alone")
    room = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    found = (common.join(placed.select("id", "n", F.col("part.component").alias("component")), "id")
             .select("id", "n", "component", alone, room.alias("room"), "common").where("alone < room")
             .select("id", "n", "component", "alone", F.slice("common.token", 1, F.col("room") - F.col("alone")).alias("prefix")))
    return found.withColumn("group", F.sha2(F.to_json(F.struct("component", "n", "alone", "prefix")), 256))


def _group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of groups in different parts whose sizes and prefixes allow a link.

    The smaller side has a shorter prefix, as it must share more of its tokens.
    Size classes split the groups under a frequent token.
    """

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / float(np.log(100 / percent))).cast("int")

    once = groups.dropDuplicates(["group"]).select("group", "component", "n", "alone", F.posexplode("prefix").alias("at", "token"))
    entries = once.withColumn("left", F.col("n") - F.col("alone") - F.col("at")).drop("alone", "at")
    largest = F.floor(F.col("n") * 100 / percent)
    small = (entries.where(F.col("left") * (100 + percent) >= 2 * F.col("n") * percent)
             .withColumn("size", F.explode(F.sequence(size_class(F.col("n")), size_class(largest)))))
    a, b = small.alias("a"), entries.withColumn("size", size_class(F.col("n"))).alias("b")
    enough = F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.size") == F.col("b.size")) & enough
                   & (F.col("a.n") <= F.col("b.n")) & (F.col("a.component") != F.col("b.component")))
            .select(F.col("a.group").alias("a"), F.col("b.group").alias("b")).distinct())


def _members(pairs: DataFrame, groups: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of the members of paired groups, without those that their bitmaps rule out."""
    members = groups.select("group", "id").join(placed, "id").select("group", F.struct("id", "n", "bits").alias("member"))
    return (pairs.join(members.select(F.col("group").alias("a"), F.col("member").alias("own")), "a")
            .join(members.select(F.col("group").alias("b"), F.col("member").alias("other")), "b")
            .select(F.col("own").alias("a"), F.col("other").alias("b")).where(_may_link(percent))
            .select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct())


@frees_shuffles
def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the component of its text.

    Returns ``key``, ``n_shingles``, ``component_id``, the smallest key of all
    documents reachable by links of at least ``percent`` Jaccard similarity, and
    ``text_hash``.  Words are split at ASCII white space with A-Z in lower
    case.  Texts of fewer words than ``width`` are one shingle; null texts and
    those without words are linked with nothing.  Null keys are never a
    component's name unless it has no other.
    """
    spark = docs.sparkSession
    ensure_local_checkpoint_dir(spark)
    drawn = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                        sketches(F.col(text), width, percent).alias("s"))
    rows = materialize(drawn.select(F.monotonically_increasing_id().alias("row"), "key", "text_hash", "s.*"), "sketches")

    # Equal sets are one class, named by one of its rows.
    classes = (rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("id"), F.min("key").alias("least")))
    own = rows.join(classes.select(F.col("id").alias("row")), "row", "left_semi").withColumnRenamed("row", "id")
    tokens = own.select("id", "keep", F.size("tokens").alias("long"), F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    rare = Window.partitionBy("id").orderBy("df", "token")
    # Tokens of one class alone come first in the order and match nothing, so that only the others travel on.
    alone = F.col("long") - F.count("*").over(Window.partitionBy("id"))
    index = (tokens.join(counts, "token").withColumn("rank", F.row_number().over(rare)).withColumn("alone", alone)
             .where(F.col("rank") <= F.col("keep") - F.col("alone"))
             .withColumn("turn", F.row_number().over(Window.partitionBy("id").orderBy("token")))
             .select("token", "df", "id", "turn").checkpoint())
    near = index.select("id").distinct()
    facts = own.select("id", "key", "text_hash", "n", "digest", "bits").join(near, "id", "left_semi").checkpoint()
    wanted = facts.select("id", "digest", F.col("key").alias("k"), F.col("text_hash").alias("h"))
    sets = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(wanted, F.col("key").eqNullSafe(F.col("k")) & (F.xxhash64("text") == F.col("h")))
            .dropDuplicates(["id"]).select("id", shingle_sets(F.col("text"), width).alias("hashes")))
    sets = materialize(sets, "shingle-sets")

    # A few neighbours of each class first, which joins nearly everything that belongs together.
    first = index.where(F.col("turn") <= CHAIN_TOKENS).join(_placed(facts, None), "id")
    stars = components(_verified(_neighbours(first, 0, percent), sets, percent))
    again = _verified(_neighbours(_apart(index, _placed(facts, stars)), 1, percent), sets, percent)
    stars = components(_edges(stars).unionAll(again))

    # Whatever is still apart is compared in groups.
    placed = _placed(facts, stars)
    apart = _apart(index, placed).select("id").distinct().checkpoint()
    groups = _groups(sets.join(apart, "id", "left_semi"), placed, percent).checkpoint()
    crossing = _members(_group_pairs(groups, percent), groups, placed, percent)
    joined = components(_edges(stars).unionAll(_verified(crossing, sets, percent)))

    whole = (classes.join(joined, F.col("id") == F.col("node"), "left")
             .select("digest", "least", F.coalesce("component", "id").alias("component")))
    names = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    found = whole.join(names, "component").select("digest", "component_id")
    return (rows.select("key", "text_hash", "n", "digest").join(found, "digest", "left")
            .select(F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"), "text_hash"))


@frees_shuffles
def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The documents with one of each component, with all their columns."""
    found = near_copies(docs, width, percent, key, text)
    return keep_rows(docs, found.where(F.col(key).eqNullSafe(F.col("component_id"))), key, text)


def keep_rows(docs: DataFrame, kept: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of ``docs`` whose key and ``text_hash`` are in ``kept``, each once, with the columns of ``docs``."""
    unused = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in docs
    name, found, times = (unused + c for c in ("key", "hash", "times"))
    kept = (kept.select(F.col(key).alias(name), F.col("text_hash").alias(found)).groupBy(name, found)
            .agg(F.count("*").alias(times)).checkpoint())
    out = docs.join(kept, F.col(key).eqNullSafe(F.col(name)) & (F.xxhash64(text) == F.col(found)), "left_semi")
    if kept.where(F.col(times) > 1).isEmpty():
        return out
    return out.withColumn(found, F.xxhash64(text)).dropDuplicates([key, found]).drop(found)
