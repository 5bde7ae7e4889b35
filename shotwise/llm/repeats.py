"""Remove passages that occur more than once in a corpus, byte by byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another.  Equal strings contain the same
anchor, the 32-byte string in them with the smallest hash, so the corpus is cut
into fragments by anchor, and only fragments of the same anchor are compared.
Copies of a fragment are collapsed before anything is compared.

Fragments that share an anchor but differ are searched with a suffix array and
its Burrows-Wheeler transform.  Intervals of suffixes with a common prefix are
extended backwards, breadth first, which yields the common prefixes of
neighbouring suffixes by increasing length.  The search stops at ``LENGTH``;
neighbours without a value by then share at least so many bytes.

An anchor can lie in a passage that very many documents quote, each in other
surroundings.  The strings around such an anchor are counted by 128-bit hashes
instead, in stretches first and one by one only where that decides nothing, so
that no task has to hold all of its fragments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotwise.llm.shingles import mixed
from shotwise.session import ensure_local_checkpoint_dir, frees_shuffles, materialize

LENGTH = 200
ANCHOR = 32
SLAB = 1 << 22
# Different fragments of one anchor beyond which their strings are counted by hash.
CROWDED = 2000
STRETCH = 13
BLOCK_ROWS = 1000
FRAGMENTS = "array<struct<anchor: bigint, hash: bigint, start: bigint, stop: bigint, at: bigint>>"


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position on."""
    n = len(data) - ANCHOR + 1
    words = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    total = np.zeros(n, "u8")
    for i in range(0, ANCHOR, 8):
        total = (total ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mixed(total)


def fragments(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs ``start <= i < stop`` of strings ``data[i : i + LENGTH]`` with the same anchor.

    Returns the anchor's hash, the fragment's hash, ``start``, ``stop`` and the
    anchor's position.  Every string lies in one run.
    """
    parts = []
    for low in range(0, len(data) - LENGTH + 1, SLAB):
        piece = np.frombuffer(data, "u1", min(SLAB + LENGTH - 1, len(data) - low), low)
        hashes, width = anchor_hashes(piece), LENGTH - ANCHOR + 1
        least = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype="u8")
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        at = (least & np.uint64((1 << 24) - 1)).astype("i8")
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        stops = np.append(starts[1:], len(at))
        parts.append((hashes[at[starts]].view("i8"), starts + low, stops + low, at[starts] + low))
    if not parts:
        return tuple(np.empty(0, "i8") for _ in range(5))
    anchors, starts, stops, at = map(np.concatenate, zip(*parts))
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    own = np.fromiter((digest(view[a : b + LENGTH - 1]) for a, b in zip(starts.tolist(), stops.tolist())), "u8", len(starts))
    return anchors, own.view("i8"), starts, stops, at


def corpus_fragments(text: Column) -> Column:
    """The fragments of a text in UTF-8; none for null and for texts shorter than ``LENGTH``."""

    @F.arrow_udf(FRAGMENTS)
    def cut(texts: pa.Array) -> pa.Array:
        found = [fragments((t.as_py() or "").encode("utf-8")) for t in texts]
        ends = np.cumsum([0, *(len(f[0]) for f in found)]).astype("i4")
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 5
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["anchor", "hash", "start", "stop", "at"]))

    return cut(text)


def sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first 256 bytes, none read beyond its ``ends``; ties by position."""
    n = len(text)
    place = np.arange(n)
    padded = np.concatenate([text, np.zeros(8, "u1")]).astype("u8")
    first = np.zeros(n, "u8")
    for i in range(8):
        first = first << np.uint64(8) | np.where(place + i < ends, padded[i : i + n], 0).astype("u8")
    key, reach = first, 8
    while reach < 256:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, "i8")
        rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
        key = rank << 32
        inside = np.flatnonzero(place + reach < ends)
        key[inside] |= rank[inside + reach]
        reach *= 2
    return np.argsort(key, kind="stable")


def repeated_starts(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, whether the string of ``length`` bytes from each position on starts elsewhere in the pieces too."""
    text = np.frombuffer(b"".join(p.translate(SHIFTED) + b"\0" for p in pieces), "u1")
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    suffixes, n = sorted_suffixes(text, ends), len(text)
    before = text[suffixes - 1]  # the Burrows-Wheeler transform; 0 where a piece begins
    back = np.empty(n, "i8")
    back[np.argsort(before, kind="stable")] = np.arange(n)
    known = np.zeros(n + 1, bool)  # whether the common prefix of a suffix and the one before it is shorter
    known[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        widths = high - low
        owner = np.repeat(np.arange(len(low)), widths)
        rows = np.arange(len(owner)) + np.repeat(low - np.cumsum(widths) + widths, widths)
        keep = before[rows] > 0
        image, owner, letter = back[rows[keep]], owner[keep], before[rows[keep]]
        if not len(image):
            break
        order = np.argsort(letter, kind="stable")  # within a letter, images are in order already
        image, owner, letter = image[order], owner[order], letter[order]
        edge = np.flatnonzero((np.diff(owner) != 0) | (np.diff(letter) != 0) | (np.diff(image) != 1))
        low, high = image[np.append(0, edge + 1)], image[np.append(edge, len(image) - 1)] + 1
        new = ~known[high]
        low, high = low[new], high[new]
        known[high] = True
        if not len(low):
            break
    whole = ends[suffixes] - suffixes >= length
    same = ~known[1:n] & whole[1:] & whole[:-1]
    marks = np.zeros(n, bool)
    marks[suffixes[1:][same]] = marks[suffixes[:-1][same]] = True
    return [m[: max(0, len(p) - length + 1)] for m, p in zip(np.split(marks, np.cumsum(sizes)[:-1]), pieces)]


# UTF-8 has no byte above 0xF4, so all can move up by one and leave 0 as the end mark.
SHIFTED = bytes(min(b + 1, 255) for b in range(256))


def _pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted fragments with their bytes."""
    kind = "array<struct<anchor: bigint, start: bigint, stop: bigint, at: bigint, single: boolean, crowded: boolean, bytes: binary>>"
    columns = ["anchor", "start", "stop", "at", "single", "crowded"]

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, lists):
            data = text.as_py().encode("utf-8")
            out.append([f | {"bytes": data[f["start"] : f["stop"] + LENGTH - 1]} for f in own.as_py()])
        piece = pa.struct([*((c, pa.int64()) for c in columns[:4]), *((c, pa.bool_()) for c in columns[4:]), ("bytes", pa.binary())])
        return pa.array(out, pa.list_(piece))

    lists = wanted.groupBy("key", "text_hash").agg(F.collect_list(F.struct(*columns)).alias("own"))
    texts = docs.join(lists.withColumnsRenamed({"key": "k", "text_hash": "h"}),
                      F.col("key").eqNullSafe(F.col("k")) & (F.xxhash64("text") == F.col("h")))
    return texts.select("key", F.col("h").alias("text_hash"), F.inline(cut(F.col("text"), F.col("own"))))


def _name(*parts: Column) -> Column:
    """128 bits that name some bytes."""
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _stretches(pieces: DataFrame) -> DataFrame:
    """The strings of each fragment in stretches of ``STRETCH``, by how far the anchor lies behind their start.

    Equal strings lie in stretches of the same number.  ``core`` names the bytes
    that all strings of such a stretch hold, ``hull`` those that any of them holds.
    """
    first = F.col("at") - F.col("start") - F.col("number") * STRETCH - (STRETCH - 1)
    low, high = F.greatest(first, F.lit(0)), F.least(first + STRETCH - 1, F.col("stop") - F.col("start") - 1)
    numbered = pieces.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit((LENGTH - ANCHOR) // STRETCH))))
    placed = numbered.withColumns({"first": first, "low": low, "high": high}).where("low <= high")

    def part(start: Column, size: Column) -> Column:
        return F.substring("bytes", (start + 1).cast("int"), size.cast("int"))

    hull = part(F.col("low"), F.col("high") - F.col("low") + LENGTH)
    core = part(F.col("first") + STRETCH - 1, F.lit(LENGTH - STRETCH + 1))
    return placed.select("key", "text_hash", "single", (F.col("start") + F.col("low")).alias("start"),
                         (F.col("start") + F.col("high") + 1).alias("stop"), _name("anchor", "number", core).alias("core"),
                         _name("anchor", "number", F.col("low") - F.col("first"), hull).alias("hull"), hull.alias("bytes"),
                         F.monotonically_increasing_id().alias("row"))


def _counted(pieces: DataFrame) -> DataFrame:
    """Runs of repeated strings in the fragments that occur once, whatever number of them shares an anchor.

    A stretch whose hull occurs again is repeated as a whole, and one whose core
    doesn't occur again holds no repeated string.  Only the strings of the
    others are counted one by one.
    """
    columns = ["key", "text_hash", "start", "stop"]
    parts = materialize(_stretches(pieces), "stretches")
    hulls = materialize(parts.groupBy("hull").agg(F.count("*").alias("n"), F.min(F.struct("row", "core", "single")).alias("one"))
                        .select("hull", "n", "one.*"), "hulls")
    whole = parts.where("single").join(hulls.where("n > 1").select("hull"), "hull", "left_semi")
    cores = hulls.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1").select("core")
    unsure = hulls.join(cores, "core", "left_semi").select("row", (F.col("single") & (F.col("n") == 1)).alias("wanted"))
    string = _name(F.substring(F.col("bytes"), F.col("i") + 1, F.lit(LENGTH)))
    each = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH)).alias("i")
    strings = (parts.join(unsure, "row").select("key", "text_hash", "start", "row", "wanted", "bytes", each)
               .select("key", "text_hash", "start", "row", "wanted", "i", string.alias("string")))
    strings = materialize(strings, "strings")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    # Within a run, position and rank grow alike.
    rank = F.row_number().over(Window.partitionBy("row").orderBy("i"))
    runs = (strings.where("wanted").join(repeated, "string", "left_semi").withColumn("run", F.col("i") - rank)
            .groupBy("key", "text_hash", "start", "row", "run").agg(F.min("i").alias("low"), F.max("i").alias("high"))
            .select("key", "text_hash", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + 1).alias("stop")))
    return whole.select(*columns).unionAll(runs)


def _search(block: pa.Table) -> pa.Table:
    """Runs of repeated strings in the fragments that occur once."""
    pieces, out = block.column("bytes").to_pylist(), []
    single, starts = block.column("single").to_pylist(), block.column("start").to_pylist()
    for i, marks in enumerate(repeated_starts(pieces)):
        if single[i] and marks.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype("i1"), [0]])))
            out += [(i, starts[i] + a, starts[i] + b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    rows = pa.array([i for i, *_ in out], pa.int64())
    return pa.table({"key": block.column("key").take(rows), "text_hash": block.column("text_hash").take(rows),
                     "start": pa.array([a for _, a, _ in out], pa.int64()), "stop": pa.array([b for *_, b in out], pa.int64())})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(key, text_hash, start, stop)``: strings from ``start`` to before ``stop`` occur elsewhere too."""
    cut = docs.select("key", F.xxhash64("text").alias("text_hash"), F.inline(corpus_fragments(F.col("text"))))
    cut = materialize(cut, "fragments")
    anchors = (cut.groupBy("anchor").agg(F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
               .where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike")))
    shared = materialize(cut.join(anchors, "anchor"), "shared")
    mixed_up = shared.where("not alike")
    one = F.min(F.struct("key", "text_hash", "start", "stop", "at")).alias("one")
    distinct = materialize(mixed_up.groupBy("anchor", "hash").agg(F.count("*").alias("n"), one), "distinct")
    crowded = materialize(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED)
                          .select("anchor", F.lit(True).alias("crowded")), "crowded")
    wanted = (distinct.select("anchor", (F.col("n") == 1).alias("single"), "one.*").join(crowded, "anchor", "left")
              .withColumn("crowded", F.coalesce("crowded", F.lit(False))))
    pieces = materialize(_pieces(docs, wanted), "pieces")
    blocks = 1 + distinct.count() // BLOCK_ROWS
    found = (pieces.where("not crowded").groupBy(F.pmod("anchor", F.lit(blocks)).alias("part"))
             .applyInArrow(_search, "key long, text_hash long, start long, stop long"))
    if not crowded.isEmpty():
        found = found.unionAll(_counted(pieces.where("crowded")))
    copied = distinct.where("n > 1").select("anchor", "hash")
    columns = ["key", "text_hash", "start", "stop"]
    return (shared.where("alike").select(*columns)
            .unionAll(mixed_up.join(copied, ["anchor", "hash"], "left_semi").select(*columns)).unionAll(found))


@frees_shuffles
def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with what is left of its text in UTF-8.

    Returns ``key``, ``n_bytes``, ``spans`` (removed ranges of bytes, as
    ``start`` and ``stop``, in order and apart) and ``kept`` (binary).  Null
    texts count as empty.  Rows repeated as a whole repeat each other's text.
    """
    ensure_local_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    runs = (repeated_runs(docs).groupBy("key", "text_hash")
            .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("runs"))
            .withColumnsRenamed({"key": "k", "text_hash": "h"}))
    kind = "struct<spans: array<struct<start: bigint, stop: bigint>>, kept: binary>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for t, runs in zip(texts, lists):
            data, spans = t.as_py().encode("utf-8"), []
            for r in runs.as_py() or []:
                stop = r["stop"] + LENGTH - 1
                if spans and r["start"] <= spans[-1]["stop"]:
                    spans[-1]["stop"] = max(stop, spans[-1]["stop"])
                else:
                    spans.append({"start": r["start"], "stop": stop})
            edges = [0, *(x for s in spans for x in (s["start"], s["stop"])), len(data)]
            out.append({"spans": spans, "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.array(out, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))

    both = docs.join(runs, F.col("key").eqNullSafe(F.col("k")) & (F.xxhash64("text") == F.col("h")), "left")
    return both.select(F.col("key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
                       cut(F.col("text"), F.col("runs")).alias("c")).select(key, "n_bytes", "c.*")
