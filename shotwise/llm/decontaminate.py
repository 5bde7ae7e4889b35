"""Find benchmark items inside training documents.

Items are short and documents long, so the question is containment: which share
of an item's word shingles lies in the document?  Items are parted by size, and
each size class has MinHash sketches of its own length: the ``m`` smallest
hashes of an item, with ``m`` one more than the shingles a document may lack.
A document with enough of the item must then hold one of the sketch, so the
search misses nothing; each candidate is verified on its exact shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotwise.llm.shingles import shingle_hashes, words_of

WIDTH = 5
THRESHOLD = 0.8
BLOCK_ITEMS = 20_000
RESULT = "array<struct<item_id: bigint, containment: double>>"
# A-Z in lower case, ASCII punctuation as spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def shingle_texts(words: list[bytes]) -> set[bytes]:
    return {b" ".join(words[i : i + WIDTH]) for i in range(len(words) - WIDTH + 1)}


class ItemIndex:
    """MinHash sketches of benchmark items, parted by the number of their shingles."""

    def __init__(self, items: list[tuple[int, str | None]], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.shingles = [(i, s) for i, text in items if (s := shingle_texts(words_of(text, PLAIN)))]
        entries = []
        for k, (_, shingles) in enumerate(self.shingles):
            largest = (1 << len(shingles).bit_length()) - 1  # of the size class
            length = min(len(shingles), floor((1 - threshold) * largest + 1e-9) + 1)
            hashes = np.sort([shingle_hashes(s.split(), WIDTH)[0] for s in shingles])[:length]
            entries += [(h, k) for h in hashes]
        entries.sort()
        self.hashes = np.array([h for h, _ in entries], "u8")
        self.owner = [k for _, k in entries]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def contained(self, text: str | None) -> list[dict]:
        """Items with at least the threshold's share of their shingles in the text, by item id."""
        words = words_of(text, PLAIN)
        if len(words) < WIDTH or not len(self.hashes):
            return []
        hashes = shingle_hashes(words, WIDTH)
        hashes = np.unique(hashes[self.seen[hashes >> np.uint64(44)]])
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        candidates = {self.owner[j] for a, b in zip(low, high) for j in range(a, b)}
        if not candidates:
            return []
        own, found = shingle_texts(words), []
        for k in candidates:
            item, shingles = self.shingles[k]
            if (share := len(shingles & own) / len(shingles)) >= self.threshold:
                found.append({"item_id": item, "containment": share})
        return sorted(found, key=lambda x: (x["item_id"] is None, x["item_id"]))


def item_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text",
                size: int = BLOCK_ITEMS) -> Iterator[ItemIndex]:
    """The benchmark as indexes of at most ``size`` items, so that memory stays bounded for any benchmark."""
    rows = benchmark.select(F.col(key).cast("long"), text).toLocalIterator()
    while block := [tuple(r) for r in islice(rows, size)]:
        yield ItemIndex(block)


def contained_items(text: Column, index: ItemIndex) -> Column:
    """Array of ``item_id`` and ``containment`` of the items that the whole text holds; empty for null."""

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        return pa.array([index.contained(t.as_py()) for t in texts], kind)

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and item that it contains: ``key``, ``item_id``, ``containment``.

    Items and texts of fewer than five words have no shingle and match nothing.
    """
    found = [docs.select(key, F.explode(contained_items(F.col(text), i)).alias("_hit")) for i in item_blocks(benchmark)]
    if not found:
        return docs.select(key, F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("double").alias("containment")).limit(0)
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out.select(key, "_hit.item_id", "_hit.containment")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for index in item_blocks(benchmark):
        docs = docs.where(F.size(contained_items(F.col(text), index)) == 0)
    return docs
