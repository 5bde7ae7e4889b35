"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into runs of bytes.  Where both have an end, the text
falls into groups of tokens that cover the same bytes.  These shared cuts are
found by dividing: from the middle of a stretch, the two lists of ends are
searched in turn for the next end that both have, and the stretches on either
side are divided again; a stretch without such an end is a group.

Within a group, tokens are linked where their bytes overlap.  How often a pair of
token ids is linked is counted over the whole corpus.  Texts are worked on in
blocks, and only the distinct pairs of a block, never single links, travel to be
counted and back.  A document keeps its links as places in its block's pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.llm.bpe import WORD_PATTERN, Codec, byte_symbols
from shotwise.session import ensure_local_checkpoint_dir, frees_shuffles, materialize

BLOCK_BYTES = 1 << 20
# The quick encoder fails on words far longer than this.
LONG_WORD = re.compile(r"\S{5000}|\s{5000}")
FACTS = "key bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
ALIGNED = f"block bigint, {FACTS}, links binary, pairs binary, counts binary"

NONE = np.empty(0, "i4")

_pairs: dict[int, TokenizerPair] = {}


class TokenizerPair:
    """A byte-level BPE (a) and a SentencePiece model (b), both as token ids with the bytes of each."""

    def __init__(self, definition: str, model: bytes):
        spec, symbols = json.loads(definition), byte_symbols()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.definition, self.codec = definition, None
        self.coding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [f"{i}{mark}".encode() for i in range(most) for mark in ",|;"]

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_a(self, text: str) -> list[int]:
        """Token ids; the strings of special tokens are plain text."""
        if len(text) < 5000 or not LONG_WORD.search(text):
            return self.coding.encode_ordinary(text)
        self.codec = self.codec or Codec(self.definition)
        return np.frombuffer(self.codec.encode_plain(text), "i4").tolist()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of both; none where one of them doesn't give back a space and the text."""
        if not text:
            return NONE, NONE
        a, b, data = self.encode_a(" " + text), self.pieces.encode(text), (" " + text).encode("utf-8")
        same = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
        return (np.array(a, "i4"), np.array(b, "i4")) if same else (NONE, NONE)


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both hold, increasing.

    ``a`` and ``b`` increase strictly.  Stretches ``low <= i < high`` of ``a`` are
    divided at an end near their middle; all are worked on at once.
    """
    found_a, found_b = [], []
    low, high = low[low < high], high[low < high]
    middle = (low + high) // 2
    at = middle
    while len(low):
        order = np.argsort(at)  # neighbouring searches touch the same memory
        low, high, middle, at = low[order], high[order], middle[order], at[order]
        # The next end in b from here, then the next one in a from there: equal, or the search goes on.
        j = np.searchsorted(b, a[at])
        goal = b[np.minimum(j, len(b) - 1)]
        i = np.searchsorted(a, goal)
        ended = (j == len(b)) | (i >= high)
        hit = ~ended & (a[np.minimum(i, len(a) - 1)] == goal)
        found_a.append(i[hit])
        found_b.append(j[hit])
        done, on = ended | hit, ~(ended | hit)
        # Nothing between the middle and the hit is shared, so each end is looked at once.
        lows = np.concatenate([low[done], i[hit] + 1])
        highs = np.concatenate([middle[done], high[hit]])
        fresh = lows < highs
        lows, highs = lows[fresh], highs[fresh]
        middles = (lows + highs) // 2
        low, high = np.concatenate([low[on], lows]), np.concatenate([high[on], highs])
        middle, at = np.concatenate([middle[on], middles]), np.concatenate([i[on], middles])
    none = [np.empty(0, "i8")]
    return np.sort(np.concatenate(found_a or none)), np.sort(np.concatenate(found_b or none))


@dataclass
class Aligned:
    """Two token sequences over the same bytes: ends in each, and places of the shared ends."""

    ends_a: np.ndarray
    ends_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in a and b of all token pairs that overlap, in text order."""
        size = int(self.ends_a[-1]) + 1 if len(self.ends_a) else 0
        in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
        in_a[self.ends_a], in_b[self.ends_b] = True, True
        ends = np.flatnonzero(in_a | in_b)  # each piece between neighbouring ends lies in one token of each
        return (np.cumsum(in_a, dtype="i4") - in_a)[ends], (np.cumsum(in_b, dtype="i4") - in_b)[ends]

    def ordered(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens of a and b when written group by group, those of a first."""
        before_a, before_b = (np.concatenate([[0], c + 1]) for c in (self.cuts_a, self.cuts_b))
        group_a = np.repeat(np.arange(len(self.cuts_a)), np.diff(before_a))
        group_b = np.repeat(np.arange(len(self.cuts_b)), np.diff(before_b))
        return (np.arange(len(self.ends_a)) + before_b[group_a], np.arange(len(self.ends_b)) + before_a[group_b + 1])


def align(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> Aligned:
    """Align the tokens of several texts, one after the other; ``starts`` are their first tokens in a."""
    return Aligned(ends_a, ends_b, *shared_cuts(ends_a, ends_b, starts, np.append(starts[1:], len(ends_a))))


def _place_type(pairs: int) -> str:
    """The smallest integers that can number a block's pairs."""
    return "u2" if pairs <= 1 << 16 else "u4"


def align_block(pair: TokenizerPair, keys: list, texts: list[str | None]) -> dict[str, pa.Array]:
    """Facts of each text and its links as places in the block's list of distinct id pairs.

    The first row also has this list and how often each pair is linked.
    """
    coded = [pair.encode(t) for t in texts]
    n_a, n_b = (np.array([len(c[k]) for c in coded], "i8") for k in (0, 1))
    a, b = (np.concatenate([c[k] for c in coded]).astype("i8") for k in (0, 1))
    ends_a, ends_b = np.cumsum(pair.size_a[a], dtype="i4"), np.cumsum(pair.size_b[b], dtype="i4")
    last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
    whole = align(ends_a, ends_b, (last_a - n_a)[n_a > 0])
    links_a, links_b = whole.links()
    n_groups = np.diff(np.searchsorted(whole.cuts_a, last_a), prepend=0)
    n_links = np.diff(np.searchsorted(links_a, last_a), prepend=0)

    marks_a, marks_b = np.zeros(len(a), "i8"), np.zeros(len(b), "i8")
    marks_a[whole.cuts_a], marks_b[whole.cuts_b] = 1, 2
    written, (to_a, to_b) = np.empty(len(a) + len(b), "i8"), whole.ordered()
    written[to_a], written[to_b] = 3 * a + marks_a, 3 * b + marks_b
    names, stops = pair.names, (last_a + last_b).tolist()
    digests = []
    for start, stop in zip([0, *stops], stops):
        groups = b"".join(map(names.__getitem__, written[start:stop].tolist()))[:-1]
        digests.append(sha256(groups).hexdigest() if groups else "")
    pairs, links, counts = np.unique(a[links_a] << 32 | b[links_b], return_inverse=True, return_counts=True)
    places, ends = links.astype(_place_type(len(pairs))), np.cumsum(n_links).tolist()
    own_links = [places[start:stop].tobytes() for start, stop in zip([0, *ends], ends)]
    once = [None] * (len(keys) - 1)
    return {"key": pa.array(keys, pa.int64()), "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups, pa.int64()),
            "n_links": pa.array(n_links, pa.int64()), "groups": pa.array(digests, pa.string()), "links": pa.array(own_links, pa.binary()),
            "pairs": pa.array([pairs.tobytes(), *once], pa.binary()), "counts": pa.array([counts.astype("i8").tobytes(), *once], pa.binary())}


def _blocks(batches: Iterator[pa.RecordBatch], files: Broadcast, block_bytes: int) -> Iterator[pa.RecordBatch]:
    definition, model = files.value
    name = hash((definition, model))
    if name not in _pairs:
        _pairs.clear()
        _pairs[name] = TokenizerPair(definition, model)
    part, number = TaskContext.get().partitionId() << 32, 0
    keys, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        return pa.record_batch({"block": pa.array([part + number] * len(keys), pa.int64())} | align_block(_pairs[name], keys, texts))

    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= block_bytes:
                yield block()
                keys, texts, size, number = [], [], 0, number + 1
    if keys:
        yield block()


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id pairs of each block as rows."""
    for batch in batches:
        for block, pairs, counts in zip(*(batch.column(c) for c in ("block", "pairs", "counts"))):
            pairs, counts = (np.frombuffer(x.as_py(), "i8") for x in (pairs, counts))
            yield pa.record_batch({"block": np.full(len(pairs), block.as_py(), "i8"), "pair": pairs, "n": counts})


def _summed(block: pa.Table, totals: pa.Table) -> pa.Table:
    """Facts of a block's documents with the corpus-wide counts of their links."""
    totals = totals.sort_by("pair")
    total, best = (totals.column(c).to_numpy().astype("i8") for c in ("total", "best"))
    links = np.frombuffer(b"".join(block.column("links").to_pylist()), _place_type(totals.num_rows))
    upto = np.cumsum([0, *block.column("n_links").to_pylist()])
    n_best, count_sum = (np.diff(np.concatenate([[0], np.cumsum(x[links])])[upto]) for x in (best, total))
    facts = block.select([f.split()[0] for f in FACTS.split(", ")])
    return facts.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def load_tokenizers(spark: SparkSession, folder: str | None = None, a: str = "byte_bpe_50k.json",
                    b: str = "piece_bpe_32k.model") -> Broadcast:
    """Broadcast the two vocabulary files, a few MB; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as f, open(os.path.join(folder, b), "rb") as g:
        return spark.sparkContext.broadcast((f.read(), g.read()))


@frees_shuffles
def aligned_tokens(docs: DataFrame, tokenizers: Broadcast, key: str = "doc_id", text: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the alignment of its tokens.

    Returns ``key``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that no other of the same b id outnumbers in the corpus),
    ``count_sum`` (corpus-wide count of each link, summed) and ``groups_sha256``
    (digest of the groups as text).  Texts that are null or empty, or that a
    tokenizer can't give back byte for byte, have no tokens and an empty
    ``groups_sha256``.  Repeated rows count as often as they occur.
    """
    ensure_local_checkpoint_dir(docs.sparkSession)
    aligned = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .mapInArrow(lambda batches: _blocks(batches, tokenizers, block_bytes), ALIGNED))
    aligned = materialize(aligned, "token-links")
    seen = materialize(aligned.where("pairs is not null").select("block", "pairs", "counts").mapInArrow(_distinct, "block long, pair long, n long"), "token-pairs")
    totals = seen.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = materialize(totals, "pair-counts")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # one row per vocabulary entry at most
    marked = totals.join(F.broadcast(most), "b").select("pair", "total", (F.col("total") == F.col("most")).cast("int").alias("best"))
    back = seen.select("block", "pair").join(marked, "pair")
    names = {"key": key, "groups": "groups_sha256"}
    return (aligned.drop("pairs", "counts").groupBy("block").cogroup(back.groupBy("block"))
            .applyInArrow(_summed, f"{FACTS}, n_best bigint, count_sum bigint").withColumnsRenamed(names)
            .select(key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
