"""Pack tokenised documents into fixed-length training sequences.

Each row of the result is one row of a packed id matrix: token ids as unsigned
16-bit numbers in little-endian order, the cumulative lengths of its segments,
and for each segment where it comes from, so that positions restart there.
Overlong documents are split without loss.  Pieces are placed by best fit,
longest first; a segment tree over the free capacities finds the fullest row
that still takes a piece.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shotwise.llm.bpe import WORD_PATTERN, split_before_words
from shotwise.llm.caches import WordCache

SCHEMA = ("ids binary, n_tokens int, cumulative_lengths array<int>, "
          "segments array<struct<doc_id: bigint, first_token: bigint>>")
END = 50256
LONG_WORD = 50_000

_tokenizers: dict[int, Tokenizer] = {}


class Tokenizer:
    """Whole texts to 16-bit ids, by a ``tiktoken`` rank file with fewer than 65,536 tokens."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens={})
        self.after_space = WordCache(lambda word: self._ids(" " + word))

    def _ids(self, text: str) -> bytes:
        if len(text) < LONG_WORD:
            return np.array(self.coding.encode_ordinary(text), "<u2").tobytes()
        # The library's own split runs out of stack on very long words.
        pieces = regex.findall(WORD_PATTERN, text)
        return b"".join([np.array(self.coding._encode_single_piece(p), "<u2").tobytes() for p in pieces])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        words = split_before_words(text)
        return self._ids(words[0]) + b"".join(map(self.after_space.__getitem__, words[1:]))


class FreeCapacities:
    """Open rows by free capacity, with a segment tree that finds the least capacity that is enough."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.tree = bytearray(2 * self.size)  # whether a row lies below the node
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        node = capacity + self.size
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(capacity, row)`` of the fullest row with room for ``needed``."""
        node = needed + self.size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):  # up, until something lies to the right
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.size
        row = self.rows[capacity].pop()
        if not self.rows[capacity]:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return capacity, row


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of the pieces in each row of at most ``length`` tokens, by best fit in decreasing order."""
    free, rows = FreeCapacities(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity, row = free.take(sizes[i]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if capacity > sizes[i]:
            free.add(capacity - sizes[i], row)
    return rows


def pack(tokens: list[tuple[int | None, bytes]], length: int) -> Iterator[dict]:
    """Rows of ``length`` ids that hold every token of every ``(key, 16-bit ids)``, padded with the end mark."""
    width = 2 * length
    pieces = [(key, at, ids[at : at + width]) for key, ids in tokens for at in range(0, len(ids), width)]
    padding = np.full(length, END, "<u2").tobytes()
    for row in best_fit([len(p) // 2 for *_, p in pieces], length):
        ids = b"".join(pieces[i][2] for i in row)
        yield {"ids": ids + padding[len(ids) :], "n_tokens": len(ids) // 2,
               "cumulative_lengths": [0, *np.cumsum([len(pieces[i][2]) // 2 for i in row]).tolist()],
               "segments": [{"doc_id": pieces[i][0], "first_token": pieces[i][1] // 2} for i in row]}


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 2048,
                   ranks_path: str | None = None) -> DataFrame:
    """Tokenise whole texts, end each with the end mark, and pack them into rows of ``length`` ids.

    Columns: ``ids`` (binary), ``n_tokens`` (without padding),
    ``cumulative_lengths`` (from 0) and ``segments`` (``doc_id`` and the number
    of the segment's first token in its document; positions restart at each).
    Documents are packed with those of the same Arrow batch, so nothing is
    shuffled.  A null or empty text is a lone end mark.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END], "<u2").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (name := hash(ranks.value)) not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[name] = Tokenizer(ranks.value)
        encode = _tokenizers[name].encode
        kind = pa.schema([("ids", pa.binary()), ("n_tokens", pa.int32()), ("cumulative_lengths", pa.list_(pa.int32())),
                          ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64())])))])
        for batch in batches:
            tokens = [(k.as_py(), encode(t.as_py()) + end) for k, t in zip(batch.column(0), batch.column(1))]
            rows = list(pack(tokens, length))
            for at in range(0, len(rows), 2000):
                yield pa.RecordBatch.from_pylist(rows[at : at + 2000], schema=kind)

    return docs.select(F.col(key).cast("long"), text).mapInArrow(packed, SCHEMA)
