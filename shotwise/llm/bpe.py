"""Byte-level BPE encoding and decoding as Spark column expressions.

``encode`` turns text into token ids and ``decode`` turns ids back into text.
The merges run over a doubly linked list of symbols with a priority queue of
merge ranks: the best-ranked neighbouring pair is joined first, and queue
entries whose pair has changed since are skipped.  Tasks keep the ids of words
they have met, so each frequent word is merged once per worker.  The new words
of many texts are merged side by side, as rows of one array.

The vocabulary is a ``tokenizers`` JSON file of the byte-level BPE kind.  It is
read where the query is built and travels to the tasks as one broadcast value
of fixed size.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shotwise.llm.caches import LONGEST, WordCache, keep_only

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space before white space or the end belongs to a longer run of white space.
SPACE_IN_RUN = re.compile(r" (?:\s|\Z)")
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# One of these after a letter is always a word of its own.
END_MARKS = frozenset(".,;:!?")

# The new words of so many characters of text are merged at once; they fit into a word cache.
LEARN_AT_ONCE = 2_000_000

_codecs: dict[int, Codec] = {}


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def split_before_words(text: str) -> list[str]:
    """Cut at each space that a word follows, where words never run on; the spaces are left out."""
    return SPACE_BEFORE_WORD.split(text) if SPACE_IN_RUN.search(text) else text.split(" ")


class Codec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols = byte_symbols()
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.text_of = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            self.text_of[i] = bytes(symbols[c] for c in token)
        for token, i in special.items():
            self.text_of[i] = token.encode()
        self.byte_ids = [0] * 256
        for c, b in symbols.items():
            self.byte_ids[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {vocab[left] << 32 | vocab[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocab[left + right] for left, right in pairs]
        self.pair_keys = np.array(sorted(self.ranks), "i8")
        self.pair_ranks = np.array([self.ranks[k] for k in self.pair_keys.tolist()], "i4")
        self.special = {t: np.int32(i).tobytes() for t, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.split_words = regex.compile(WORD_PATTERN).findall
        self.words = WordCache(self._merge)
        self.after_space = WordCache(self._encode_after_space)

    def _encode_words(self, text: str) -> bytes:
        return b"".join([self.words[w] for w in self.split_words(text)])

    def _encode_after_space(self, word: str) -> bytes:
        if word.isalpha():
            return self.words[" " + word]
        if word[-1:] in END_MARKS and word[:-1].isalpha():
            return self.words[" " + word[:-1]] + self.words[word[-1]]
        return self._encode_words(" " + word)

    def _merge(self, word: str) -> bytes:
        """Merge the bytes of one word, best rank first, leftmost first among equals."""
        ids = [self.byte_ids[b] for b in word.encode("utf-8")]
        end, rank_of, merged = len(ids), self.ranks.get, self.merged
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(r, i) for i in range(end - 1) if (r := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if j == end or ids[i] < 0 or rank_of(ids[i] << 32 | ids[j]) != rank:
                continue  # stale: one of the two has been merged since
            ids[i], ids[j] = merged[rank], -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (r := rank_of(ids[i] << 32 | ids[k])) is not None:
                    heapq.heappush(queue, (r, i))
            if (h := before[i]) >= 0 and (r := rank_of(ids[h] << 32 | ids[i])) is not None:
                heapq.heappush(queue, (r, h))
        return array("i", [i for i in ids if i >= 0]).tobytes()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; one past the last rank for pairs that don't merge."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == pairs, self.pair_ranks[at], len(self.merged))

    def _merge_rows(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words of equally many bytes with their ids, as :meth:`_merge` finds them.

        Each step joins the best pair of every row, so that all rows stay equally long.
        """
        merged, none = np.array(self.merged, "i8"), len(self.merged)
        ids = np.array(self.byte_ids, "i8")[np.frombuffer("".join(words).encode(), "u1")].reshape(len(words), -1)
        at, ranks = np.arange(len(words)), np.full(ids.shape, none)  # nothing follows the last symbol
        ranks[:, :-1] = self._ranks_of(ids[:, :-1], ids[:, 1:])
        while len(at):
            width, best, lowest = ids.shape[1], ranks.argmin(1), ranks.min(1)
            ended = lowest == none
            found = ids[ended].astype("i4").tobytes()
            yield from zip(map(words.__getitem__, at[ended].tolist()), (found[i:i + 4 * width] for i in range(0, len(found), 4 * width)))
            at, ids, ranks, best, lowest = (a[~ended] for a in (at, ids, ranks, best, lowest))
            rows, places = np.arange(len(at)), np.arange(width)
            ids[rows, best] = merged[lowest]
            ids = ids[places != best[:, None] + 1].reshape(len(at), width - 1)
            ranks = ranks[places != best[:, None]].reshape(len(at), width - 1)
            for left in (best - 1, best):
                paired = (left >= 0) & (left < width - 2)
                row, i = rows[paired], left[paired]
                ranks[row, i] = self._ranks_of(ids[row, i], ids[row, i + 1])

    def learn(self, texts: list[str]) -> None:
        """Keep the ids of the words that ``texts`` bring new after a space."""
        met = {w for t in texts for w in t.split(" ") if len(w) < LONGEST}.difference(self.after_space, self.after_space.old)
        plain = {w for w in met if w.isalpha()}
        marked = {w for w in met if w[-1:] in END_MARKS and w[:-1].isalpha()}
        words = {" " + w for w in plain}.union([" " + w[:-1] for w in marked], *[self.split_words(" " + w) for w in met - plain - marked])
        by_length = defaultdict(list)
        for word in words.difference(self.words, self.words.old):
            by_length[len(word.encode())].append(word)
        for alike in by_length.values():
            self.words.keep(dict(self._merge_rows(alike)))
        self.after_space.keep({w: self.words[" " + w] for w in plain})
        self.after_space.keep({w: self.words[" " + w[:-1]] + self.words[w[-1]] for w in marked})

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """:meth:`encode` of many texts."""
        encoded, first, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= LEARN_AT_ONCE or end == len(texts):
                if size < 2 * LEARN_AT_ONCE:  # the words of a much longer text may not fit
                    self.learn([t for t in texts[first:end] if t])
                encoded += map(self.encode, texts[first:end])
                first, size = end, 0
        return encoded

    def encode_plain(self, text: str) -> bytes:
        """Token ids as int32 bytes; the strings of special tokens are plain text."""
        words = split_before_words(text)
        return self._encode_words(words[0]) + b"".join(map(self.after_space.__getitem__, words[1:]))

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as int32 bytes; special tokens in the text keep their ids."""
        if not text:
            return b""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.encode_plain(text)
        parts = self.special_pattern.split(text)
        return b"".join(self.special.get(p) or self.encode_plain(p) for p in parts if p)

    def decode(self, ids) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")


def _codec(definition: Broadcast) -> Codec:
    """The worker's codec; it stays in memory from one task to the next."""
    key = hash(definition.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(definition.value)
    return _codecs[key]


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file; ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """``array<int>`` of the token ids of the whole text; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        keep_only(codec.words, codec.after_space)
        encoded = codec.encode_all(texts.to_pylist())
        ends = np.fromiter(accumulate(len(e) // 4 for e in encoded), "i4", len(encoded))
        ids = pa.array(np.frombuffer(b"".join(encoded), "i4"))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(1, "i4"), ends])), ids)

    return ids_of(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The text of an ``array<int>`` of token ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        return pa.array([codec.decode(a.values.to_numpy().tolist()) if a.is_valid else "" for a in arrays], pa.string())

    return text_of(ids)
