"""Hashed word shingles of many texts at once, for use inside Arrow functions."""

from __future__ import annotations

import numpy as np
import xxhash

from shotwise.llm.caches import WordCache, keep_only

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                        0xFF51AFD7ED558CCD, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], "u8")


_hashes = WordCache(xxhash.xxh3_64_digest)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs get unrelated outputs (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(text: str | None, table: bytes = LOWER) -> list[bytes]:
    """Words of a text in UTF-8, split at ASCII white space, bytes replaced by ``table`` (A-Z in lower case)."""
    return text.encode("utf-8").translate(table).split() if text else []


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, in text order; a shorter text is one run, an empty one none."""
    keep_only(_hashes)
    hashed = np.frombuffer(b"".join(map(_hashes.__getitem__, words)), "u8")
    n = len(words) - width + 1
    if n < 1:
        width, n = len(words), min(1, len(words))
    if not n:
        return hashed
    total = np.full(n, width, "u8")
    for i in range(width):
        total = mixed(total + hashed[i : i + n] * MULTIPLIERS[i % len(MULTIPLIERS)])
    return total
