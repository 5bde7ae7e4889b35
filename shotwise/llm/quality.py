"""Text quality classifier: a factorisation machine over words, structure and metadata.

A document becomes a sparse vector of hashed words, structure statistics (line
lengths, repeated lines and words, kinds of characters) and the numbers that
came with it.  Besides a weight each feature has a short latent vector, and
pairs of features interact by the product of theirs; the sum over all pairs is
had in linear time as half of (square of the sum - sum of the squares).

The model is fitted on a bounded sample of labelled rows, has a fixed size, and
scores whole texts inside an Arrow function.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotwise.llm.caches import WordCache, keep_only

WORD_BUCKETS = 1 << 14
STATISTICS = 14
FACTORS = 8
# Rows of the byte-class table: upper-case, lower-case, digits, white space, punctuation, other bytes.
BYTE_CLASSES = np.zeros((256, 6), "f8")
for _b in range(256):
    _c = chr(_b)
    BYTE_CLASSES[_b, 5 if _b > 127 else 0 if _c.isupper() else 1 if _c.islower() else 2 if _c.isdigit()
                 else 3 if _c.isspace() else 4] = 1


_buckets = WordCache(lambda word: zlib.crc32(word) % WORD_BUCKETS)


def statistics(data: bytes, words: list[bytes], metadata: list[float]) -> list[float]:
    """Numbers of about unit size that describe how a text is built."""
    lines = [x for x in data.split(b"\n") if x.strip()]
    kinds = (np.bincount(np.frombuffer(data, "u1"), minlength=256) @ BYTE_CLASSES) / max(1, len(data))
    n = max(1, len(words))
    return [
        *(4 * kinds), np.log1p(len(data)) / 8, np.log1p(len(lines)) / 4, len(set(lines)) / max(1, len(lines)),
        len(set(words)) / n, sum(map(len, words)) / n / 8, len(data) / max(1, len(lines)) / 1000 if len(lines) > 1 else 0,
        float(not words), *[np.log1p(max(0.0, m)) / 8 for m in metadata],
    ]


def features(text: str | None, metadata: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values; words come first, statistics after them.  Null counts as an empty text or 0."""
    data = (text or "").encode("utf-8")
    words = data.split()
    keep_only(_buckets)
    stats = np.minimum(statistics(data, words, [metadata or 0.0]), 8)
    buckets, counts = np.unique(np.fromiter(map(_buckets.__getitem__, words), "i4", len(words)), return_counts=True)
    values = np.sqrt(counts / max(1, len(words)))
    return np.concatenate([buckets, WORD_BUCKETS + np.arange(STATISTICS)]), np.concatenate([values, stats])


@dataclass(frozen=True)
class FactorisationMachine:
    """``bias + w.x + sum over pairs i < j of <v_i, v_j> x_i x_j``, squashed to 0..1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = self.factors[index] * value[:, None]
        total = scaled.sum(axis=0)
        return self.bias + self.weights[index] @ value + 0.5 * float(total @ total - (scaled * scaled).sum())

    def score(self, text: str | None, metadata: float | None = None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(*features(text, metadata)), -30, 30))))


def train(rows: list[tuple[str | None, float | None, int]], epochs: int = 12, rate: float = 0.1,
          seed: int = 0) -> FactorisationMachine:
    """Fit to texts with their metadata and class; see ``train_vectors``."""
    return train_vectors([(*features(text, m), int(y)) for text, m, y in rows], epochs, rate, seed)


def train_vectors(vectors: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 0.1,
                  seed: int = 0) -> FactorisationMachine:
    """Fit by AdaGrad on log loss; without rows every score is 0.5.  Both classes weigh alike."""
    size, draw = WORD_BUCKETS + STATISTICS, np.random.default_rng(seed)
    w, v, b = np.zeros(size), draw.normal(0, 0.01, (size, FACTORS)), 0.0
    gw, gv, gb = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    share = np.bincount([y for *_, y in vectors], minlength=2) / max(1, len(vectors))
    for _ in range(epochs):
        for k in draw.permutation(len(vectors)):
            i, x, y = vectors[k]
            model = FactorisationMachine(b, w, v)
            error = (1 / (1 + np.exp(-np.clip(model.raw(i, x), -30, 30))) - y) * 0.5 / share[y]
            vx = v[i] * x[:, None]
            dw = error * x + 1e-5 * w[i]
            dv = error * (x[:, None] * vx.sum(axis=0) - vx * x[:, None]) + 1e-4 * v[i]
            gw[i] += dw * dw
            gv[i] += dv * dv
            gb += error * error
            w[i] -= rate * dw / np.sqrt(gw[i])
            v[i] -= rate * dv / np.sqrt(gv[i])
            b -= rate * error / np.sqrt(gb)
    return FactorisationMachine(b, w, v)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        metadata: str = "n_chars", max_rows: int = 3000) -> FactorisationMachine:
    """Learn ``label`` (0 or 1) from at most ``max_rows`` labelled documents, the same ones each time.

    Rows without key, label or text are left out, and of rows that share a key
    one is used.  Texts of any length count whole: they become feature vectors
    of at most 100 kB where they lie, and only these are collected.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_y"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))

    @F.arrow_udf("struct<index: binary, value: binary>")
    def vector(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        found = [features(t.as_py(), m.as_py()) for t, m in zip(texts, numbers)]
        return pa.array([{"index": i.astype("i2").tobytes(), "value": x.astype("f4").tobytes()} for i, x in found],
                        pa.struct([("index", pa.binary()), ("value", pa.binary())]))

    one = F.min(F.struct(F.xxhash64(text).alias("h"), F.col(metadata).cast("double").alias("m"), F.col(text).alias("t"))).alias("one")
    sample = (docs.select(key, text, metadata).where(F.col(text).isNotNull()).join(F.broadcast(chosen), key).groupBy(key, "_y").agg(one)
              .select(F.col(key).alias("key"), "_y", vector(F.col("one.t"), F.col("one.m")).alias("v")).collect())
    return train_vectors([(np.frombuffer(r["v"]["index"], "i2"), np.frombuffer(r["v"]["value"], "f4"), int(r["_y"]))
                          for r in sorted(sample, key=lambda r: r["key"])])


def quality_score(model: FactorisationMachine, text: Column, metadata: Column) -> Column:
    """Probability that the text is good, from 0 to 1; null texts count as empty."""
    shared = FactorisationMachine(model.bias, model.weights.astype("f4"), model.factors.astype("f4"))

    @F.arrow_udf("double")
    def score(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([shared.score(t.as_py(), m.as_py()) for t, m in zip(texts, numbers)], pa.float64())

    return score(text, metadata.cast("double"))
