"""Language identification by compression.

Each language has a raw-content dictionary of its own text.  A text compresses
best with the dictionary of its language, because the dictionary holds its
frequent words and endings; the smallest result names the language.  Where the
two smallest results lie close together the decision is marked as rejected.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVEL = 5
BLOCK = 1 << 15
MIN_MARGIN = 0.01
# Dictionaries held ready at once; texts meet further ones in later passes.
AT_ONCE = 200
RESULT = "struct<lang: string, score: double, accepted: boolean>"

_compressors: dict[int, list] = {}


def learn_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", pieces: int = 100,
                       piece_chars: int = 1000) -> dict[str, bytes]:
    """A dictionary per language from at most ``pieces`` texts of it, ``piece_chars`` characters of each.

    The characters come from a place that depends on the text's hash, so that
    an opening common to many texts doesn't fill the dictionary.

    Texts are drawn by their hash, the same ones each time, and equal texts
    count once, also for the share that is drawn.  Their words are mixed, so that a passage quoted in several
    languages can't match as a whole.  Rows without text or language are left
    out.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    known = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    counts = known.select("lang", "h").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    first = 1 + F.pmod(F.xxhash64("h", F.lit(1)), F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1).cast("int")
    drawn = (known.join(F.broadcast(counts), "lang").where(F.pmod("h", F.lit(1 << 20)) < 8 * pieces / F.col("n") * (1 << 20))
             .select("lang", "h", F.substring("text", first, F.lit(piece_chars)).alias("piece")).dropDuplicates(["lang", "h"]))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("h"), "h"))
    rows = drawn.withColumn("rank", rank).where(F.col("rank") <= pieces).collect()
    words: dict[str, list[str]] = {lang: [] for lang in sorted({r["lang"] for r in rows})}
    for r in sorted(rows, key=lambda r: r["rank"]):
        words[r["lang"]] += r["piece"].lower().split()
    for own in words.values():
        Random(0).shuffle(own)
    return {lang: " ".join(own).encode() for lang, own in words.items()}


def _for(dictionaries: dict[str, bytes]) -> list:
    key = hash(tuple(dictionaries.items()))
    if key not in _compressors:
        _compressors.clear()
        _compressors[key] = []
        for lang, content in dictionaries.items():
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=LEVEL)
            _compressors[key].append((lang, zstandard.ZstdCompressor(
                dict_data=trained, write_checksum=False, write_content_size=False, write_dict_id=False).compress))
    return _compressors[key]


def classify_all(texts: list[str | None], dictionaries: dict[str, bytes]) -> list[dict]:
    """For each text the language whose dictionary compresses it best; ``und`` without letters or dictionaries."""
    best: list[list] = [[] for _ in texts]
    names = list(dictionaries)
    for k in range(0, len(names), AT_ONCE):
        compressors = _for({lang: dictionaries[lang] for lang in names[k : k + AT_ONCE]})
        for own, text in zip(best, texts):
            if text and any(map(str.isalpha, text)):
                data = text.lower().encode("utf-8")
                blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
                own[:] = sorted([*own, *((sum(len(compress(b)) for b in blocks), lang) for lang, compress in compressors)])[:2]
    out = []
    for sizes in best:
        if not sizes:
            out.append({"lang": "und", "score": 0.0, "accepted": False})
            continue
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        out.append({"lang": sizes[0][1], "score": margin / (margin + MIN_MARGIN), "accepted": margin >= MIN_MARGIN})
    return out


def classify(text: str | None, dictionaries: dict[str, bytes]) -> dict:
    """The language of one text."""
    return classify_all([text], dictionaries)[0]


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang``, ``score`` (0 to 1, 0.5 at the margin that is just accepted) and ``accepted`` of a text."""

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
        return pa.array(classify_all(texts.to_pylist(), dictionaries), kind)

    return identify(text)
