"""Token alignment against a plain count of overlapping byte ranges.  All texts are made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shotwise.llm import alignment

ODD = [None, "", " ", "  a", "it's we'll 12a3½²", "日本語 текст 😀😀", "x<|endoftext|>y <s>", "a ▁ b", "a\n \nb\x00", "same text",
       "same text", "word " * 3000, "0" * 20000, " " * 9000, "ab" * 6000 + " end"]


def tokens(folder):
    """Both tokenizers as functions from text to ``[(id, bytes)]``."""
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def a(text):
        return [(i, bytes(letters[c] for c in known.id_to_token(i))) for i in known.encode(" " + text, add_special_tokens=False).ids]

    def b(text):
        own = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in own]

    return a, b


def expected(rows, folder):
    a_of, b_of = tokens(folder)
    facts, total = [], Counter()
    for key, text in rows:
        a, b = (a_of(text), b_of(text)) if text else ([], [])
        if b"".join(t for _, t in a) != b"".join(t for _, t in b) or (a and b"".join(t for _, t in a) != f" {text}".encode()):
            a, b = [], []
        ends_a, ends_b = (np.cumsum([0, *(len(t) for _, t in own)]).tolist() for own in (a, b))
        links, groups, i, j, own_a, own_b = [], [], 0, 0, [], []
        while i < len(a) and j < len(b):  # the two tokens that overlap from here on
            links.append((a[i][0], b[j][0]))
            own_a, own_b = own_a or [i], own_b or [j]
            low, end_a, end_b = min(ends_a[i + 1], ends_b[j + 1]), ends_a[i + 1], ends_b[j + 1]
            i, j = i + (end_a == low), j + (end_b == low)
            if end_a == end_b:
                groups.append(",".join(str(x) for x, _ in a[own_a[0] : i]) + "|" + ",".join(str(x) for x, _ in b[own_b[0] : j]))
                own_a, own_b = [], []
        total.update(links)
        facts.append((key, len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return sorted(((k, na, nb, len(g), len(x), sum(total[p] == most[p[1]] for p in x), sum(total[p] for p in x),
                    sha256(";".join(g).encode()).hexdigest() if g else "") for k, na, nb, g, x in facts), key=str)


def test_alignment_matches_overlaps(spark):
    draw = random.Random(4)
    words = ["the", "antidisestablishment", "naïve", "Straße", "über-", "x1", "\n\n", "  ", "don't", "…", "lorem", "Ipsum,", "ﬁ"]
    rows = [*enumerate(ODD), *((100 + i, " ".join(draw.choices(words, k=draw.randint(1, 80)))) for i in range(80)), (None, "no key"), (3, "again")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, block int, pair string")
    got = alignment.aligned_tokens(docs, alignment.load_tokenizers(spark), block_bytes=3000).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, os.environ["TOKENIZER_DIR"])
    assert alignment.aligned_tokens(docs.limit(0), alignment.load_tokenizers(spark)).count() == 0


def test_rows_stay_as_small_as_their_documents(spark):
    """However many documents share a block, none of the rows written in between holds the links of them all."""
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(concat('word', id % 7, ' '), 200) as text")
    rows = docs.coalesce(1).mapInArrow(lambda b, t=alignment.load_tokenizers(spark): alignment._blocks(b, t, 1 << 20), alignment.ALIGNED)
    assert rows.selectExpr("count(*)", "count(distinct block)", "max(length(links)) < 3000").first() == (400, 1, True)


def test_shared_cuts_are_the_common_ends():
    draw = np.random.default_rng(5)
    for _ in range(300):
        a, b = (np.append(np.flatnonzero(draw.random(60) < draw.random()), 60) for _ in range(2))
        middle = int(draw.integers(0, len(a)))
        i, j = alignment.shared_cuts(a, b, np.array([0, middle]), np.array([middle, len(a)]))
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
