"""Corpus operators against brute force, exact round trips and the laws they promise.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shotwise.llm import bpe, decontaminate, exact_dedup, language, near_dedup, packing, quality, repeats, sharding, warc

ODD = [None, "", " ", "  a", "a   b\n\n c \n d  ", "x<|endoftext|>y", "it's we'll 12a3½²", "日本語 текст 😀😀", "a\n \nb",
       "\x1c a \x1cb \x85 q\xa0z", "same text", "same text", "word " * 3000, "0" * 5000]
COLUMNS = "doc_id long, text string, score double, text_hash string"


def table(spark, texts, ids=None):
    """Documents with two extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in zip(ids or range(len(texts)), texts)], COLUMNS)


def prose(seed, words):
    draw = random.Random(seed)
    return [f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.randrange(400)}" for _ in range(words)]


def test_bpe_matches_the_tokenizers_library(spark):
    vocabulary = bpe.load_vocabulary(spark)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = table(spark, ODD).select("doc_id", "text", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for _, text, got, back in ids.select("doc_id", "text", "ids", bpe.decode(F.col("ids"), vocabulary)).collect():
        assert got == known.encode(text or "", add_special_tokens=False).ids
        assert back == (text or "")


def test_new_words_are_merged_side_by_side(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    merged_alone = []
    merge = bpe.Codec._merge
    monkeypatch.setattr(bpe.Codec, "_merge", lambda self, word: merged_alone.append(word) or merge(self, word))
    # Made up for the test: words that no vocabulary holds whole.
    texts = ["a thionered éantionpa, unshining. a-b (forest) 12x", None, "", "a  naïveté aaaaaaa\n日本語 thionered"]
    codec = bpe.Codec(definition)
    together = codec.encode_all(texts)
    assert set(merged_alone) <= {"a", " ", ",", "."}
    assert together == [*map(bpe.Codec(definition).encode, texts)]


def test_quality_learns_structure_and_scores_odd_texts(spark):
    good = [(" ".join(prose(i, 80)), 500.0, 1) for i in range(60)]
    bad = [("!! ".join(w.upper() for w in prose(i, 80)), 500.0, 0) for i in range(100, 130)]
    model = quality.train(good + bad)
    assert all(model.score(" ".join(prose(i, 60)), 400.0) > 0.7 for i in range(500, 510))
    assert all(model.score("!! ".join(prose(i, 60)).upper(), 400.0) < 0.3 for i in range(500, 510))
    scores = table(spark, ODD).select(quality.quality_score(model, F.col("text"), F.lit(None))).collect()
    assert all(0 <= s[0] <= 1 for s in scores)


def test_quality_learns_from_long_texts_and_once_from_a_repeated_key(spark):
    texts = [" ".join(prose(i, 6000)) if i % 2 else "!! ".join(prose(i, 6000)).upper() for i in range(40)]
    docs = spark.createDataFrame([(i, t, 500) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    copies = spark.range(5000).select(F.lit(0).cast("long").alias("doc_id"), F.lit("A!!").alias("text"), F.lit(3).cast("long").alias("n_chars"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = quality.fit(copies.unionAll(docs), labels)
    assert model.score(" ".join(prose(51, 6000)), 500.0) > 0.7 and model.score("!! ".join(prose(52, 6000)).upper(), 500.0) < 0.3


def test_factorisation_machine_equals_the_sum_over_pairs():
    model = quality.train([("a b c", 1.0, 1), ("d e", 2.0, 0)], epochs=3)
    i, x = quality.features("a b d", 3.0)
    pairs = sum(model.factors[i[a]] @ model.factors[i[b]] * x[a] * x[b] for a in range(len(i)) for b in range(a))
    assert model.raw(i, x) == pytest.approx(model.bias + model.weights[i] @ x + pairs)


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_shards_are_even_gapless_and_reproducible(spark, n):
    rows = spark.range(n).select(F.when(F.col("id") % 50 != 0, F.col("id")).alias("id"))
    got = [tuple(r) for r in sharding.shuffle_into_shards(rows, ["id"], 8).collect()]
    places = Counter(s for _, s, _ in got)
    assert len(got) == n and max(places.values(), default=0) - (min(places.values()) if len(places) == 8 else 0) <= 1
    assert sorted((s, k) for _, s, k in got) == sorted((s, k) for s in places for k in range(places[s]))
    again = sharding.shuffle_into_shards(rows.repartition(3), ["id"], 8).collect()
    assert sorted(map(str, got)) == sorted(str(tuple(r)) for r in again)


def test_repeated_strings_match_brute_force():
    draw = random.Random(1)
    for length in (3, 5):
        for _ in range(200):
            pieces = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 14))) for _ in range(draw.randint(1, 6))]
            count = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
            want = [[count[p[i : i + length]] > 1 for i in range(len(p) - length + 1)] for p in pieces]
            assert [m.tolist() for m in repeats.repeated_starts(pieces, length)] == want


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeated_passages_go_byte_by_byte(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    passage = " ".join(prose(1, 60))
    texts = [*ODD, "é" + passage + " one", "two " + passage + "ü", " ".join(prose(2, 90)), passage[:199], passage[40:260] + "x"]
    data, size = [(t or "").encode() for t in texts], repeats.LENGTH
    count = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    got = {r.doc_id: r for r in repeats.without_repeats(table(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = {j for i in range(len(d) - size + 1) if count[d[i : i + size]] > 1 for j in range(i, i + size)}
        assert bytes(got[k].kept) == bytes(b for j, b in enumerate(d) if j not in gone)
        assert sum(s.stop - s.start for s in got[k].spans) == len(gone)


def test_no_task_searches_all_surroundings_of_a_common_passage(spark, monkeypatch):
    search, limit = repeats._search, 100

    def bounded(block):
        assert block.num_rows <= limit
        return search(block)

    monkeypatch.setattr(repeats, "_search", bounded)
    monkeypatch.setattr(repeats, "CROWDED", 20)
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 10)
    passage = " ".join(prose(1, 60))
    texts = [" ".join(prose(2 * i, 40)) + passage + " ".join(prose(2 * i + 1, 40)) for i in range(10, 310)]
    size = repeats.LENGTH
    count = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for r in repeats.without_repeats(table(spark, texts)).collect():
        t = texts[r.doc_id]
        gone = {j for i in range(len(t) - size + 1) if count[t[i : i + size]] > 1 for j in range(i, i + size)}
        assert {j for s in r.spans for j in range(s.start, s.stop)} == gone


def test_near_copies_match_brute_force(spark):
    base, texts = prose(3, 300), [*ODD, "a b", "A  B", "a b c"]
    for k in range(40):  # a group of copies, each with some words changed
        words = list(base)
        for j in random.Random(k).sample(range(300), k % 9):
            words[j] = f"w{k}x{j}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode().lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(table(spark, texts), 3, 90).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_language_of_held_out_texts(spark):
    make = {"x": lambda i: " ".join(prose(i, 60)), "y": lambda i: " ".join(w[::-1] + "eau" for w in prose(i, 60))}
    rows = [(f(i), lang) for lang, f in make.items() for i in range(40)]
    learnt = language.learn_dictionaries(spark.createDataFrame([*rows, (None, "x"), ("abc", None)], "text string, lang string"))
    assert set(learnt) == {"x", "y"}
    assert all(language.classify(f(i), learnt)["lang"] == lang for lang, f in make.items() for i in range(100, 120))
    assert [language.classify(t, learnt)["lang"] for t in (None, "", "12 !", "½ ² Ⅷ ①")] == ["und"] * 4


def test_copies_of_one_text_leave_room_for_the_others_of_its_language(spark):
    texts = [" ".join(prose(i, 30)) for i in range(50)]
    copied = spark.range(40_000).select(F.lit(texts[0]).alias("text"))
    docs = copied.unionAll(spark.createDataFrame([(t,) for t in texts[1:]], "text string")).withColumn("lang", F.lit("x"))
    assert set(language.learn_dictionaries(docs)["x"].decode().split()) == {w for t in texts for w in t.split()}


def test_every_language_is_learnt(spark):
    texts = {f"l{k}": " ".join(f"{w}q{k}" for w in prose(k, 40)) for k in range(210)}
    learnt = language.learn_dictionaries(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))
    assert set(learnt) == set(texts)
    assert [x["lang"] for x in language.classify_all(list(texts.values()), learnt)] == list(texts)


def test_a_shared_opening_does_not_fill_the_dictionary(spark):
    opening, own = " ".join(["opening"] * 200), [" ".join(prose(i, 1000)) for i in range(30)]
    docs = spark.createDataFrame([(f"{opening} {t}", "x") for t in own], "text string, lang string")
    words = language.learn_dictionaries(docs)["x"].decode().split()
    assert words.count("opening") < len(words) / 2


def test_exact_copies(spark):
    texts = [*ODD, " a", "same\n\ttext", "word " * 3000 + "end", None]
    plain = [re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    for r in exact_dedup.exact_copies(table(spark, texts)).collect():
        own = plain[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (plain.index(own), plain.count(own), plain.index(own) == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_filters_keep_columns_and_drop_repeated_rows(spark):
    docs = table(spark, ["a", "a", "b", "b", "c"], [1, 1, None, None, 3])
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["a", "b", "c"]
    assert near_dedup.without_near_copies(docs).count() == 3


def test_filters_and_fitting_ignore_clashing_columns(spark):
    names = ["_hash", "_kept", "_y", "_key", "count", "key", "n", "quality"]
    docs = table(spark, ["a b", "a b", "c", None], [1, 1, 2, 3]).withColumns({c: F.lit("x") for c in names})
    for kept in (exact_dedup.without_copies(docs), near_dedup.without_near_copies(docs)):
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert 0 <= quality.fit(docs.withColumn("n_chars", F.lit(3)), labels).score("a b", 3.0) <= 1
    assert near_dedup.near_copies(docs).columns == ["doc_id", "n_shingles", "component_id", "text_hash"]


def test_chunks_make_up_the_text(spark):
    text = " ".join(prose(5, 5000)) + "é" * 9000
    got = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks(F.col("t"))).first()[0]
    assert "".join(got) == text and len(got) > 10


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [" ".join(prose(i, 12 + i)) for i in range(20)]
    texts = [*ODD, *(" ".join(prose(100 + i, 2000)) + " " + x.upper() + ". " + " ".join(prose(200 + i, 50)) for i, x in enumerate(items))]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    got = decontaminate.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(len(ODD) + i, i) for i in range(20)]
    assert decontaminate.without_leaks(table(spark, texts), benchmark).count() == len(ODD)


def test_packed_rows_hold_every_token_once(spark):
    rows = packing.pack_documents(table(spark, [*ODD, " ".join(prose(1, 3000))]), length=64).collect()
    found = {}
    for r in rows:
        assert len(r.ids) == 128 and r.cumulative_lengths[-1] == r.n_tokens <= 64
        for s, a, b in zip(r.segments, r.cumulative_lengths, r.cumulative_lengths[1:]):
            found[s.doc_id, s.first_token] = bytes(r.ids[2 * a : 2 * b])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encode = packing.Tokenizer(f.read()).encode
    for k, text in enumerate([*ODD, " ".join(prose(1, 3000))]):
        whole = b"".join(ids for (doc, _), ids in sorted(found.items()) if doc == k)
        assert whole == encode(text) + (50256).to_bytes(2, "little")


def test_very_long_words_are_packed_like_others():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        tokenizer = packing.Tokenizer(f.read())
    for word in ("q" * 60_000 + "1" * 9, "ab" * 30_000 + "!?", "x" + "é" * 60_000):
        assert tokenizer.encode("a " + word) == tokenizer.encode("a") + np.array(tokenizer.coding.encode_ordinary(" " + word), "<u2").tobytes()
    assert len(tokenizer.encode("q" * 1_000_000)) > 100_000


def test_best_fit_places_each_piece_in_the_fullest_row():
    draw = random.Random(2)
    for _ in range(100):
        sizes, free, want = [draw.randint(1, 20) for _ in range(draw.randint(0, 40))], [], []
        for s in sorted(sizes, reverse=True):
            fits = [f for f in free if f >= s]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else 20) - s)
        want = sorted(20 - f for f in free)
        assert sorted(sum(sizes[i] for i in row) for row in packing.best_fit(sizes, 20)) == want


def test_audit_finds_exactly_the_damage(spark):
    pages = [(i, f"record {i} " * 50) for i in range(500)] + [(None, "no id"), (7, "same id again")]
    damaged = [(i, t.upper() if i == 5 else t) for i, t in pages if i != 9] + [(1000, "new")]
    make = lambda rows: spark.createDataFrame(rows, "id long, html string").select("id", warc.response_record(F.lit("u"), F.col("html"), F.col("id")).alias("record"))
    assert {(r.id, r.status) for r in warc.audit(make(pages), make(damaged), "id", "record").collect()} == {
        (5, "changed"), (9, "missing"), (1000, "extra")}
    assert warc.audit(make(pages), make(pages), "id", "record").count() == 0


def test_empty_tables(spark):
    none = table(spark, [])
    for result in (exact_dedup.exact_copies(none), near_dedup.near_copies(none), repeats.without_repeats(none),
                   packing.pack_documents(none), decontaminate.find_leaks(none, none.withColumnRenamed("doc_id", "item_id"))):
        assert result.count() == 0
