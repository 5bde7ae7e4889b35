"""Removal of repeated lines against a plain walk through the documents.  All texts are made up for the tests."""

import random

import pytest

from shotwise.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows):
    """Number of lines, of dropped lines, and the text left, for rows of key and text."""
    owner = {}
    for key, text in rows:
        for line in (text or "").split("\n"):
            k = key_of(line)
            if len(k) >= 10 and (k not in owner or owner[k] is None or (key is not None and key < owner[k])):
                owner[k] = key
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or owner[key_of(x)] == key]
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("runs_per_level", [4, 2])
def test_lines_match_a_plain_walk(spark, monkeypatch, runs_per_level):
    monkeypatch.setattr(line_dedup, "RUNS_PER_LEVEL", runs_per_level)
    draw = random.Random(3)
    pool = ["The same footer line", " the same FOOTER line\r", "É est une ligne", "é est une ligne", "123456789", "1234567890",
            "short", "", "\xa0 padded with other space", "日本語の十文字以上の行です", "x" * 5000]
    rows = [(i, "\n".join(draw.choice([*pool, f"line of its own {i}"]) for _ in range(draw.randint(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (None, "the same footer line\nnobody else has this"), (None, "nobody else has this"),
             rows[7], (8, "another text under a key\nthe same footer line"), (-5, "the same footer line\nthe same footer line")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, i int, a string")
    got = [tuple(r) for r in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == expected(rows)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_join_without_another_shuffle(spark):
    runs = line_dedup.SortedRuns(spark)
    runs.add(spark.range(100).selectExpr("id a", "id b", "id owner"))
    runs.add(spark.range(50, 150).selectExpr("id a", "id b", "id + 1000 owner"))
    assert sorted(r.owner for r in runs.first_owners().collect()) == [*range(100), *range(1100, 1150)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = spark.range(9).selectExpr("id a", "id b", "id owner").groupBy("a", "b").agg({"owner": "min"})
        plan = new.join(spark.table(runs.levels[0][0]), ["a", "b"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    runs.close()
