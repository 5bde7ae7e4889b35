"""The grouped prefix join alone, on sets made up for the test that nothing has joined before."""

import random

import pytest
from pyspark.sql import functions as F

from shotwise.llm import near_dedup


def apart(spark, sets):
    """The sets as a table, and each in a part of its own."""
    rows = [(i, sorted(s), len(s), [0] * (near_dedup.BITS // 64)) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "id long, hashes array<long>, n int, bits array<long>")
    part = F.struct(F.lit(1).cast("long").alias("members"), F.col("id").alias("component")).alias("part")
    return table.select("id", "hashes"), table.select("id", "n", "bits", part)


def links(sets, percent):
    return {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) * 100 >= len(a | b) * percent}


@pytest.mark.parametrize("percent", [80, 90])
def test_every_link_is_found(spark, percent):
    draw, sets = random.Random(percent), []
    for size in (1, 2, 5, 9, 10, 40, 100):
        base = draw.sample(range(10_000), size)
        for k in range(14):  # changed, shortened and lengthened versions on both sides of the threshold
            kept = set(draw.sample(base, size - draw.randint(0, size // 6)))
            sets.append(kept | {draw.randrange(30) - 50 for _ in range(draw.randint(0, size // 6))})
    table, placed = apart(spark, sets)
    groups = near_dedup._groups(table, placed, percent)
    pairs = near_dedup._members(near_dedup._group_pairs(groups, percent), groups, placed, percent)
    found = {(r.a, r.b) for r in near_dedup._verified(pairs, table, percent).collect()}
    assert found == links(sets, percent) and found


def test_texts_of_one_template_do_not_meet(spark):
    template = set(range(170))
    sets = [template | {1000 * (k + 1) + i for i in range(30)} for k in range(500)]  # 74 % alike
    table, placed = apart(spark, sets)
    assert near_dedup._group_pairs(near_dedup._groups(table, placed, 80), 80).count() == 0
