"""The Merkle manifest against a plain recomputation of every tree.  All rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shotwise.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fold(leaves, at):
    """Root of the leaves and, level by level, the digests before and after the way up from ``at``."""
    steps = []
    while len(leaves) > 1:
        run = at // 16 * 16
        steps.append(("".join(leaves[run:at]), "".join(leaves[at + 1 : run + 16])))
        leaves, at = [digest(*leaves[i : i + 16]) for i in range(0, len(leaves), 16)], at // 16
    return leaves[0], steps


def expected(rows):
    """``{(key, leaf, found): [...]}`` for rows of group, key, leaf and found digest."""
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    subroots = [fold([r[2] for r in groups[g]], 0)[0] for g in names]
    out = []
    for place, g in enumerate(names):
        root, above = fold(subroots, place)
        for i, (_, key, leaf, found) in enumerate(groups[g]):
            subroot, steps = fold([r[2] for r in groups[g]], i)
            top = found
            for before, after in steps + above:
                top = digest(before, top, after)
            out.append((key, leaf, subroot, root, digest(*(b + a for b, a in steps + above)), top, top == root))
    return sorted(out, key=str)


def test_versions_share_all_nodes_but_the_ancestors():
    tree = manifest.grown([digest(str(i)) for i in range(300)], 3)
    new = manifest.version(tree, 3, 17, "x")
    assert [a is b for a, b in zip(tree.children[0].children, new.children[0].children)] == [i != 1 for i in range(16)]
    assert tree.children[1] is new.children[1] and new.digest != tree.digest
    assert manifest.version(new, 3, 17, digest("17")).digest == tree.digest


@pytest.mark.parametrize("block_levels", [3, 1])
def test_manifest_matches_plain_trees(spark, block_levels):
    draw = random.Random(block_levels)
    groups = ["big"] * 600 + [None] * 17 + [""] * 16 + ["é", "z"] + [f"g{i}" for i in range(20)]
    rows = []
    for i, g in enumerate(groups):
        leaf = digest(str(i // 2 if i > 590 else i))
        rows.append((g, None if i % 97 == 0 else draw.randrange(10**6), leaf, digest("changed", leaf) if i % 5 == 0 else leaf))
    rows += [rows[3]] * 2
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "source string, id long, leaf string, found string, tree string")
    assert sorted((tuple(r) for r in manifest.audited(docs, "source", "id", "leaf", "found", block_levels).collect()), key=str) == expected(rows)


def test_a_single_row_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, 1, "a", "a")], "source string, id long, leaf string, found string")
    assert [tuple(r) for r in manifest.audited(docs, "source", "id", "leaf", "found").collect()] == [(1, "a", "a", "a", digest(), "a", True)]
    assert manifest.audited(docs.limit(0), "source", "id", "leaf", "found").count() == 0


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("é", None)], "x string, y string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest("-", "2:ab"), digest("0:", "2:ab"), digest("1:a", "1:b"), digest("2:é", "-")]
