"""A Merkle manifest of a dataset, and what altered rows make of it.

Each row is a leaf.  The leaves of one group, in order, form a tree with up to
``FAN_OUT`` children a node; the roots of the groups form the tree of the whole
dataset.  A row's proof is the digests of its siblings on the way up, and from
these and the row as it is found today its root is folded again: it equals the
manifest's root only if the row is as it was.

Trees are persistent.  A leaf that has changed makes a new version of its
block, an aligned subtree of ``LEVELS`` levels, which copies the leaf's ancestors
and shares all other nodes.  Blocks are spread over the cluster however large a
group is, and every version goes on through the levels above its block.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotwise.session import ensure_local_checkpoint_dir, frees_shuffles, materialize

FAN_OUT = 16
LEVELS = 3
NODES = "tree string, at long, of long, digest string"
STEPS = "path array<struct<before: string, after: string>>"
PATHS = f"tree string, at long, {STEPS}, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; nulls differ from empty texts."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(sha256("".join([c.digest for c in children]).encode()).hexdigest(), children)


def height(leaves: int) -> int:
    """Levels of inner nodes above so many leaves; a single leaf has none."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def grown(digests: list[str], levels: int) -> Node:
    """The tree of these leaves; a node with a single child is hashed too."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i : i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)]
    return nodes[0]


def version(tree: Node, levels: int, at: int, digest: str) -> Node:
    """The tree with another leaf at ``at``: its ancestors are copied, all other nodes are shared."""
    if not levels:
        return Node(digest)
    child, rest = divmod(at, FAN_OUT ** (levels - 1))
    own = tree.children
    return parent((*own[:child], version(own[child], levels - 1, rest, digest), *own[child + 1 :]))


def siblings(tree: Node, levels: int, at: int) -> list[tuple[str, str]]:
    """Digests before and after the way from leaf ``at`` to the root, lowest level first."""
    steps = []
    for level in reversed(range(levels)):
        child, at = divmod(at, FAN_OUT**level)
        own = tree.children
        steps.append(("".join([c.digest for c in own[:child]]), "".join([c.digest for c in own[child + 1 :]])))
        tree = own[child]
    return steps[::-1]


def _block(nodes: pa.Table, levels: int) -> tuple[pa.Table, Node, int]:
    """The nodes of a block in order, their tree and its height."""
    nodes = nodes.sort_by("at")
    levels = min(levels, height(nodes.column("of")[0].as_py()))
    return nodes, grown(nodes.column("digest").to_pylist(), levels), levels


def _top(nodes: pa.Table, levels: int) -> pa.Table:
    nodes, tree, _ = _block(nodes, levels)
    first, size = nodes.slice(0, 1), FAN_OUT**levels
    at, of = first.column("at")[0].as_py() // size, -(-first.column("of")[0].as_py() // size)
    return pa.table({"tree": first.column("tree"), "at": [at], "of": [of], "digest": [tree.digest]})


def _steps(above: pa.Table) -> list[tuple[str, str]]:
    return [(s["before"], s["after"]) for s in above.column("path")[0].as_py()]


def _down(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The way to the root for each node of a block, from that of the block."""
    nodes, tree, levels = _block(nodes, levels)
    upper, n = _steps(above), nodes.num_rows
    paths = [[{"before": b, "after": a} for b, a in siblings(tree, levels, i) + upper] for i in range(n)]
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    same = {c: pa.array(above.column(c).to_pylist() * n, pa.string()) for c in ("subroot", "root")}
    return pa.table({"tree": nodes.column("tree"), "at": nodes.column("at"), "path": pa.array(paths, pa.list_(step)), **same})


def _proved(leaves: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof and folded root of each leaf of a block."""
    leaves, tree, levels = _block(leaves, levels)
    upper, proofs, folded = _steps(above), [], []
    higher = "".join([b + a for b, a in upper]).encode()
    roots: dict[str, str] = {}
    for i, found in enumerate(leaves.column("found").to_pylist()):
        proof = sha256("".join([b + a for b, a in siblings(tree, levels, i)]).encode())
        proof.update(higher)
        proofs.append(proof.hexdigest())
        top = version(tree, levels, i, found).digest
        if top not in roots:
            digest = top
            for before, after in upper:
                digest = sha256((before + digest + after).encode()).hexdigest()
            roots[top] = digest
        folded.append(roots[top])
    same = {c: pa.array(above.column(c).to_pylist() * len(folded), pa.string()) for c in ("subroot", "root")}
    return pa.table({"row": leaves.column("row"), "key": leaves.column("key"), "leaf": leaves.column("digest"), **same,
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row within its ``tree`` from 0, and ``of``, the number of rows there.

    Rows are sorted over the whole cluster, so that a large tree is spread over
    many tasks.  ``rows`` must be a written table, and ``order`` tell all rows apart.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    ordered = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ordered")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = (ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("of")))
    return (ordered.join(runs, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift"))
            .drop("part", "place", "shift"))


def _part(levels: int) -> Column:
    return F.floor(F.col("at") / FAN_OUT**levels)


def _climbed(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, and so on up to one root per tree."""
    stages = [nodes]
    while (stages[-1].agg(F.max("of")).first()[0] or 1) > 1:
        up = (stages[-1].select("tree", "at", "of", "digest").groupBy("tree", _part(levels))
              .applyInArrow(lambda nodes: _top(nodes, levels), NODES))
        stages.append(materialize(up, "manifest-nodes"))
    return stages


def _met(nodes: DataFrame, above: DataFrame, levels: int, meet, schema: str) -> DataFrame:
    """Each block of nodes with the way from it to the root."""
    return (nodes.groupBy("tree", _part(levels)).cogroup(above.groupBy("tree", "at"))
            .applyInArrow(lambda own, upper: meet(own, upper, levels), schema))


@frees_shuffles
def audited(leaves: DataFrame, group: str, key: str, digest: str, found: str, levels: int = LEVELS) -> DataFrame:
    """The manifest's digests for each row, and whether the row as found still belongs to it.

    ``digest`` is the digest of a row when the manifest was made and ``found``
    that of the row today.  Groups are ordered by their UTF-8 bytes, null
    first; rows in a group by ``key``, null first, then by digest.  Repeated rows
    are leaves of their own.  An empty table gives no rows.

    Returns ``key``, ``leaf``, ``subroot`` (root of the row's group), ``root``,
    ``proof_sha256`` (hash of all siblings, lowest level first), ``folded_root``
    and ``verified``.
    """
    ensure_local_checkpoint_dir(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).cast("long").alias("key"), F.col(digest).alias("digest"),
                         F.col(found).alias("found"), F.monotonically_increasing_id().alias("row"))
    stages = _climbed(materialize(placed(materialize(rows, "leaves"), ["key", "digest", "row"]), "leaves"), levels)

    # The roots of the groups are the leaves of the tree above them.
    groups = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _climbed(materialize(placed(groups, ["name"]), "subroots"), levels)
    none = F.from_json(F.lit("[]"), STEPS.removeprefix("path "))
    paths = upper[-1].select("tree", "at", none.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in upper[-2::-1]:
        paths = _met(nodes.select("tree", "at", "of", "digest"), paths, levels, _down, PATHS)
    named = upper[0].select("at", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    paths = paths.drop("tree", "subroot").join(named, "at").withColumn("at", F.lit(0).cast("long"))
    for nodes in stages[-2:0:-1]:
        paths = _met(nodes, paths.select("tree", "at", "path", "subroot", "root"), levels, _down, PATHS)
    proved = _met(stages[0], materialize(paths.select("tree", "at", "path", "subroot", "root"), "paths"), levels, _proved,
                  "row long, key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return (proved.withColumnRenamed("key", key).drop("row")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
