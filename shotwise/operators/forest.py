"""Deployed per-mold tree ensembles: compile, score, attribute, search.

A deployed model is a set of node rows ``(group, tree, node, feature,
threshold, left_child, right_child, value, cover)``.  Only these model
parameters reach the Spark driver (after a size check); they are compiled
into flat numpy arrays and shipped to the executors inside the
``mapInPandas`` closures, where each Arrow batch is scored with vectorised
numpy.  Rows of any group can sit in any batch, so a hot group spreads over
all tasks like every other row.

Branch rule: a row goes to the left child when its value is at most the
threshold or missing, else to the right child.

Attribution is exact path-dependent TreeSHAP.  For one leaf with value w,
the features on its path each contribute a factor: ``o_j`` (1 when the row
satisfies every split on feature j along the path) when the feature is
known, ``z_j`` (the product of cover shares along the path) when it is not.
The tree's value under a known-feature set S is the sum over leaves of
``w * prod_{j in S} o_j * prod_{j not in S} z_j``, a sum of product games, so
the Shapley value of feature i for a leaf is
``w (o_i - z_i) sum_k k!(m-1-k)!/m! e_k`` with ``e_k`` the coefficients of
``prod_{j != i} (z_j + o_j t)`` (Lundberg, Erion and Lee, 2018).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NODES = 5_000_000


@dataclass
class Tree:
    feat: np.ndarray        # feature index per node, -1 at leaves
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    leaves: list = field(default_factory=list)   # per leaf: (value, [(feature, o_nodes), ...], {feature: z})

    def depth(self) -> int:
        return max((len(p) for _, p, _ in self.leaves), default=0)


@dataclass
class Forest:
    features: list[str]                         # feature names, index = column position in the kernel matrix
    models: dict[str, list[Tree]]               # group -> trees

    def used_features(self, group: str) -> list[int]:
        used = set()
        for t in self.models.get(group, []):
            used.update(int(f) for f in t.feat if f >= 0)
        return sorted(used)


def _compile_tree(rows: pd.DataFrame, fidx: dict[str, int]) -> Tree:
    n = int(rows["node"].max()) + 1
    feat = np.full(n, -1, dtype=np.int64)
    thr = np.zeros(n)
    left = np.full(n, -1, dtype=np.int64)
    right = np.full(n, -1, dtype=np.int64)
    value = np.zeros(n)
    cover = np.zeros(n)
    for r in rows.itertuples(index=False):
        i = int(r.node)
        is_split = isinstance(r.feature, str) and not pd.isna(r.left_child) and not pd.isna(r.right_child)
        if is_split:
            feat[i] = fidx[r.feature]
            thr[i] = float(r.threshold)
            left[i] = int(r.left_child)
            right[i] = int(r.right_child)
        else:
            value[i] = 0.0 if pd.isna(r.value) else float(r.value)
        cover[i] = 0.0 if pd.isna(r.cover) else float(r.cover)
    tree = Tree(feat, thr, left, right, value)
    # leaf paths for attribution: iterative walk from the root
    stack = [(0, [], {})]
    while stack:
        node, path, zs = stack.pop()
        if feat[node] < 0:
            tree.leaves.append((value[node], path, zs))
            continue
        cl, cr = cover[left[node]], cover[right[node]]
        tot = cl + cr
        share_l, share_r = (cl / tot, cr / tot) if tot > 0 else (0.5, 0.5)
        f = int(feat[node])
        for child, go_left, share in ((left[node], True, share_l), (right[node], False, share_r)):
            z2 = dict(zs)
            z2[f] = z2.get(f, 1.0) * share
            stack.append((child, path + [(f, node, go_left)], z2))
    return tree


def compile_forest(nodes_df: DataFrame, group: str = "mold_code") -> Forest:
    """Collect the node table (size-checked) and compile one model per group."""
    n = nodes_df.count()
    if n > MAX_NODES:
        raise ValueError(f"forest has {n} nodes, above the limit of {MAX_NODES}; score "
                         "the groups in several runs, each with the nodes of its own")
    pdf = nodes_df.dropDuplicates([group, "tree", "node"]).toPandas()
    names = sorted({f for f in pdf["feature"].dropna().unique()})
    fidx = {f: i for i, f in enumerate(names)}
    models: dict[str, list[Tree]] = {}
    for (g, _t), rows in pdf.groupby([group, "tree"], sort=True):
        models.setdefault(str(g), []).append(_compile_tree(rows, fidx))
    return Forest(names, models)


def _leaf_index(tree: Tree, X: np.ndarray) -> np.ndarray:
    node = np.zeros(X.shape[0], dtype=np.int64)
    for _ in range(len(tree.feat) + 1):
        f = tree.feat[node]
        active = f >= 0
        if not active.any():
            break
        rows = np.nonzero(active)[0]
        x = X[rows, f[rows]]
        go_left = np.isnan(x) | (x <= tree.thr[node[rows]])
        node[rows] = np.where(go_left, tree.left[node[rows]], tree.right[node[rows]])
    return node


# Up to so many leaves, comparing whole columns at every split is quicker than walking each row down.
FEW_LEAVES = 32


def _leaf_value(tree: Tree, X: np.ndarray, columns: np.ndarray, node: int = 0) -> np.ndarray | float:
    """Value of the leaf that each row reaches; ``columns`` is ``X`` by column."""
    if len(tree.leaves) > FEW_LEAVES:
        return tree.value[_leaf_index(tree, X)]
    if tree.feat[node] < 0:
        return tree.value[node]
    left, right = (_leaf_value(tree, X, columns, child[node]) for child in (tree.left, tree.right))
    x = columns[tree.feat[node]]
    return np.where(np.isnan(x) | (x <= tree.thr[node]), left, right)


def predict(trees: list[Tree], X: np.ndarray, columns: np.ndarray | None = None) -> np.ndarray:
    """Mean leaf value over the trees, per row of X."""
    if not trees:
        return np.full(X.shape[0], np.nan)
    columns = np.ascontiguousarray(X.T) if columns is None else columns
    acc = np.zeros(X.shape[0])
    for t in trees:
        acc += _leaf_value(t, X, columns)
    return acc / len(trees)


def vote(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Mean of every group's model probability (for rows whose group has no model)."""
    if not forest.models:
        return np.full(X.shape[0], np.nan)
    total, columns = np.zeros(X.shape[0]), np.ascontiguousarray(X.T)
    for trees in forest.models.values():
        total += predict(trees, X, columns)
    return total / len(forest.models)


def _shapley_weights(m: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)])


def tree_shap(tree: Tree, X: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Exact path-dependent attributions (n x n_features) and the base value of one tree."""
    n = X.shape[0]
    phi = np.zeros((n, n_features))
    base = 0.0
    for w, path, zs in tree.leaves:
        feats = sorted(zs)
        base += w * float(np.prod([zs[f] for f in feats])) if feats else w
        if not feats or w == 0.0:
            continue
        # o_j per row: the row follows every split on feature j along the path
        o = {f: np.ones(n) for f in feats}
        for f, node, go_left in path:
            x = X[:, f]
            left = np.isnan(x) | (x <= tree.thr[node])
            o[f] = o[f] * (left if go_left else ~left)
        m = len(feats)
        wts = _shapley_weights(m)
        for i in feats:
            others = [j for j in feats if j != i]
            coef = np.zeros((n, m))
            coef[:, 0] = 1.0
            for j in others:
                zj, oj = zs[j], o[j]
                nxt = coef * zj
                nxt[:, 1:] += coef[:, :-1] * oj[:, None]
                coef = nxt
            phi[:, i] += w * (o[i] - zs[i]) * (coef @ wts)
    return phi, base


def explain(trees: list[Tree], X: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Mean attribution over the trees and the mean base value."""
    phi = np.zeros((X.shape[0], n_features))
    base = 0.0
    for t in trees:
        p, b = tree_shap(t, X, n_features)
        phi += p
        base += b
    k = max(len(trees), 1)
    return phi / k, base / k
