from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd

from shotwise.operators import forest as fm
from shotwise.operators import score as sc


def _nodes():
    # a small made-up forest: two trees over features a, b, c (b used twice on one path)
    rows = [
        ("g", 0, 0, "a", 1.0, 1, 2, None, 100.0), ("g", 0, 1, "b", 5.0, 3, 4, None, 60.0),
        ("g", 0, 2, None, None, None, None, 0.9, 40.0), ("g", 0, 3, "b", 2.0, 5, 6, None, 35.0),
        ("g", 0, 4, None, None, None, None, 0.4, 25.0), ("g", 0, 5, None, None, None, None, 0.1, 20.0),
        ("g", 0, 6, None, None, None, None, 0.3, 15.0),
        ("g", 1, 0, "c", 0.5, 1, 2, None, 80.0), ("g", 1, 1, None, None, None, None, 0.2, 50.0),
        ("g", 1, 2, None, None, None, None, 0.7, 30.0),
    ]
    return pd.DataFrame(rows, columns=["mold_code", "tree", "node", "feature", "threshold", "left_child",
                                       "right_child", "value", "cover"])


class _Fake:
    """Stands in for a Spark DataFrame holding the node table."""

    def __init__(self, pdf):
        self.pdf = pdf

    def count(self):
        return len(self.pdf)

    def dropDuplicates(self, cols):
        return _Fake(self.pdf.drop_duplicates(cols))

    def toPandas(self):
        return self.pdf


def _value(tree, x, known):
    def walk(n):
        if tree.feat[n] < 0:
            return tree.value[n]
        f = tree.feat[n]
        l, r = tree.left[n], tree.right[n]
        if f in known:
            go_left = np.isnan(x[f]) or x[f] <= tree.thr[n]
            return walk(l if go_left else r)
        covers = {c: cov for c, cov in _COVERS.items()}
        cl, cr = covers[(id(tree), l)], covers[(id(tree), r)]
        return (cl * walk(l) + cr * walk(r)) / (cl + cr)
    return walk(0)


_COVERS = {}


def test_tree_shap_matches_subset_enumeration():
    pdf = _nodes()
    forest = fm.compile_forest(_Fake(pdf))
    trees = forest.models["g"]
    for t_i, t in enumerate(trees):
        for r in pdf[pdf.tree == t_i].itertuples():
            _COVERS[(id(t), int(r.node))] = r.cover
    X = np.array([[0.5, 1.0, 0.2], [3.0, 9.0, 0.9], [np.nan, 3.0, np.nan], [0.0, 4.0, 2.0]])
    k = len(forest.features)
    phi, base = fm.explain(trees, X, k)
    prob = fm.predict(trees, X)
    assert np.allclose(base + phi.sum(axis=1), prob)
    for row in range(len(X)):
        for i in range(k):
            want = 0.0
            for t in trees:
                used = sorted({int(f) for f in t.feat if f >= 0})
                if i not in used:
                    continue
                others = [j for j in used if j != i]
                m = len(used)
                for size in range(len(others) + 1):
                    for S in combinations(others, size):
                        w = factorial(size) * factorial(m - size - 1) / factorial(m)
                        want += w * (_value(t, X[row], set(S) | {i}) - _value(t, X[row], set(S)))
            want /= len(trees)
            assert abs(phi[row, i] - want) < 1e-12


def test_missing_goes_left():
    forest = fm.compile_forest(_Fake(_nodes()))
    X = np.array([[np.nan, np.nan, np.nan]])
    # tree 0: a missing -> left, b missing -> left, b -> left: leaf 0.1; tree 1: c missing -> 0.2
    assert np.allclose(fm.predict(forest.models["g"], X), [(0.1 + 0.2) / 2])


def test_columns_give_the_value_that_walking_down_gives(monkeypatch):
    forest = fm.compile_forest(_Fake(_nodes()))
    X = np.random.default_rng(3).choice([0.5, 1.0, 2.0, 3.0, 5.0, 7.0, np.nan], (500, 3))
    forest.models["g"][0].thr[1] = np.nan  # a split without a threshold sends only missing values left
    for tree in forest.models["g"]:
        walked = tree.value[fm._leaf_index(tree, X)]
        assert (fm._leaf_value(tree, X, X.T) == walked).all()
        with monkeypatch.context() as m:
            m.setattr(fm, "FEW_LEAVES", 0)
            assert (fm._leaf_value(tree, X, X.T) == walked).all()


def test_rows_are_found_by_group():
    groups = np.array(["b", "a", None, "b", "c", "a"], object)
    assert [(g, rows.tolist()) for g, rows in sc._by_group(groups) if isinstance(g, str)] == [("b", [0, 3]), ("a", [1, 5]), ("c", [4])]
    assert list(sc._by_group(groups[:0])) == []


def test_a_shot_delivered_twice_is_scored_once(spark):
    forest = fm.compile_forest(_Fake(_nodes()))
    rows = [(i % 40, "g" if i % 40 % 2 else "other", *[float(i % 40 % 7)] * len(forest.features), "spare") for i in range(60)]
    shots = spark.createDataFrame(rows, ["id", "mold_code", *forest.features, "note"])
    once = sc.score(shots, forest, {}, repeated=True)
    assert sorted(once.collect()) == sorted(sc.score(shots.dropDuplicates(["id"]), forest, {}).collect())
    assert once.count() == 40 and sc.score(shots, forest, {}).count() == 60
