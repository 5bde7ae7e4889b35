import pytest
from pyspark.sql import functions as F

from shotwise.operators import limits


def _vector(spark):
    # x = 1..7, five rows each; every row with x <= 2 fails
    rows = [(x * 10 + j, float(x), 1 if x <= 2 else 0) for x in range(1, 8) for j in range(5)]
    return spark.createDataFrame(rows, "id bigint, x double, passorfail int")


def test_sweep_hand_vector(spark):
    sw = limits.threshold_sweep(_vector(spark), "x").where(F.col("side") == "low").orderBy("step").collect()
    assert [r.t for r in sw] == [4, 3, 2, 1]
    assert [round(r.rate, 4) for r in sw] == [0.5, 0.6667, 1.0, 1.0]
    assert [round(r.smoothed, 4) for r in sw] == [0.7222, 0.7917, 0.7917, 0.8889]


def test_limits_hand_vector(spark):
    out = {(r.feature, r.side): (r.hard_limit, r.caution_limit)
           for r in limits.control_limits(_vector(spark), ["x"]).collect()}
    # both cut-offs are 4, so caution is reported as null; the upper side has none
    assert out == {("x", "low"): (4.0, None)}


def brute_sweep(xs, ys, t, side):
    sel = [(x, y) for x, y in zip(xs, ys) if x is not None and ((x <= t) if side == "low" else (x >= t))]
    n = len(sel)
    lab = [y for _, y in sel if y is not None]
    rate = (sum(1 for y in lab if y == 1) / len(lab)) if n >= 5 and lab else None
    return n, rate


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sweep_matches_brute_force(spark, seed):
    import random
    rnd = random.Random(seed)
    # invented values: fractional, negative and null readings with a few null labels
    xs = [None if rnd.random() < 0.05 else round(rnd.uniform(-6, 9), 1) for _ in range(120)]
    ys = [None if rnd.random() < 0.05 else int(rnd.random() < 0.3) for _ in range(120)]
    df = spark.createDataFrame(list(zip(range(120), xs, ys)), "id bigint, x double, passorfail int")
    for r in limits.threshold_sweep(df, "x").collect():
        n, rate = brute_sweep(xs, ys, r.t, r.side)
        assert r.n == n
        assert (r.rate is None and rate is None) or abs(r.rate - rate) < 1e-12
