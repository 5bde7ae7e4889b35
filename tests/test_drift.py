"""Shift between two periods, against a count over all values; the readings are made up for the test."""

import os
import random

import pytest

from shotwise.operators.drift import distribution_shift
from shotwise.plans.drift import sensor_drift


def test_shift_equals_brute_force(spark):
    draw = random.Random(4)
    rows = [(k, late, round(draw.gauss(late * k, 3), draw.randint(0, 3))) for k in range(3) for late in (False, True) for _ in range(400)]
    rows += [(7, False, 1.0), (7, True, 2.0), (7, True, None), (8, False, 1.0), (8, True, None), (9, False, 5.0), (9, True, 5.0)]
    found = {r.k: r for r in distribution_shift(spark.createDataFrame(rows, "k int, late boolean, value double"), ["k"]).collect()}
    assert set(found) == {0, 1, 2, 7, 9} and found[7].distance == 1 and found[9].distance == 0
    for k, r in found.items():
        old, new = ([v for key, late, v in rows if key == k and late == side and v is not None] for side in (False, True))
        gap = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in old + new)
        assert (r.baseline_shots, r.current_shots) == (len(old), len(new))
        assert (r.baseline_mean, r.current_mean, r.distance) == pytest.approx((sum(old) / len(old), sum(new) / len(new), gap))


def test_sensor_drift_of_the_shop(spark, data_root):
    rows = sensor_drift(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and len({(r.mold_code, r.feature) for r in rows}) == len(rows)
    assert all(0 <= r.distance <= 1 and r.baseline_shots > 0 and r.current_shots > 0 for r in rows)
