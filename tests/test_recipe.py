import datetime as dt
import random
from itertools import groupby
from statistics import median

from shotwise.operators import recipe

START = dt.datetime(2025, 1, 6, 22, 30)


def test_longest_stretch_per_mold(spark):
    rng, rows = random.Random(3), []
    for line in ("L1", "L2"):
        for i in range(400):
            mold = "AB"[i // 60 % 2] if line == "L1" else "B"
            # Several shots share a minute, and the stretches cross hours and midnight.
            rows.append((len(rows), line, mold, START + dt.timedelta(minutes=i // 3), rng.choice([0] * 12 + [1, None]),
                         float(rng.randrange(50)), -1.0 if i % 2 else None))
    rng.shuffle(rows)
    shots = spark.createDataFrame(rows, "id long, line string, mold_code string, registration_time timestamp_ntz, passorfail int, "
                                        "heat double, volume double")
    best = {}
    for line in ("L1", "L2"):
        series = sorted((r for r in rows if r[1] == line), key=lambda r: (r[3], r[0]))
        for (mold, good), run in groupby(series, key=lambda r: (r[2], r[4] == 0)):
            run = list(run)
            if good:
                best[mold] = min(best.get(mold, (0,)), (-len(run), run[0][3], run[0][0], run))
    got = {(r.mold_code, r.feature): r for r in recipe.golden_settings(shots, ["heat", "volume"], {"volume": -1.0}).collect()}
    assert len(got) == 4
    for mold, (fewer, _, first, run) in best.items():
        heat, volume = got[mold, "heat"], got[mold, "volume"]
        assert (heat.line, heat.first_id, heat.last_id, heat.shots) == (run[0][1], first, run[-1][0], -fewer)
        assert heat.setting == median(r[5] for r in run) and heat.low <= heat.setting <= heat.high
        assert (volume.setting, volume.low, volume.high) == (None, None, None)


def test_no_good_shot_no_recipe(spark):
    shots = spark.createDataFrame([(1, "L1", "A", START, 1, 5.0)], "id long, line string, mold_code string, "
                                  "registration_time timestamp_ntz, passorfail int, heat double")
    assert recipe.golden_settings(shots, ["heat"], {}).count() == 0
