import datetime as dt

from pyspark.sql import functions as F

from shotwise.operators import clean, ordered

T0 = dt.datetime(2025, 1, 6, 23, 0, 0)


def _series(spark, values, minutes):
    rows = [(i, "L1", "M1", T0 + dt.timedelta(minutes=m), v) for i, (v, m) in enumerate(zip(values, minutes))]
    return spark.createDataFrame(rows, "id bigint, line string, mold_code string, registration_time timestamp_ntz, "
                                       "molten_temp double")


def test_interpolate_hand_vector(spark):
    # the readings span midnight, so the neighbours come from different day chunks
    df = _series(spark, [700.0, None, 70.0, 709.0], [0, 50, 70, 90])
    out = clean.interpolate_neighbors(df, "molten_temp", F.col("molten_temp") <= 100, flag="bad")
    got = [r.molten_temp for r in out.orderBy("id").collect()]
    assert got == [700.0, 703.0, 706.0, 709.0]


def test_interpolate_edges_and_none(spark):
    df = _series(spark, [None, 705.0, 50.0], [0, 1, 2])
    got = [r.molten_temp for r in clean.interpolate_neighbors(df, "molten_temp", F.col("molten_temp") <= 100)
           .orderBy("id").collect()]
    assert got == [705.0, 705.0, 705.0]
    df = _series(spark, [None, 10.0], [0, 1])
    got = [r.molten_temp for r in clean.interpolate_neighbors(df, "molten_temp", F.col("molten_temp") <= 100)
           .orderBy("id").collect()]
    assert got == [None, None]


def test_previous_row_across_days(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0], [0, 30, 65, 24 * 60 * 3])
    out = ordered.series_context(df, ["line"], "registration_time", "id", previous=("p", F.col("molten_temp")))
    assert [r.p for r in out.orderBy("id").collect()] == [None, 1.0, 2.0, 3.0]


def test_running_sum_and_position(spark):
    df = _series(spark, [1.0, 1.0, 1.0, 1.0], [0, 61, 62, 24 * 60 * 2])
    out = ordered.series_context(df, ["line"], "registration_time", "id", position="pos",
                                 running=[("s", F.col("molten_temp").cast("long"))])
    rows = out.orderBy("id").collect()
    assert [r.pos for r in rows] == [0, 1, 2, 3]
    assert [r.s for r in rows] == [1, 2, 3, 4]


def test_dedup_consecutive_nulls_equal(spark):
    rows = [(1, "L1", T0, None, "a"), (2, "L1", T0 + dt.timedelta(seconds=1), None, "a"),
            (3, "L1", T0 + dt.timedelta(seconds=2), 1.0, "a"), (4, "L1", T0 + dt.timedelta(days=1), 1.0, "a"),
            (5, "L1", T0 + dt.timedelta(days=1, seconds=5), 1.0, "A")]
    df = spark.createDataFrame(rows, "id bigint, line string, registration_time timestamp_ntz, x double, t string")
    kept = [r.id for r in clean.dedup_consecutive(df).orderBy("id").collect()]
    assert kept == [1, 3, 5]


def test_backfill_sentinel(spark):
    rows = [(i, "L1", T0 + dt.timedelta(minutes=i), v) for i, v in enumerate([30.0, 1449.0, 1449.0, 31.0, 1449.0])]
    df = spark.createDataFrame(rows, "id bigint, line string, registration_time timestamp_ntz, c double")
    got = [r.c for r in clean.backfill_sentinel(df, "c").orderBy("id").collect()]
    assert got == [30.0, 31.0, 31.0, 31.0, 31.0]


def test_replace_with_median(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 65535.0), (3, 110.0), (4, None)], "id bigint, v double")
    got = [r.v for r in clean.replace_with_median(df, "v").orderBy("id").collect()]
    assert got == [100.0, 105.0, 110.0, None]


def test_recipe_step_by_step(spark):
    # Made-up shots, in minutes after 23:00 on one line; the last column says what becomes of each.
    columns = ("id", "minute", "mold_code", "molten_temp", "sleeve_temperature", "Coolant_temperature", "physical_strength",
               "production_cycletime", "tryshot_signal")
    shots = [
        (1, 0, "A", 700.0, 200.0, 30.0, 600.0, 90.0, None),
        (1, 0, "A", 700.0, 200.0, 30.0, 600.0, 90.0, None),       # delivered twice
        (2, 1, "A", 700.0, 200.0, 30.0, 600.0, 90.0, None),       # repeats shot 1
        (3, 59, "A", 50.0, 1449.0, 1449.0, 0.0, 0.0, " d"),       # every reading repaired
        (4, 60, "A", 50.0, 1449.0, 1449.0, 0.0, 0.0, " d"),       # repeats shot 3 in the next hour
        (4, 60, "A", 50.0, 1449.0, 1449.0, 0.0, 0.0, " d"),
        (5, 61, "A", 710.0, 210.0, 31.0, 620.0, 91.0, None),      # listed
        (6, 62, "A", 710.0, 210.0, 31.0, 620.0, 91.0, None),      # repeats a listed shot
        (7, 130, "A", None, None, None, None, None, None),        # no reading
        (8, 200, "A", 720.0, 220.0, 1449.0, 640.0, 92.0, "D"),    # no coolant reading follows
        (9, 201, "B", None, 230.0, None, 0.0, 93.0, "D"),         # the only shot of its mold
    ]
    rows = [(*shot, "L1", T0 + dt.timedelta(minutes=shot[1]), None, None if shot[0] == 7 else 80.0) for shot in shots]
    types = "id long, minute int, mold_code string, " + "".join(f"{c} double, " for c in columns[3:8])
    df = spark.createDataFrame(rows, types + "tryshot_signal string, line string, registration_time timestamp_ntz, "
                                             "molten_volume double, facility_operation_cycleTime double").drop("minute")
    rejects = spark.createDataFrame([(5,), (5,), (99,)], "id long")
    table, left = clean.clean_recipe(df, rejects)
    assert left == {"input": 11, "unique": 9, "consecutive_repeats": 6, "rejects": 5, "sparse_rows": 4}
    assert table.columns == df.columns
    got = {r.id: tuple(r[c] for c in columns[3:]) for r in table.collect()}
    assert got == {1: (700.0, 200.0, 30.0, 600.0, 90.0, "A"), 3: (710.0, 210.0, 30.0, 620.0, 80.0, "D"),
                   8: (720.0, 220.0, 30.0, 640.0, 92.0, "D"), 9: (None, 230.0, None, None, 93.0, "D")}
    assert {r.molten_volume for r in table.collect()} == {-1.0}


def test_recipe_on_empty_tables(spark, sf001):
    shots = spark.read.parquet(f"{sf001}/casting_shots.parquet").limit(0)
    table, left = clean.clean_recipe(shots, spark.createDataFrame([], "id long"))
    assert table.count() == 0 and set(left.values()) == {0}
