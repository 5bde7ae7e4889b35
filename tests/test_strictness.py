"""Edge cases that the given tables hold rarely or never; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from shotwise.functions.text import strict_date, strict_timestamp
from shotwise.operators.profile import values_as_text
from shotwise.session import read_if_there
from shotwise.sources.ingest import upsert_deliveries


def test_second_60_and_trailing_newline_are_no_times(spark):
    rows = [("2025-01-06", "10:20:59"), ("2025-01-06", "10:20:60"), ("2025-01-06", "10:20:30\n"), ("2025-01-06\n", None)]
    got = spark.createDataFrame(rows, "date string, time string").select(strict_timestamp(), strict_date()).collect()
    assert [r[0] for r in got] == [dt.datetime(2025, 1, 6, 10, 20, 59), None, None, None]
    assert [r[1] is None for r in got] == [False, False, False, True]


def test_minus_zero_is_the_same_value(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "x double")
    assert values_as_text(df).select(F.count_distinct("value")).first()[0] == 2


def test_a_day_that_grows_after_its_commit_is_merged_whole(spark, tmp_path):
    day = [dt.datetime(2025, 1, 6, h) for h in range(4)]
    shots = spark.createDataFrame([(i, t) for i, t in enumerate(day)], "id long, received_at timestamp")
    assert upsert_deliveries(spark, shots.where("id < 2"), str(tmp_path)).count() == 2
    assert upsert_deliveries(spark, shots, str(tmp_path)).count() == 4
    assert upsert_deliveries(spark, shots, str(tmp_path)).count() == 4


def test_only_a_missing_path_reads_as_nothing(spark, tmp_path):
    assert read_if_there(spark.read.parquet, str(tmp_path / "none")) is None
