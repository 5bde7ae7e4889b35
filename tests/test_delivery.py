"""Deliveries written for the test, with texts and fields that are hard to read."""

import datetime as dt
import unicodedata

from shotwise.session import shared_dir
from shotwise.sources import delivery

SCHEMA = ("id long, mold_code string, mold_name string, date string, time string, working string, passorfail int, "
          "low_section_speed double, high_section_speed double")
TEXTS = ['a "quoted", name', " edge ", "two\nlines\r\nand\rmore", "", None, "\\", 'ends with \\"', "#x", '"', "\\N", "탕구"]


def test_texts_survive_the_delivery(spark):
    rows = [(i, t, t, "2025-01-06", "24:10:05", "가동", 0, 1.0, 3.5) for i, t in enumerate(TEXTS)]
    shots, path = spark.createDataFrame(rows, SCHEMA), shared_dir(spark, "delivery")
    shots.unionAll(shots).write.options(**delivery.DELIVERY_FORMAT).csv(f"{path}.csv")
    got = delivery.delivered_shots(delivery.read_delivery(spark, path, shots.schema)).orderBy("id").collect()
    assert [r.mold_name for r in got] == TEXTS and [r.mold_code for r in got] == TEXTS
    assert {tuple(r)[3:] for r in got} == {(dt.datetime(2025, 1, 6, 23, 10), "Y", "합", 2.5)}
    # A Parquet copy beside the files is read instead of them.
    shots.limit(1).write.parquet(f"{path}.parquet")
    assert delivery.read_delivery(spark, path, shots.schema).count() == 1


def test_lenient_fields(spark, tmp_path):
    cases = [("2025-02-30", "1:2", "n", "1", None, "불", "N"), ("2025-1-6", "1:2", " TRUE ", "2", None, "2", "Y"),
             ("2025-01-06", "", unicodedata.normalize("NFD", "비가동"), "x", (0, 0), None, "N"),
             ("2025-01-06", "-3:75", unicodedata.normalize("NFD", "정지"), "", (0, 59), None, "정지"),
             ("2025-01-06", "7.5: 8 :1", "", "0", (0, 8), "합", None), ("", "7:08", '""', "0", None, "합", "")]
    lines = [f"{i},m,n,{c[0]},{c[1]},{c[2]},{c[3]},fast,2.0" for i, c in enumerate(cases)]
    (tmp_path / "d.csv").write_text("\n".join(["id,mold_code,mold_name,date,time,working,passorfail,low,high", *lines, "99,m"]))
    schema = spark.createDataFrame([], SCHEMA).schema
    got = delivery.delivered_shots(delivery.read_delivery(spark, str(tmp_path / "d"), schema)).orderBy("id").collect()
    minutes = [c[4] and dt.datetime(2025, 1, 6, *c[4]) for c in cases]
    assert [(r.shot_minute, r.quality, r.running) for r in got[:-1]] == [(m, c[5], c[6]) for m, c in zip(minutes, cases)]
    assert tuple(got[-1]) == (99, "m", None, None, None, None, None) and {r.speed_difference for r in got} == {None}
