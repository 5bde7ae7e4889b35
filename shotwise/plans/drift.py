"""Whether sensors still read as they did when limits and models were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.operators.drift import distribution_shift
from shotwise.sources import tables as tb


def sensor_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per mold and rule-book sensor, how far readings after the mold's analysis window differ from those within it.

    Molds without both dates of a window are left out.  Sentinels count as readings.
    """
    shots = tb.read_shots(spark, base)
    rules = tb.rules_for_columns(tb.read_table(spark, base, tb.FEATURE_RULES), shots)
    sensors = sorted(r[0] for r in rules.select("feature").distinct().collect())  # bounded by the columns of a shot
    windows = tb.read_table(spark, base, tb.MOLDS).select("mold_code", "window_start", "window_end").dropna()
    day = F.to_date("registration_time")
    once = tb.unique_shots(shots, ["mold_code", "registration_time", *sensors]).join(windows, "mold_code")
    dated = once.where(day >= F.to_date("window_start")).withColumn("late", day > F.to_date("window_end"))
    readings = tb.long_form(dated, ["mold_code", "late"], sensors, name="feature")
    return distribution_shift(readings, ["mold_code", "feature"])
