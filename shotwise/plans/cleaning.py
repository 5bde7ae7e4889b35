"""Cleaning jobs over the shop tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.operators import clean
from shotwise.sources import tables as tb

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ["id", "line", "mold_code", "registration_time", "count", "molten_temp", "molten_volume",
                 "sleeve_temperature", "Coolant_temperature", "production_cycletime",
                 "facility_operation_cycleTime", "physical_strength", "cast_pressure", "biscuit_thickness",
                 "tryshot_signal", "passorfail"]


def cleaned_shots(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned shots with all columns, as a table in the shared folder; the rows left after each step are logged."""
    table, left = clean.clean_recipe(tb.read_shots(spark, base), tb.read_table(spark, base, tb.SHOT_REJECTS))
    for step, rows in left.items():
        log.info("%s: %d rows", step, rows)
    return table


def clean_shots(spark: SparkSession, base: str) -> DataFrame:
    """Clean the shots by :func:`shotwise.operators.clean.clean_recipe` and return the main columns."""
    return cleaned_shots(spark, base).select(*CLEAN_COLUMNS)


def dedup_consecutive(spark: SparkSession, base: str) -> DataFrame:
    """Shots kept after dropping repeats of the previous shot of the same line."""
    shots = tb.shots_once(spark, base)
    return clean.dedup_consecutive(shots).select("id", "line", "registration_time")


def interpolate_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Melt temperature with invalid readings (null or at most 100) interpolated per line and mold."""
    shots = tb.shots_once(spark, base, ["line", "mold_code", "registration_time", "molten_temp"])
    out = clean.interpolate_neighbors(shots, "molten_temp", F.col("molten_temp") <= 100, flag="was_invalid")
    return out.select("id", "molten_temp", "was_invalid")


def replace_with_median(spark: SparkSession, base: str) -> DataFrame:
    """Low-section speed with spikes (>= 1000) replaced by the median of the other readings."""
    shots = tb.shots_once(spark, base, ["low_section_speed"])
    return clean.replace_with_median(shots, "low_section_speed").select("id", "low_section_speed")


REPLACE_WITH_MEDIAN_SQL = """
WITH s AS (SELECT DISTINCT id, low_section_speed FROM casting_shots),
m AS (SELECT quantile_cont(low_section_speed, 0.5) AS med FROM s WHERE low_section_speed < 1000)
SELECT id, CASE WHEN low_section_speed >= 1000 THEN m.med ELSE low_section_speed END AS low_section_speed
FROM s, m
"""
