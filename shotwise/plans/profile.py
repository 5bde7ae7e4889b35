"""Profiling jobs over the shot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotwise.operators import profile
from shotwise.plans.cleaning import cleaned_shots
from shotwise.sources import tables as tb


def table_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows (repeats included), columns, columns holding nulls, columns per type family."""
    return profile.table_summary(tb.read_shots(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, nulls, mean, std, min, quartiles, max of every numeric column but id and label."""
    shots = tb.shots_once(spark, base)
    cols = [c for c in tb.numeric_columns(shots) if c not in ("id", "passorfail")]
    return profile.describe_numeric(shots, cols)


def missing_by_column(spark: SparkSession, base: str) -> DataFrame:
    """The ten columns with the most nulls."""
    return profile.missing_by_column(tb.shots_once(spark, base))


def missing_per_row(spark: SparkSession, base: str) -> DataFrame:
    """Shots by number of null columns."""
    return profile.missing_per_row(tb.shots_once(spark, base))


def missing_rate_by(spark: SparkSession, base: str) -> DataFrame:
    """Null rate of each sensor column per mold."""
    shots = tb.shots_once(spark, base)
    return profile.missing_rate_by(shots, "mold_code", tb.double_columns(shots))


def distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct counts per column and the sorted mold codes."""
    return profile.distinct_profile(tb.read_shots(spark, base), "mold_code")


def approx_distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counts per column (HyperLogLog++)."""
    return profile.approx_distinct_profile(tb.read_shots(spark, base))


def approx_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of every sensor per mold."""
    shots = tb.shots_once(spark, base)
    return profile.approx_quartiles(shots, "mold_code", tb.double_columns(shots))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of pass and fail shots."""
    return profile.class_balance(tb.shots_once(spark, base, ["passorfail"]))


def time_range(spark: SparkSession, base: str) -> DataFrame:
    """First and last production day from readable day texts."""
    return profile.time_range(tb.read_shots(spark, base).select("date"))


def columns_agree(spark: SparkSession, base: str) -> DataFrame:
    """Whether day and clock texts agree with the registration time on every row."""
    return profile.columns_agree(tb.read_shots(spark, base).select("date", "time", "registration_time"))


def derive_rule_book(spark: SparkSession, base: str) -> DataFrame:
    """Adjustment step, good-part mean and observed range of every rule-book feature, from cleaned shots."""
    clean_df = cleaned_shots(spark, base)
    rules = tb.read_table(spark, base, tb.FEATURE_RULES)
    cols = set(clean_df.columns)
    features = sorted({r.feature for r in rules.select("feature").collect()} & cols)
    return profile.derive_rule_book(clean_df, features)


CLASS_BALANCE_SQL = """
WITH s AS (SELECT DISTINCT id, passorfail FROM casting_shots),
c AS (SELECT passorfail AS label, count(*) AS shots FROM s GROUP BY passorfail),
l AS (SELECT 0 AS label UNION ALL SELECT 1 UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM s WHERE passorfail IS NULL))
SELECT CAST(l.label AS INTEGER) AS label, coalesce(c.shots, 0)::BIGINT AS shots,
       coalesce(c.shots, 0)::DOUBLE / NULLIF((SELECT count(*) FROM s), 0) AS share
FROM l LEFT JOIN c ON l.label IS NOT DISTINCT FROM c.label
"""

TIME_RANGE_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
  FROM casting_shots)
SELECT min(day) AS first_day, max(day) AS last_day, count(*) FILTER (WHERE day IS NULL) AS n_unreadable FROM d
"""

COLUMNS_AGREE_SQL = """
WITH d AS (
  SELECT registration_time,
         CASE WHEN regexp_full_match(date || ' ' || time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM casting_shots)
SELECT count(*) FILTER (WHERE ts IS NULL OR ts <> registration_time) = 0 AS all_agree,
       count(*) FILTER (WHERE ts IS NULL OR ts <> registration_time) AS mismatches,
       count(*) AS rows
FROM d
"""


def infer_input_spec(spark: SparkSession, base: str) -> DataFrame:
    """Input-form spec per shot column: top choices, or a p1..p99 range with step and default."""
    shots = tb.shots_once(spark, base)
    keep = [c for c in shots.columns if c not in ("id", "passorfail", "date", "time", "registration_time",
                                                  "received_at")]
    return profile.infer_input_spec(shots.select(*keep))
