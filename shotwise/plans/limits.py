"""Failure-rate sweep and control-limit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotwise.operators import limits
from shotwise.plans.cleaning import cleaned_shots
from shotwise.session import materialize
from shotwise.sources import tables as tb


def threshold_sweep(spark: SparkSession, base: str, column: str = "cast_pressure") -> DataFrame:
    """Failure rate below / above every integer threshold of one sensor, with the smoothed curve."""
    shots = tb.shots_once(spark, base, [column, "passorfail"])
    return limits.threshold_sweep(shots, column).select(
        "side", "t", "step", "n", "failures", "rate", "smoothed")


def control_limits(spark: SparkSession, base: str) -> DataFrame:
    """Hard and caution limits, per rule-book sensor and side, from the cleaned shots.

    The limits table is written to the shared folder and read back.
    """
    clean_df = cleaned_shots(spark, base)
    rules = tb.read_table(spark, base, tb.FEATURE_RULES)
    doubles = set(tb.double_columns(clean_df))
    # the rule book is a fixed, small table; reading its names is a tiny action
    features = sorted({r.feature for r in rules.select("feature").collect()} & doubles)
    return materialize(limits.control_limits(clean_df, features), "control-limits")


THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT DISTINCT id, cast_pressure AS x, passorfail AS y FROM casting_shots),
v AS (SELECT * FROM s WHERE x IS NOT NULL),
st AS (SELECT trunc(quantile_cont(x, 0.5))::BIGINT AS m, trunc(min(x))::BIGINT AS lo,
              trunc(max(x))::BIGINT AS hi FROM v),
spine AS (
  SELECT 'low' AS side, t FROM st, generate_series(st.lo, st.m) g(t)
  UNION ALL
  SELECT 'high' AS side, t FROM st, generate_series(st.m, st.hi) g(t)),
agg AS (
  SELECT sp.side, sp.t,
         (SELECT count(*) FROM v WHERE (sp.side = 'low' AND v.x <= sp.t) OR (sp.side = 'high' AND v.x >= sp.t)) AS n,
         (SELECT count(*) FROM v WHERE ((sp.side = 'low' AND v.x <= sp.t) OR (sp.side = 'high' AND v.x >= sp.t)) AND y = 1) AS failures,
         (SELECT count(y) FROM v WHERE (sp.side = 'low' AND v.x <= sp.t) OR (sp.side = 'high' AND v.x >= sp.t)) AS labelled
  FROM spine sp),
r AS (
  SELECT side, t, CAST(CASE WHEN side = 'low' THEN st.m - t ELSE t - st.m END AS INTEGER) AS step,
         n, failures,
         CASE WHEN n >= 5 AND labelled > 0 THEN failures::DOUBLE / labelled END AS rate
  FROM agg, st)
SELECT side, t, step, n, failures, rate,
       avg(rate) OVER (PARTITION BY side ORDER BY step ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed
FROM r
"""
