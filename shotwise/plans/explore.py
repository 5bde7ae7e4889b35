"""Exploration jobs: distributions, failure-rate breakdowns and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.functions.text import flag_code
from shotwise.operators import explore
from shotwise.plans.cleaning import cleaned_shots
from shotwise.session import even_tasks, materialize
from shotwise.sources import tables as tb


def histogram(spark: SparkSession, base: str, column: str = "cast_pressure", bins: int = 30) -> DataFrame:
    """30 equal-width bins of a sensor per label."""
    return explore.histogram(tb.shots_once(spark, base, [column, "passorfail"]), column, bins)


def density_curve(spark: SparkSession, base: str, column: str = "molten_temp") -> DataFrame:
    """Gaussian kernel density of a sensor on a 200-point grid."""
    return explore.density_curve(tb.shots_once(spark, base, [column]), column)


def category_counts(spark: SparkSession, base: str, column: str = "working") -> DataFrame:
    """Counts per stored value of a text column and label."""
    return explore.category_counts(tb.shots_once(spark, base, [column, "passorfail"]), column)


def box_stats(spark: SparkSession, base: str, column: str = "cast_pressure") -> DataFrame:
    """Box-plot statistics of a sensor per mold."""
    return explore.box_stats(tb.shots_once(spark, base, ["mold_code", column]), column, "mold_code")


def compare_versions(spark: SparkSession, base: str) -> DataFrame:
    """Raw (one row per id) against cleaned shots: rows, nulls, mean, min, max per sensor."""
    raw = tb.shots_once(spark, base)
    doubles = tb.double_columns(raw)
    clean_df = cleaned_shots(spark, base)
    with even_tasks(spark, tb.read_shots(spark, base).count()):
        raw_s = materialize(explore.column_summary(raw, doubles), "raw-summary").withColumn("version", F.lit("raw"))
    clean_s = explore.column_summary(clean_df, doubles).withColumn("version", F.lit("clean"))
    return raw_s.unionByName(clean_s).select("version", "column_name", F.col("rows").cast("long"),
                                              F.col("nulls").cast("long"), "mean", "min", "max")


def class_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each sensor for good and failed shots."""
    shots = tb.shots_once(spark, base)
    return explore.class_means(shots, tb.double_columns(shots))


def period_means(spark: SparkSession, base: str) -> DataFrame:
    """Daily shots, failures and sensor means per mold."""
    shots = tb.shots_once(spark, base, ["mold_code", "registration_time", "cast_pressure", "molten_temp",
                                        "passorfail"])
    day = F.to_date("registration_time")
    out = shots.groupBy("mold_code", day.alias("day")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(F.col("passorfail") == 1).alias("failures"),
        F.avg("cast_pressure").alias("mean_cast_pressure"), F.avg("molten_temp").alias("mean_molten_temp"))
    return out.select("mold_code", "day", F.weekday("day").cast("int").alias("weekday"), "shots", "failures",
                      "mean_cast_pressure", "mean_molten_temp")


def fail_rate_by(spark: SparkSession, base: str) -> DataFrame:
    """Shots, failures and rate per mold and stirring time."""
    shots = tb.shots_once(spark, base, ["mold_code", "EMS_operation_time", "passorfail"])
    return explore.fail_rate_by(shots, ["mold_code", "EMS_operation_time"])


def fail_rate_grid(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate per mold and trial flag over the full grid."""
    shots = tb.shots_once(spark, base, ["mold_code", "tryshot_signal", "passorfail"])
    return explore.fail_rate_grid(shots.withColumn("flag", flag_code()), "mold_code", "flag", ["A", "D"])


def crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Mold by label counts with row shares."""
    return explore.crosstab(tb.shots_once(spark, base, ["mold_code", "passorfail"]), "mold_code")


def corr_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of rule-book sensors, long form."""
    shots = tb.shots_once(spark, base)
    rules = tb.read_table(spark, base, tb.FEATURE_RULES)
    feats = sorted({r.feature for r in rules.select("feature").collect()} & set(tb.double_columns(shots)))
    return explore.corr_matrix(shots, feats)


def corr_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of cast pressure and biscuit thickness overall and per label."""
    shots = tb.shots_once(spark, base, ["cast_pressure", "biscuit_thickness", "passorfail"])
    return explore.corr_by_group(shots, "cast_pressure", "biscuit_thickness")


ONCE = "WITH s AS (SELECT DISTINCT * FROM casting_shots)"

HISTOGRAM_SQL = ONCE + """,
v AS (SELECT cast_pressure AS x, passorfail AS label FROM s WHERE cast_pressure IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((x - r.lo) / r.w), 29) END::INTEGER AS bin, label
      FROM v, r),
c AS (SELECT bin, label, count(*) AS n FROM b GROUP BY bin, label),
l AS (SELECT 0 AS label UNION ALL SELECT 1 UNION ALL
      SELECT NULL WHERE EXISTS (SELECT 1 FROM v WHERE label IS NULL)),
sp AS (SELECT g.bin::INTEGER AS bin, l.label FROM l, range(0, 30) g(bin), r)
SELECT sp.bin, CAST(sp.label AS INTEGER) AS label, r.lo + sp.bin * r.w AS lower, r.lo + (sp.bin + 1) * r.w AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM sp CROSS JOIN r LEFT JOIN c ON sp.bin = c.bin AND sp.label IS NOT DISTINCT FROM c.label
"""

DENSITY_CURVE_SQL = ONCE + """,
v AS (SELECT molten_temp AS x FROM s WHERE molten_temp IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i::INTEGER AS grid_index, st.lo + (st.hi - st.lo) * i / 199.0 AS gx, st.n, st.sd * pow(st.n, -0.2) AS h
      FROM st, range(0, 200) t(i) WHERE st.n >= 2 AND st.sd > 0)
SELECT grid_index, gx AS x,
       sum(exp(-((gx - v.x) / h) * ((gx - v.x) / h) / 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, v GROUP BY grid_index, gx
"""

CATEGORY_COUNTS_SQL = ONCE + """,
c AS (SELECT working AS value, passorfail AS label, count(*) AS n FROM s GROUP BY working, passorfail),
t AS (SELECT value, sum(n) AS value_total FROM c GROUP BY value),
rk AS (SELECT value, value_total, dense_rank() OVER (ORDER BY value IS NULL, value_total DESC, value) AS value_rank FROM t)
SELECT c.value, CAST(c.label AS INTEGER) AS label, c.n::BIGINT AS n, rk.value_total::BIGINT AS value_total,
       rk.value_rank::INTEGER AS value_rank
FROM c JOIN rk ON c.value IS NOT DISTINCT FROM rk.value
"""

BOX_STATS_SQL = ONCE + """,
v AS (SELECT mold_code, cast_pressure AS x FROM s WHERE cast_pressure IS NOT NULL),
q AS (SELECT mold_code, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY mold_code)
SELECT q.mold_code, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM v JOIN q USING (mold_code) GROUP BY q.mold_code, q.n, q.q1, q.median, q.q3
"""

PERIOD_MEANS_SQL = ONCE + """
SELECT mold_code, CAST(registration_time AS DATE) AS day, (isodow(CAST(registration_time AS DATE)) - 1)::INTEGER AS weekday,
       count(*)::BIGINT AS shots, count(*) FILTER (WHERE passorfail = 1)::BIGINT AS failures,
       avg(cast_pressure) AS mean_cast_pressure, avg(molten_temp) AS mean_molten_temp
FROM s GROUP BY mold_code, CAST(registration_time AS DATE)
"""

FAIL_RATE_BY_SQL = ONCE + """
SELECT mold_code, EMS_operation_time, count(*)::BIGINT AS shots,
       count(*) FILTER (WHERE passorfail = 1)::BIGINT AS failures,
       (count(*) FILTER (WHERE passorfail = 1))::DOUBLE / count(*) AS rate
FROM s WHERE passorfail IS NOT NULL GROUP BY mold_code, EMS_operation_time
"""

FAIL_RATE_GRID_SQL = ONCE + """,
g AS (SELECT DISTINCT mold_code, f.flag FROM s, (VALUES ('A'), ('D')) f(flag)),
c AS (SELECT mold_code, CASE WHEN upper(trim(tryshot_signal)) = 'D' THEN 'D' ELSE 'A' END AS flag,
             count(*) AS shots, count(*) FILTER (WHERE passorfail = 1) AS failures
      FROM s WHERE passorfail IS NOT NULL GROUP BY ALL)
SELECT g.mold_code, g.flag, coalesce(c.shots, 0)::BIGINT AS shots, coalesce(c.failures, 0)::BIGINT AS failures,
       c.failures::DOUBLE / NULLIF(c.shots, 0) AS rate
FROM g LEFT JOIN c USING (mold_code, flag)
"""

CROSSTAB_SQL = ONCE + """
SELECT mold_code, count(*) FILTER (WHERE passorfail = 0)::BIGINT AS n_pass,
       count(*) FILTER (WHERE passorfail = 1)::BIGINT AS n_fail,
       (count(*) FILTER (WHERE passorfail = 0))::DOUBLE / count(*) AS share_pass,
       (count(*) FILTER (WHERE passorfail = 1))::DOUBLE / count(*) AS share_fail
FROM s WHERE passorfail IS NOT NULL GROUP BY mold_code
"""

CORR_BY_GROUP_SQL = ONCE + """,
p AS (SELECT cast_pressure AS a, biscuit_thickness AS b, passorfail AS label FROM s
      WHERE cast_pressure IS NOT NULL AND biscuit_thickness IS NOT NULL),
g AS (SELECT 'all' AS scope, NULL::INTEGER AS label, a, b FROM p
      UNION ALL SELECT 'label', label, a, b FROM p WHERE label IN (0, 1))
SELECT scope, label, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0 THEN corr(a, b) END AS r
FROM g GROUP BY scope, label
"""
