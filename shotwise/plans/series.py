"""Time-series jobs: hourly resampling, gap segments, shot traces, warm-up failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.operators import ordered, recipe
from shotwise.plans.cleaning import cleaned_shots
from shotwise.session import even_tasks, materialize
from shotwise.sources import tables as tb


def resample_mean(spark: SparkSession, base: str, column: str = "cast_pressure") -> DataFrame:
    """Hourly shots, value count and mean per mold; empty hours between first and last shot kept."""
    shots = tb.shots_once(spark, base, ["mold_code", "registration_time", column])
    hour = F.date_trunc("hour", F.col("registration_time")).cast("timestamp_ntz")
    agg = shots.groupBy("mold_code", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("shots"), F.count(column).alias("n"), F.avg(column).alias("mean"))
    span = agg.groupBy("mold_code").agg(F.min("hour_start").alias("_a"), F.max("hour_start").alias("_b"))
    spine = span.select("mold_code", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    out = spine.join(agg, ["mold_code", "hour_start"], "left").na.fill(0, ["shots", "n"])
    return out.select("mold_code", "hour_start", F.col("shots").cast("long"), F.col("n").cast("long"), "mean")


def gap_segments(spark: SparkSession, base: str, column: str = "cast_pressure", gap_seconds: int = 3600
                 ) -> DataFrame:
    """Segment number per line-and-mold series; a gap of more than an hour starts a new segment."""
    shots = tb.shots_once(spark, base, ["line", "mold_code", "registration_time", column]).where(
        F.col(column).isNotNull())
    keys = ["line", "mold_code"]
    ts = "registration_time"
    df = ordered.series_context(shots, keys, ts, "id", previous=("_prev_ts", F.col(ts))).drop(ordered.CHUNK)
    brk = (F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(F.col("_prev_ts").cast("timestamp"))
           > gap_seconds * 1_000_000)
    df = df.withColumn("_brk", F.coalesce(brk, F.lit(False)).cast("int"))
    df = ordered.series_context(df, keys, ts, "id", running=[("segment", F.col("_brk"))])
    return df.select("id", "line", "mold_code", ts, F.col("segment").cast("int"))


def shot_trace(spark: SparkSession, base: str, column: str = "sleeve_temperature") -> DataFrame:
    """A sensor along the daily shot counter per mold: shots, values, mean and failures per counter value."""
    shots = tb.shots_once(spark, base, ["mold_code", "count", column, "passorfail"])
    return shots.groupBy("mold_code", "count").agg(
        F.count(F.lit(1)).alias("shots"), F.count(column).alias("n"), F.avg(column).alias("mean"),
        F.count_if(F.col("passorfail") == 1).alias("failures"))


def warmup_fail_rate(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Failure rate of the first k and last k shots of each production run against the rest."""
    shots = tb.shots_once(spark, base, ["line", "registration_time", "count", "passorfail"])
    keys, ts = ["line"], "registration_time"
    df = ordered.series_context(shots, keys, ts, "id", previous=("_prev_count", F.col("count"))).drop(ordered.CHUNK)
    start = F.col("_prev_count").isNull() | (F.col("count") <= F.col("_prev_count"))
    df = df.withColumn("_start", start.cast("int"))
    df = ordered.series_context(df, keys, ts, "id", position="_pos", running=[("_run", F.col("_start"))])
    runs = df.groupBy("line", "_run").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_len"))
    j = df.join(runs, ["line", "_run"])
    idx = F.col("_pos") - F.col("_first")
    phase = (F.when(idx < k, F.lit("first")).when(idx >= F.col("_len") - k, F.lit("last"))
             .otherwise(F.lit("middle")))
    lab = j.where(F.col("passorfail").isNotNull()).withColumn("phase", phase)
    out = lab.groupBy("phase").agg(F.count(F.lit(1)).alias("shots"),
                                   F.count_if(F.col("passorfail") == 1).alias("failures"))
    return out.withColumn("rate", F.col("failures") / F.col("shots"))


def golden_recipe(spark: SparkSession, base: str) -> DataFrame:
    """Each mold's adjustable settings during its longest series of good shots, to reproduce good parts by."""
    shots = cleaned_shots(spark, base)
    # the rule book is a fixed, small table
    adjustable = {r[0] for r in tb.read_table(spark, base, tb.FEATURE_RULES).where("adjustable").select("feature").collect()}
    features = [c for c in tb.numeric_columns(shots) if c in adjustable]
    with even_tasks(spark, shots.count()):
        return materialize(recipe.golden_settings(shots, features, {"molten_volume": -1.0}), "golden-recipe")


ONCE = "WITH s AS (SELECT DISTINCT * FROM casting_shots)"

SHOT_TRACE_SQL = ONCE + """
SELECT mold_code, count, count(*)::BIGINT AS shots, count(sleeve_temperature)::BIGINT AS n,
       avg(sleeve_temperature) AS mean, count(*) FILTER (WHERE passorfail = 1)::BIGINT AS failures
FROM s GROUP BY mold_code, count
"""

RESAMPLE_MEAN_SQL = ONCE + """,
a AS (SELECT mold_code, date_trunc('hour', registration_time) AS hour_start, count(*) AS shots,
             count(cast_pressure) AS n, avg(cast_pressure) AS mean FROM s GROUP BY ALL),
sp AS (SELECT mold_code, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
       FROM a GROUP BY mold_code)
SELECT sp.mold_code, sp.hour_start::TIMESTAMP AS hour_start, coalesce(a.shots, 0)::BIGINT AS shots,
       coalesce(a.n, 0)::BIGINT AS n, a.mean
FROM sp LEFT JOIN a USING (mold_code, hour_start)
"""

GAP_SEGMENTS_SQL = ONCE + """,
v AS (SELECT id, line, mold_code, registration_time,
             lag(registration_time) OVER (PARTITION BY line, mold_code ORDER BY registration_time, id) AS prev
      FROM s WHERE cast_pressure IS NOT NULL)
SELECT id, line, mold_code, registration_time,
       (sum(CASE WHEN registration_time - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
          OVER (PARTITION BY line, mold_code ORDER BY registration_time, id ROWS UNBOUNDED PRECEDING))::INTEGER AS segment
FROM v
"""

WARMUP_FAIL_RATE_SQL = ONCE + """,
o AS (SELECT id, line, registration_time, count, passorfail,
             row_number() OVER (PARTITION BY line ORDER BY registration_time, id) AS pos,
             lag(count) OVER (PARTITION BY line ORDER BY registration_time, id) AS prev_count FROM s),
r AS (SELECT *, sum(CASE WHEN prev_count IS NULL OR count <= prev_count THEN 1 ELSE 0 END)
                  OVER (PARTITION BY line ORDER BY registration_time, id ROWS UNBOUNDED PRECEDING) AS run FROM o),
l AS (SELECT *, pos - min(pos) OVER (PARTITION BY line, run) AS idx, count(*) OVER (PARTITION BY line, run) AS len FROM r)
SELECT CASE WHEN idx < 5 THEN 'first' WHEN idx >= len - 5 THEN 'last' ELSE 'middle' END AS phase,
       count(*)::BIGINT AS shots, count(*) FILTER (WHERE passorfail = 1)::BIGINT AS failures,
       (count(*) FILTER (WHERE passorfail = 1))::DOUBLE / count(*) AS rate
FROM l WHERE passorfail IS NOT NULL GROUP BY 1
"""
