"""Failure-rate sweeps over integer thresholds and the control limits found from them.

For a sensor x and integer threshold t, ``x <= t`` holds exactly when
``ceil(x) <= t`` and ``x >= t`` exactly when ``floor(x) >= t``.  So the whole
sweep needs one aggregation of the rows into (feature, floor, ceil) buckets,
a spine of thresholds per feature, and running sums over that small spine,
instead of one scan per threshold.  Windows are partitioned by
(feature, side) and run over the spine, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_ROWS = 5
HARD_JUMP = 0.1
CAUTION_JUMP = 0.025
SMOOTH_HALF_WIDTH = 2  # centred 5-point window


def _bucket_counts(long_df: DataFrame, label: str) -> DataFrame:
    """(feature, x) -> n, failures, labelled; distinct values only."""
    return (long_df.where(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col(label) == 1).alias("failures"),
                 F.count(label).alias("labelled")))


def sweep_long(long_df: DataFrame, label: str = "passorfail") -> DataFrame:
    """Threshold sweep for every feature of a long ``(feature, value, label)`` table.

    Returns (feature, side, t, step, n, failures, rate, smoothed).
    """
    vals = _bucket_counts(long_df, label)
    # median (linear interpolation, weighted by the counts), min and max, truncated toward zero
    stats = (vals.groupBy("feature")
             .agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("m"),
                  F.min("value").alias("lo"), F.max("value").alias("hi"))
             .select("feature",
                     F.col("m").cast("long").alias("m"),
                     F.col("lo").cast("long").alias("lo"),
                     F.col("hi").cast("long").alias("hi")))
    low_b = (vals.groupBy("feature", F.ceil("value").alias("t"))
             .agg(F.sum("n").alias("n"), F.sum("failures").alias("failures"),
                  F.sum("labelled").alias("labelled"))
             .withColumn("side", F.lit("low")))
    high_b = (vals.groupBy("feature", F.floor("value").alias("t"))
              .agg(F.sum("n").alias("n"), F.sum("failures").alias("failures"),
                   F.sum("labelled").alias("labelled"))
              .withColumn("side", F.lit("high")))
    buckets = low_b.unionByName(high_b)

    spine = stats.select(
        "feature", "m",
        F.explode(F.array(
            F.struct(F.lit("low").alias("side"), F.sequence("lo", "m").alias("ts")),
            F.struct(F.lit("high").alias("side"), F.sequence("m", "hi").alias("ts")),
        )).alias("s"))
    spine = spine.select("feature", "m", F.col("s.side").alias("side"),
                         F.explode("s.ts").alias("t"))
    # Buckets below the low spine (or above the high one) never exist: ceil(x) >= trunc(min)
    # and floor(x) <= trunc(max).  Buckets beyond the median are dropped by the join.
    j = spine.join(buckets, ["feature", "side", "t"], "left").na.fill(0, ["n", "failures", "labelled"])
    step = F.when(F.col("side") == "low", F.col("m") - F.col("t")).otherwise(F.col("t") - F.col("m"))
    j = j.withColumn("step", step.cast("int"))
    # cumulative from the tail inward: low side accumulates t ascending, high side t descending
    cum = Window.partitionBy("feature", "side").orderBy(
        F.when(F.col("side") == "low", F.col("t")).otherwise(-F.col("t"))
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = (j.withColumn("n", F.sum("n").over(cum))
         .withColumn("failures", F.sum("failures").over(cum))
         .withColumn("labelled", F.sum("labelled").over(cum)))
    rate = F.when(F.col("n") >= MIN_ROWS, F.try_divide(F.col("failures").cast("double"), F.col("labelled")))
    j = j.withColumn("rate", rate)
    centred = Window.partitionBy("feature", "side").orderBy("step").rowsBetween(
        -SMOOTH_HALF_WIDTH, SMOOTH_HALF_WIDTH)
    j = j.withColumn("smoothed", F.avg("rate").over(centred))
    return j.select("feature", "side", F.col("t").cast("long").alias("t"), "step",
                    F.col("n").cast("long").alias("n"), F.col("failures").cast("long").alias("failures"),
                    "rate", "smoothed")


def first_jump(sweep: DataFrame, value: str, jump: float, out: str) -> DataFrame:
    """First threshold in sweep order whose ``value`` differs from the next one by >= ``jump``."""
    w = Window.partitionBy("feature", "side").orderBy("step")
    nxt = F.lead(value).over(w)
    flagged = sweep.withColumn("_next", nxt).where(
        F.col(value).isNotNull() & F.col("_next").isNotNull()
        & (F.abs(F.col(value) - F.col("_next")) >= F.lit(jump)))
    return flagged.groupBy("feature", "side").agg(F.min_by("t", "step").cast("double").alias(out))


def limits_from_sweep(sweep: DataFrame) -> DataFrame:
    """(feature, side, hard_limit, caution_limit); caution null when it equals hard."""
    hard = first_jump(sweep, "rate", HARD_JUMP, "hard_limit")
    caution = first_jump(sweep, "smoothed", CAUTION_JUMP, "caution_limit")
    out = hard.join(caution, ["feature", "side"], "full")
    return out.select(
        "feature", "side", "hard_limit",
        F.when(F.col("caution_limit") == F.col("hard_limit"), F.lit(None).cast("double"))
         .otherwise(F.col("caution_limit")).alias("caution_limit"))


def threshold_sweep(df: DataFrame, value_col: str, label: str = "passorfail") -> DataFrame:
    """Single-sensor sweep: (side, t, step, n, failures, rate, smoothed)."""
    long_df = df.select(F.lit(value_col).alias("feature"),
                        F.col(value_col).cast("double").alias("value"), F.col(label))
    return sweep_long(long_df, label).drop("feature")


def control_limits(df: DataFrame, features: list[str], label: str = "passorfail") -> DataFrame:
    """Hard and caution limits of many sensors from one scan."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    long_df = df.select(F.col(label), *cols).unpivot([label], features, "feature", "value")
    return limits_from_sweep(sweep_long(long_df, label))
