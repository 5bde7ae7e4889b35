"""Exploratory aggregations: the tables behind histograms, densities, box plots,
failure-rate breakdowns and correlation heat maps.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotwise.sources.tables import long_form


def histogram(df: DataFrame, column: str, bins: int = 30, label: str = "passorfail") -> DataFrame:
    """Equal-width bins over [min, max] per label; the max falls in the last bin; empty bins give n = 0.

    min / max come from one scalar aggregate; binning is a projection and the
    counts one grouped aggregate, joined onto a (bins x labels) spine.
    """
    vals = df.select(F.col(column).cast("double").alias("x"), F.col(label).alias("label")).where(
        F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1)))
    counts = vals.groupBy(b.cast("int").alias("bin"), "label").agg(F.count(F.lit(1)).alias("n"))
    labels = (vals.select("label").where(F.col("label").isNull()).limit(1)
              .unionByName(df.sparkSession.createDataFrame([(0,), (1,)], "label int")))
    spine = labels.select("label", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    spine = spine.where(rng.select(F.count("lo") > 0).scalar())
    counts = counts.select(F.col("bin").alias("_b"), F.col("label").alias("_l"), "n")
    out = spine.join(counts, (F.col("bin") == F.col("_b")) & F.col("label").eqNullSafe(F.col("_l")), "left"
                     ).select("bin", "label", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    return out.select(
        F.col("bin").cast("int"), F.col("label").cast("int"),
        (lo + F.col("bin") * width).alias("lower"), (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.col("n").cast("long"))


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian KDE (Scott's rule, h = s n^-1/5) evaluated on an even grid over [min, max].

    Values are first collapsed to (distinct value, count), so the kernel sum
    costs distinct values x grid points, accumulated by partial aggregation.
    """
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi"))
    n, s, lo, hi = (st.select(c).scalar() for c in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    distinct = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    grid = distinct.select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    g = lo + (hi - lo) * F.col("grid_index") / F.lit(float(points - 1))
    z = (g - F.col("x")) / h
    kern = F.col("c") * F.exp(-z * z / 2.0)
    dens = grid.groupBy("grid_index").agg(F.sum(kern).alias("_k"))
    out = dens.select(F.col("grid_index").cast("int"),
                      (lo + (hi - lo) * F.col("grid_index") / F.lit(float(points - 1))).alias("x"),
                      (F.col("_k") / (n * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
    return out.where((n >= 2) & (s > 0))


def category_counts(df: DataFrame, column: str, label: str = "passorfail") -> DataFrame:
    """Counts per stored value and label, values ranked by total (nulls are a value, ranked last)."""
    counts = df.groupBy(F.col(column).alias("value"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    # the counts frame has (distinct values x labels) rows; its windows are small
    totals = counts.withColumn("value_total", F.sum("n").over(Window.partitionBy("value")))
    per_value = totals.select("value", "value_total").distinct()
    ranked = per_value.withColumn("value_rank", F.dense_rank().over(
        Window.orderBy(F.col("value").isNull(), F.col("value_total").desc(), F.col("value"))))
    ranked = ranked.select(F.col("value").alias("_v"), "value_rank")
    return totals.join(ranked, F.col("value").eqNullSafe(F.col("_v"))).select(
        "value", F.col("label").cast("int"), F.col("n").cast("long"), F.col("value_total").cast("long"),
        F.col("value_rank").cast("int"))


def box_stats(df: DataFrame, column: str, key: str) -> DataFrame:
    """Quartiles, whiskers (last points inside 1.5 IQR) and outlier count per key."""
    vals = df.select(F.col(key), F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    q = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # one row per key: the join back is broadcast by adaptive execution once sized
    j = vals.join(q.select(key, "_lf", "_uf"), key)
    w = j.groupBy(key).agg(
        F.min(F.when(F.col("x") >= F.col("_lf"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_uf"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("_lf")) | (F.col("x") > F.col("_uf"))).alias("outliers"))
    return q.join(w, key).select(key, F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker",
                                 "upper_whisker", F.col("outliers").cast("long"))


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, nulls, mean, min and max per column (one aggregate, then long form)."""
    long_df = long_form(df, [], columns)
    return long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))


def class_means(df: DataFrame, columns: list[str], label: str = "passorfail") -> DataFrame:
    long_df = long_form(df.where(F.col(label).isNotNull()), [label], columns)
    out = long_df.groupBy("column_name").agg(
        F.avg(F.when(F.col(label) == 0, F.col("value"))).alias("mean_pass"),
        F.avg(F.when(F.col(label) == 1, F.col("value"))).alias("mean_fail"))
    return out.withColumn("diff", F.col("mean_fail") - F.col("mean_pass"))


def fail_rate_by(df: DataFrame, keys: list[str], label: str = "passorfail") -> DataFrame:
    lab = df.where(F.col(label).isNotNull())
    out = lab.groupBy(*keys).agg(F.count(F.lit(1)).alias("shots"),
                                 F.count_if(F.col(label) == 1).alias("failures"))
    return out.withColumn("rate", F.col("failures") / F.col("shots"))


def fail_rate_grid(df: DataFrame, key: str, flag: str, flags: list[str], label: str = "passorfail"
                   ) -> DataFrame:
    """Rate per key x flag over the full grid of keys present and the given flags."""
    keys = df.select(key).distinct()
    grid = keys.select(key, F.explode(F.array(*[F.lit(f) for f in flags])).alias("flag"))
    lab = df.where(F.col(label).isNotNull())
    counts = lab.groupBy(key, F.col(flag).alias("flag")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(F.col(label) == 1).alias("failures"))
    out = grid.join(counts, [key, "flag"], "left").na.fill(0, ["shots", "failures"])
    return out.select(key, "flag", F.col("shots").cast("long"), F.col("failures").cast("long"),
                      F.try_divide(F.col("failures").cast("double"), F.col("shots")).alias("rate"))


def crosstab(df: DataFrame, key: str, label: str = "passorfail") -> DataFrame:
    lab = df.where(F.col(label).isNotNull())
    out = lab.groupBy(key).agg(F.count_if(F.col(label) == 0).alias("n_pass"),
                               F.count_if(F.col(label) == 1).alias("n_fail"))
    tot = F.col("n_pass") + F.col("n_fail")
    return out.select(key, "n_pass", "n_fail", F.try_divide(F.col("n_pass").cast("double"), tot).alias("share_pass"),
                      F.try_divide(F.col("n_fail").cast("double"), tot).alias("share_fail"))


def _guarded_corr(a, b):
    """Pearson r on pairwise-complete rows; null when n < 2 or a side is constant there."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
    r = F.corr(xa, xb)
    ok = (F.count(xa) >= 2) & (F.stddev_pop(xa) > 0) & (F.stddev_pop(xb) > 0)
    return F.count(xa).alias("n"), F.when(ok, r).alias("r")


def corr_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every pair (a < b by name), pairwise complete, in long form.

    Each row emits one (a, b, x, y) item per pair where both values are
    present; a grouped aggregate by pair then needs only one small hash map
    per task (one entry per pair) before the shuffle.
    """
    cols = sorted(columns)
    pairs = list(combinations(cols, 2))
    if not pairs:
        return df.sparkSession.createDataFrame([], "a string, b string, n bigint, r double")
    items = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                    F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                             F.col(b).cast("double").alias("y"))) for a, b in pairs]
    long_df = df.select(F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("_p")).select("_p.*")
    agg = long_df.groupBy("a", "b").agg(*_guarded_corr("x", "y"))
    names = df.sparkSession.createDataFrame(pairs, "a string, b string")
    out = names.join(agg, ["a", "b"], "left")
    return out.select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "r")


def corr_by_group(df: DataFrame, a: str, b: str, label: str = "passorfail") -> DataFrame:
    """One pair's correlation overall and within each label (a rollup over the label)."""
    pair = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    n, r = _guarded_corr(a, b)
    out = pair.rollup(label).agg(n, r, F.grouping(label).alias("_g"))
    out = out.where((F.col("_g") == 1) | F.col(label).isin(0, 1))
    return out.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("label")).alias("scope"),
                      F.when(F.col("_g") == 0, F.col(label)).cast("int").alias("label"),
                      F.col("n").cast("long"), "r")
