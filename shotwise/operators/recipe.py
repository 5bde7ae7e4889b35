"""Settings that have proved themselves: the longest unbroken series of good rows of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotwise.operators import ordered
from shotwise.sources.tables import long_form


def stretches(df: DataFrame, keys: list[str], kind: Column, ts: str = "registration_time", id_col: str = "id") -> DataFrame:
    """The rows with a ``kind``, and the number of their ``stretch``.

    A stretch is a maximal series of consecutive rows of the same keys and kind; a row without a kind ends it.
    """
    named = df.withColumn("_kind", kind)
    named = ordered.series_context(named, keys, ts, id_col, previous=("_before", F.col("_kind"))).drop(ordered.CHUNK)
    starts = (~F.col("_kind").eqNullSafe(F.col("_before"))).cast("int")
    numbered = ordered.series_context(named, keys, ts, id_col, running=[("stretch", starts)])
    return numbered.where(F.col("_kind").isNotNull()).drop("_kind", "_before", ordered.CHUNK)


def golden_settings(shots: DataFrame, features: list[str], unmeasured: dict[str, float], group: str = "mold_code", line: str = "line",
                    label: str = "passorfail") -> DataFrame:
    """Median and quartiles of ``features`` in each group's longest stretch of good rows on one line.

    Of equally long stretches the earliest counts.  Nulls and ``unmeasured``
    values are left out; a feature without any other value has null settings.
    """
    runs = stretches(shots.select("id", line, group, "registration_time", label, *features), [line], F.when(F.col(label) == 0, F.col(group)))
    at = F.struct("registration_time", "id")
    ends = runs.groupBy(group, line, "stretch").agg(F.count("*").alias("shots"), F.min(at).alias("first"), F.max(at).alias("last"))
    best = ends.groupBy(group).agg(F.min(F.struct((-F.col("shots")).alias("fewer"), "first", "last", line, "stretch")).alias("best"))
    best = best.select(group, f"best.{line}", "best.stretch", F.col("best.first.id").alias("first_id"), F.col("best.last.id").alias("last_id"),
                       (-F.col("best.fewer")).alias("shots"))
    about = [group, line, "first_id", "last_id", "shots"]
    values = long_form(runs.join(best, [group, line, "stretch"]), about, features, "feature")
    for feature, value in unmeasured.items():
        values = values.withColumn("value", F.when((F.col("feature") != feature) | (F.col("value") != value), F.col("value")))
    found = values.groupBy(*about, "feature").agg(F.percentile("value", F.array(*map(F.lit, (0.5, 0.25, 0.75)))).alias("q"))
    return found.select(group, "feature", line, "first_id", "last_id", "shots", F.get("q", F.lit(0)).alias("setting"),
                        F.get("q", F.lit(1)).alias("low"), F.get("q", F.lit(2)).alias("high"))
