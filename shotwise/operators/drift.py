"""How far the distribution of a reading has moved between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotwise.session import materialize


def distribution_shift(readings: DataFrame, keys: list[str], value: str = "value", late: str = "late") -> DataFrame:
    """Per ``keys`` the readings and means of both periods, and the largest gap between their distributions.

    ``late`` tells the later period's rows from the earlier one's.  The distance
    is the largest difference, over all values, between the shares of readings up
    to that value: 0 for equal distributions, 1 for those that don't overlap.  Null
    readings are left out, and so are keys without readings in both periods.

    Equal values are counted first.  The values of a key are then dealt to
    ranges, each summed up by itself and moved up by the totals of those below,
    so that no key needs a task of its own.
    """
    counts = (readings.where(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count_if(~F.col(late)).alias("old"), F.count_if(F.col(late)).alias("new")))
    # Written, as a repeated task could draw other borders.
    dealt = materialize(counts.repartitionByRange(*keys, value).withColumn("range", F.spark_partition_id()), "value-counts")

    below = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    ranges = dealt.groupBy(*keys, "range").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("old", "new")], *[F.sum(F.col(c) * F.col(value)).alias(f"{c}_sum") for c in ("old", "new")])
    facts = ranges.select(*keys, "range", *[x for c in ("old", "new") for x in (
        F.coalesce(F.sum(f"{c}_rows").over(below), F.lit(0)).alias(f"{c}_below"), F.sum(f"{c}_rows").over(whole).alias(f"{c}_all"),
        (F.sum(f"{c}_sum").over(whole) / F.nullif(F.sum(f"{c}_rows").over(whole), F.lit(0))).alias(f"{c}_mean"))])

    upto = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.select(*keys, "range", F.sum("old").over(upto).alias("old"), F.sum("new").over(upto).alias("new"))
    both = summed.join(facts.where("old_all > 0 and new_all > 0"), [*keys, "range"])
    old, new = ((F.col(c) + F.col(f"{c}_below")) / F.col(f"{c}_all") for c in ("old", "new"))
    return both.groupBy(*keys).agg(
        F.first("old_all").alias("baseline_shots"), F.first("new_all").alias("current_shots"),
        F.first("old_mean").alias("baseline_mean"), F.first("new_mean").alias("current_mean"), F.max(F.abs(old - new)).alias("distance"))
