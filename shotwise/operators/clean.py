"""Cleaning operators and the shop's ordered cleaning recipe.

Order-dependent steps (consecutive repeats, neighbour interpolation and
back-filling) run through :mod:`shotwise.operators.ordered`, so their windows
are partitioned by series and hour and never by series alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotwise.operators import ordered
from shotwise.session import even_tasks, frees_shuffles, materialize, scratch_table
from shotwise.sources.tables import SENTINEL, double_columns

# Columns that differ between a shot and a repeat of it.
REPEAT_EXEMPT = ("id", "registration_time", "date", "time", "received_at")
SPIKE_BOUND = 1000.0


def dedup_consecutive(df: DataFrame, keys=("line",), ts: str = "registration_time", id_col: str = "id",
                      exempt=REPEAT_EXEMPT) -> DataFrame:
    """Drop rows equal to the previous row of their series in every non-exempt column.

    Two nulls count as equal and text is compared exactly.
    """
    keys = list(keys)
    compare = [c for c in df.columns if c not in exempt and c not in keys]
    value = F.struct(*[F.col(c).alias(c) for c in compare])
    with_prev = ordered.series_context(df, keys, ts, id_col, previous=("_prev", value))
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in compare], F.lit(True))
    repeat = F.col("_prev").isNotNull() & same
    return with_prev.where(~repeat).drop("_prev", ordered.CHUNK)


def interpolate_columns(df: DataFrame, specs: list[tuple[str, Column, bool]], keys=("line", "mold_code"),
                        ts: str = "registration_time", id_col: str = "id",
                        flags: dict[str, str] | None = None) -> DataFrame:
    """Replace invalid values by linear interpolation by position between valid neighbours.

    ``specs`` lists ``(column, invalid condition, null counts as invalid)``;
    all columns share one pass over the series.  Positions count every row of
    the series.  With a valid value on one side only, that value is used; with
    none, the value becomes null.  A null is never a valid neighbour.
    """
    keys = list(keys)
    flags = flags or {}
    nearest = []
    for column, invalid, null_invalid in specs:
        bad = F.coalesce(invalid, F.lit(False))
        if null_invalid:
            bad = bad | F.col(column).isNull()
        df = df.withColumn(f"_bad_{column}", bad)
        good = ~F.col(f"_bad_{column}") & F.col(column).isNotNull()
        nearest.append((f"_n_{column}", F.col(column).cast("double"), good))
    df = ordered.series_context(df, keys, ts, id_col, position="_pos", nearest=nearest)
    for column, _, _ in specs:
        bf, af = f"_n_{column}_before", f"_n_{column}_after"
        b_v, b_p, a_v, a_p = F.col(f"{bf}.v"), F.col(f"{bf}.p"), F.col(f"{af}.v"), F.col(f"{af}.p")
        interp = b_v + (a_v - b_v) * (F.col("_pos") - b_p).cast("double") / (a_p - b_p).cast("double")
        filled = (F.when(F.col(bf).isNotNull() & F.col(af).isNotNull(), interp)
                  .when(F.col(bf).isNotNull(), b_v)
                  .otherwise(a_v))
        df = df.withColumn(column, F.when(F.col(f"_bad_{column}"), filled)
                           .otherwise(F.col(column).cast("double")))
        if column in flags:
            df = df.withColumn(flags[column], F.col(f"_bad_{column}"))
        df = df.drop(f"_bad_{column}", bf, af)
    return df.drop("_pos", ordered.CHUNK)


def interpolate_neighbors(df: DataFrame, column: str, invalid: Column, keys=("line", "mold_code"),
                          ts: str = "registration_time", id_col: str = "id",
                          flag: str | None = None, null_invalid: bool = True) -> DataFrame:
    """Single-column form of :func:`interpolate_columns`."""
    return interpolate_columns(df, [(column, invalid, null_invalid)], keys, ts, id_col,
                               {column: flag} if flag else None)


def backfill_sentinel(df: DataFrame, column: str, sentinel: float = SENTINEL, keys=("line",),
                      ts: str = "registration_time", id_col: str = "id") -> DataFrame:
    """A sentinel reading takes the next valid value of its series, else the previous one."""
    keys = list(keys)
    bad = F.col(column) == F.lit(sentinel)
    good = F.col(column).isNotNull() & ~bad
    df = ordered.series_context(df, keys, ts, id_col, nearest=[("_nb", F.col(column), good)])
    fixed = F.when(bad, F.coalesce(F.col("_nb_after.v"), F.col("_nb_before.v"), F.col(column))) \
        .otherwise(F.col(column))
    return df.withColumn(column, fixed).drop("_nb_after", "_nb_before", ordered.CHUNK)


def replace_with_median(df: DataFrame, column: str, bound: float = SPIKE_BOUND) -> DataFrame:
    """Values at or above ``bound`` take the exact median of the values below it; nulls stay null.

    The median is one global aggregate evaluated once as a scalar subquery.
    """
    med = df.agg(F.median(F.when(F.col(column) < bound, F.col(column)))).scalar()
    return df.withColumn(column, F.when(F.col(column) >= bound, med).otherwise(F.col(column)))


def replace_from_column(df: DataFrame, column: str, source: str, bad_value: float = 0.0) -> DataFrame:
    return df.withColumn(column, F.when(F.col(column) == bad_value, F.col(source)).otherwise(F.col(column)))


def replace_with_group_mean(df: DataFrame, column: str, group: str, bad_value: float = 0.0) -> DataFrame:
    """``bad_value`` takes its group's mean of the other non-null values.

    The group means are a small aggregate (one row per group); the join back
    lets adaptive execution broadcast it once its size is known.
    """
    means = df.groupBy(group).agg(F.avg(F.when(F.col(column) != bad_value, F.col(column))).alias("_gmean"))
    return (df.join(means, group, "left")
            .withColumn(column, F.when(F.col(column) == bad_value, F.col("_gmean")).otherwise(F.col(column)))
            .drop("_gmean"))


def null_count(columns: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns], F.lit(0))


def drop_sparse_rows(df: DataFrame, columns: list[str], at_least: int) -> DataFrame:
    """Drop rows with ``at_least`` or more nulls among ``columns``."""
    return df.where(null_count(columns) < at_least)


def drop_listed_rows(df: DataFrame, rejects: DataFrame, key: str = "id") -> DataFrame:
    """Remove rows whose key appears in a reject list (anti join; repeats in the list are harmless)."""
    return df.join(rejects.select(key), key, "left_anti")


# A row with this many sensor readings missing says nothing about its shot.
MANY_NULLS = 17

DROPPING_STEPS = ("unique", "consecutive_repeats", "rejects", "sparse_rows")


def _marked(shots: DataFrame, rejects: DataFrame) -> DataFrame:
    """The shots with the step that drops them as ``_dropped``, decided within each hour of a line.

    ``_first`` and ``_last`` mark the ends of the hours, whose neighbours are elsewhere.
    """
    listed = rejects.select("id").distinct().withColumn("_listed", F.lit(True))
    place = Window.partitionBy("line", ordered.CHUNK).orderBy("registration_time", "id")
    previous, row = F.lag("id").over(place), _compared(shots)
    doubles = double_columns(shots)
    unique, repeats, rejected, sparse = DROPPING_STEPS
    dropped = (F.when(previous == F.col("id"), unique)
               .when(previous.isNotNull() & row.eqNullSafe(F.lag(row).over(place)), repeats)
               .when(F.col("_listed"), rejected)
               .when(null_count(doubles) >= min(MANY_NULLS, len(doubles)), sparse))
    return (shots.join(listed, "id", "left").withColumn(ordered.CHUNK, ordered.chunk_of("registration_time"))
            .select(*shots.columns, dropped.alias("_dropped"), previous.isNull().alias("_first"),
                    F.lead("id").over(place).isNull().alias("_last")))


def _compared(shots: DataFrame) -> Column:
    return F.struct(*[c for c in shots.columns if c not in REPEAT_EXEMPT and not c.startswith("_")])


def _repeats_across_hours(marked: DataFrame) -> DataFrame:
    """Ids of first shots of an hour that repeat the last shot before it on their line."""
    # A shot delivered twice can be both ends of its hour; the first end comes first.
    line = Window.partitionBy("line").orderBy("registration_time", "id", F.col("_first").desc())
    ends = marked.where("_first or _last").select("id", "line", "registration_time", "_first", _compared(marked).alias("row"))
    before = ends.withColumn("before", F.lag("row").over(line))
    return before.where(F.col("_first") & F.col("before").isNotNull() & F.col("row").eqNullSafe(F.col("before"))).select("id")


def _repaired(df: DataFrame) -> DataFrame:
    """Fill constants and replace invalid readings; only the readings concerned travel through the ordered steps."""
    series = ["id", "line", "mold_code", "registration_time"]
    filled = interpolate_columns(
        df.select(*series, "molten_temp", "sleeve_temperature"),
        [("molten_temp", F.col("molten_temp") <= 100, True), ("sleeve_temperature", F.col("sleeve_temperature") == SENTINEL, False)],
        flags={"molten_temp": "_no_melt", "sleeve_temperature": "_no_sleeve"})
    filled = filled.where("_no_melt or _no_sleeve").select("id", "_no_melt", "_no_sleeve", F.col("molten_temp").alias("_melt"),
                                                           F.col("sleeve_temperature").alias("_sleeve"))
    coolant = backfill_sentinel(df.select(*series, "Coolant_temperature", F.col("Coolant_temperature").alias("_read")), "Coolant_temperature")
    coolant = coolant.where(F.col("_read") == SENTINEL).select("id", F.col("Coolant_temperature").alias("_coolant"))
    out = df.join(filled, "id", "left").join(coolant, "id", "left").withColumns({
        "tryshot_signal": F.coalesce(F.upper(F.trim("tryshot_signal")), F.lit("A")),
        "molten_volume": F.coalesce("molten_volume", F.lit(-1.0)),
        "molten_temp": F.when(F.col("_no_melt"), F.col("_melt")).otherwise(F.col("molten_temp")),
        "sleeve_temperature": F.when(F.col("_no_sleeve"), F.col("_sleeve")).otherwise(F.col("sleeve_temperature")),
        "Coolant_temperature": F.coalesce("_coolant", "Coolant_temperature")})
    out = replace_from_column(out, "production_cycletime", "facility_operation_cycleTime").select(*df.columns)
    means = (df.groupBy("mold_code").agg(F.avg(F.when(F.col("physical_strength") != 0, F.col("physical_strength"))).alias("_mean")))
    strength = F.when(F.col("physical_strength") == 0, F.col("_mean")).otherwise(F.col("physical_strength"))
    return out.join(means, "mold_code", "left").withColumn("physical_strength", strength).select(*df.columns)


@frees_shuffles
def clean_recipe(shots: DataFrame, rejects: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The ordered cleaning recipe: the cleaned table, written once, and the rows left after each step.

    Shots delivered twice, repeats of the previous shot of their line, listed
    shots and those without any reading are dropped, in this order.  Then
    constants are filled in and invalid readings replaced, which keeps all rows.
    """
    with even_tasks(shots.sparkSession, shots.count()), \
            scratch_table(_marked(shots, rejects), "marked-shots") as marked, \
            scratch_table(_repeats_across_hours(marked), "repeats") as across:
        unique, repeats, *_ = DROPPING_STEPS
        again = F.col("_again") & ~F.col("_dropped").eqNullSafe(unique)
        decided = (marked.join(across.distinct().withColumn("_again", F.lit(True)), "id", "left")
                   .withColumn("_dropped", F.when(again, repeats).otherwise(F.col("_dropped"))))
        gone = {r["_dropped"]: r["count"] for r in decided.groupBy("_dropped").count().collect()}
        left = {"input": sum(gone.values())}
        for step in DROPPING_STEPS:
            left[step] = list(left.values())[-1] - gone.get(step, 0)
        kept = decided.where(F.col("_dropped").isNull()).select(*shots.columns)
        return materialize(_repaired(kept), "clean-shots"), left
