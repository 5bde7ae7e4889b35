"""Profiling aggregations: table shape, nulls, distinct values, distributions.

Wide statistics are computed as one aggregate over the table (one pass, one
small shuffle of partial aggregates) and only then reshaped into long form,
so the row count is never multiplied before the map-side combine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotwise.functions.text import strict_date, strict_timestamp
from shotwise.sources.tables import long_form, type_family


def _stack_one_row(row_df: DataFrame, names: list[str], fields: list[str], name_col: str = "column_name",
                   keep: tuple = ()) -> DataFrame:
    """Turn a one-row frame with columns ``{field}__{name}`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col), *[F.col(f"`{f}__{n}`").alias(f) for f in fields])
               for n in names]
    return row_df.select(*keep, F.explode(F.array(*structs)).alias("_s")).select(*keep, "_s.*")


def table_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, columns holding nulls and columns per type family, in one pass."""
    fams = [type_family(f.dataType) for f in df.schema.fields]
    has_null = [F.max(F.col(f"`{c}`").isNull().cast("int")) for c in df.columns]
    n_null_cols = reduce(lambda a, b: a + b, [F.coalesce(h, F.lit(0)) for h in has_null], F.lit(0))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        n_null_cols.cast("int").alias("n_null_columns"),
        F.lit(fams.count("numeric")).cast("int").alias("n_numeric"),
        F.lit(fams.count("text")).cast("int").alias("n_text"),
        F.lit(fams.count("time")).cast("int").alias("n_time"),
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, nulls, mean, sample std, min, exact quartiles and max per column."""
    long_df = long_form(df, [], columns)
    stats = long_df.groupBy("column_name").agg(
        F.count("value").alias("n"),
        (F.count(F.lit(1)) - F.count("value")).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("value").alias("max"),
    )
    return stats.select("column_name", "n", "nulls", "mean", "std", "min",
                        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                        "max")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows and null_count (one aggregate over the table)."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count__{c}") for c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _stack_one_row(row, df.columns, ["null_count"], keep=("_rows",))


def missing_by_column(df: DataFrame, top: int = 10) -> DataFrame:
    """Columns ranked by null count (ties by name), with percent; columns without nulls left out."""
    nc = null_counts(df).where(F.col("null_count") > 0)
    # one row per column: a tiny frame, so a global ordering is cheap here
    ranked = nc.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("null_count").desc(), F.col("column_name"))))
    return ranked.where(F.col("rank") <= top).select(
        F.col("rank").cast("int").alias("rank"), "column_name", F.col("null_count").cast("long"),
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct"))


def missing_per_row(df: DataFrame) -> DataFrame:
    n_null = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("int") for c in df.columns], F.lit(0))
    return df.groupBy(n_null.cast("int").alias("n_null")).agg(F.count(F.lit(1)).alias("shots"))


def missing_rate_by(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Null rate of each column per key: one grouped aggregate, then unpivoted."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in columns]
    wide = df.groupBy(key).agg(F.count(F.lit(1)).alias("shots"), *aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"nulls__{c}").alias("nulls")) for c in columns]
    long_df = wide.select(key, "shots", F.explode(F.array(*structs)).alias("_s")).select(key, "shots", "_s.*")
    return long_df.select(key, "column_name", "shots", "nulls",
                          (F.col("nulls") / F.col("shots")).alias("null_rate"))


def values_as_text(df: DataFrame) -> DataFrame:
    """(column_name, value) with every value as text; floating -0.0 folded into 0.0."""
    def text(f):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        return c.cast("string").alias(f.name)
    wide = df.select(*[text(f) for f in df.schema.fields])
    return wide.unpivot([], df.columns, "column_name", "value")


def _all_columns(df: DataFrame, per_col: DataFrame) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(per_col, "column_name", "left").na.fill(0, ["n_distinct"])


def distinct_profile(df: DataFrame, level_column: str | None = "mold_code") -> DataFrame:
    """Exact distinct non-null count per column; sorted levels of one low-cardinality column.

    Values are unpivoted to (column, value) and counted with a single
    distinct aggregate, which Spark runs as two hash aggregations: by
    (column, value), then by column.
    """
    long_df = values_as_text(df)
    per_col = long_df.groupBy("column_name").agg(F.count_distinct("value").alias("n_distinct"))
    out = _all_columns(df, per_col)
    if level_column:
        levels = F.array_sort(F.collect_set(F.col(level_column).cast("string")))
        lv = df.agg(levels.alias("_levels")).scalar()
        out = out.withColumn("levels", F.when(F.col("column_name") == level_column, lv))
    else:
        out = out.withColumn("levels", F.lit(None).cast("array<string>"))
    return out.select("column_name", F.col("n_distinct").cast("long"), "levels")


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column (relative standard deviation ``rsd``).

    One sketch per column over the unpivoted values: a fixed-size sketch per
    group, merged across partitions, independent of the data size.
    """
    long_df = values_as_text(df)
    per_col = long_df.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n_distinct"))
    return _all_columns(df, per_col).select("column_name", F.col("n_distinct").cast("long"))


def approx_quartiles(df: DataFrame, key: str, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per key and column; rank error about 1/accuracy of n.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges partial sketches, so a hot key costs no more memory than a cold one.
    """
    long_df = long_form(df, [key], columns).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = long_df.groupBy(key, "column_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(key, "column_name", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def class_balance(df: DataFrame, label: str = "passorfail") -> DataFrame:
    """Shots and share per label; labels 0 and 1 always appear, null only when present."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("shots"))
    base = df.sparkSession.createDataFrame([(0,), (1,)], "label int")
    full = base.join(counts, "label", "full").na.fill(0, ["shots"])
    # at most three rows: the total is a window over the whole (tiny) frame
    total = F.sum("shots").over(Window.partitionBy())
    return full.select(
        F.col("label").cast("int"), F.col("shots").cast("long"),
        F.try_divide(F.col("shots").cast("double"), total).alias("share"))


def time_range(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = strict_date(date_col)
    return df.agg(F.min(d).alias("first_day"), F.max(d).alias("last_day"),
                  F.count_if(d.isNull()).alias("n_unreadable"))


def columns_agree(df: DataFrame, date_col: str = "date", time_col: str = "time",
                  ts_col: str = "registration_time") -> DataFrame:
    """Whether day + clock texts equal the event time on every row; null text is a mismatch."""
    same = F.coalesce(strict_timestamp(date_col, time_col) == F.col(ts_col), F.lit(False))
    agg = df.agg(F.count_if(~same).alias("mismatches"), F.count(F.lit(1)).alias("rows"))
    return agg.select((F.col("mismatches") == 0).alias("all_agree"), "mismatches", "rows")


def derive_rule_book(df: DataFrame, features: list[str], label: str = "passorfail") -> DataFrame:
    """Per feature: step = 0.15 x sample std, mean of good shots, min and max, in one pass."""
    long_df = long_form(df, [label], features, name="feature")
    return long_df.groupBy("feature").agg(
        (F.lit(0.15) * F.stddev_samp("value")).alias("step"),
        F.avg(F.when(F.col(label) == 0, F.col("value"))).alias("good_mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def is_text(dt) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def infer_input_spec(df: DataFrame, forced: tuple = ("mold_code", "EMS_operation_time"), max_levels: int = 5,
                     top: int = 30, short_list: dict | None = None) -> DataFrame:
    """Input-form spec per column: top choices for categorical columns, else a p1..p99 range.

    A column is categorical when it is text, forced, or has at most
    ``max_levels`` distinct non-null values.  Choice lists come from one
    (column, value) count aggregate; ranges from one percentile aggregate.
    """
    short_list = short_list or {"mold_code": 5}
    text_cols = [f.name for f in df.schema.fields if is_text(f.dataType)]
    long_df = values_as_text(df)
    counts = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = counts.groupBy("column_name").agg(F.count("value").alias("n_distinct"))
    cat_flag = (F.col("column_name").isin(text_cols + list(forced)) | (F.col("n_distinct") <= max_levels))
    kinds = _all_columns(df, per_col).withColumn("is_cat", cat_flag)
    cats = kinds.where("is_cat").select("column_name")
    ranked = counts.join(cats, "column_name").withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name").orderBy(
            F.col("c").desc(), F.col("value").asc_nulls_first())))
    limit = F.lit(top)
    for c, k in short_list.items():
        limit = F.when(F.col("column_name") == c, F.lit(k)).otherwise(limit)
    chosen = ranked.where(F.col("_r") <= limit).groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("_r", F.coalesce("value", F.lit("NaN")).alias("v")))).alias("_l"))
    choices = F.transform(F.col("_l"), lambda e: e["v"])
    for c in short_list:
        choices = F.when(F.col("column_name") == c, F.concat(choices, F.array(F.lit("Other")))).otherwise(choices)
    chosen = chosen.select("column_name", choices.alias("choices"))
    num_cols = [f.name for f in df.schema.fields if not is_text(f.dataType)]
    nums = long_form(df, [], num_cols).where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.percentile("value", F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))).alias("_p"),
        F.bool_and(F.col("value") == F.floor("value")).alias("_whole"))
    out = kinds.join(chosen, "column_name", "left").join(nums, "column_name", "left")
    lo, med, hi = F.col("_p")[0], F.col("_p")[1], F.col("_p")[2]
    rng = ~F.col("is_cat")
    return out.select(
        "column_name", F.when(F.col("is_cat"), F.lit("choice")).otherwise(F.lit("range")).alias("kind"),
        F.when(F.col("is_cat"), F.col("choices")).alias("choices"),
        F.when(rng, lo).alias("low"), F.when(rng, hi).alias("high"),
        F.when(rng, F.least(F.greatest(med, lo), hi)).alias("default_value"),
        F.when(rng, F.when(F.col("_whole"), F.lit(1.0)).otherwise(F.lit(0.1))).alias("step"))
