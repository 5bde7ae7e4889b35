"""Column roles, projections and row filters over the shot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotwise.operators.clean import null_count
from shotwise.operators.profile import values_as_text
from shotwise.sources import tables as tb


def _roles(shots: DataFrame) -> list[tuple[str, str, str, int]]:
    out = []
    for i, f in enumerate(shots.schema.fields):
        if f.name in tb.HIDDEN_COLUMNS:
            role = "hidden"
        elif isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)) or f.name in tb.FORCED_CATEGORICAL:
            role = "categorical"
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType,
                                     T.FloatType, T.DecimalType)):
            role = "numeric"
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            role = "time"
        else:
            role = "hidden"
        out.append((f.name, f.dataType.simpleString(), role, i))
    return out


def categorical_columns(shots: DataFrame) -> list[str]:
    return [name for name, _, role, _ in _roles(shots) if role == "categorical"]


def select_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Role of every shot column (numeric, categorical, time, hidden) in rule-book stage order."""
    shots = tb.read_shots(spark, base)
    meta = spark.createDataFrame(_roles(shots), "column_name string, data_type string, role string, _place int")
    rules = tb.read_table(spark, base, tb.FEATURE_RULES).select(
        F.col("feature").alias("column_name"), F.col("position").cast("int").alias("position"))
    j = meta.join(rules, "column_name", "left")
    # one row per column of the schema: a tiny frame
    ordinal = F.row_number().over(Window.orderBy(F.col("position").asc_nulls_last(), F.col("_place")))
    return j.select("column_name", "data_type", "role", "position", ordinal.cast("int").alias("ordinal"))


def conform_columns(spark: SparkSession, base: str) -> DataFrame:
    """Shots with exactly id plus the rule book's non-indicator features, in position order."""
    shots = tb.shots_once(spark, base)
    rules = tb.read_table(spark, base, tb.FEATURE_RULES)
    targets = [r.feature for r in rules.orderBy("position").collect() if "=" not in r.feature]
    present = set(shots.columns)
    cols = [F.col("id")] + [F.col(c) if c in present else F.lit(None).cast("double").alias(c) for c in targets]
    return shots.select(*cols)


def filter_period(spark: SparkSession, base: str, start: str = "2025-02-03", end: str = "2025-02-09",
                  molds: tuple = ("7105", "7340")) -> DataFrame:
    """Shots of the chosen molds in whole days [start, end]; an empty mold list means all molds."""
    shots = tb.read_shots(spark, base).select("id", "mold_code", "registration_time", "cast_pressure", "passorfail")
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.to_timestamp_ntz(F.lit(end)) + F.expr("INTERVAL 1 DAY")
    cond = (F.col("registration_time") >= lo) & (F.col("registration_time") < hi)
    if molds:
        cond = cond & F.col("mold_code").isin(list(molds))
    # filter before de-duplication so the predicate reaches the Parquet scan
    return tb.unique_shots(shots.where(cond))


def filter_group_windows(spark: SparkSession, base: str, floor: float = 200.0) -> DataFrame:
    """Each mold's shots inside its own inclusive date window, at or above a value floor."""
    shots = tb.read_shots(spark, base).select("id", "mold_code", "registration_time", "cast_pressure")
    shots = tb.unique_shots(shots.where(F.col("cast_pressure") >= floor))
    molds = tb.read_table(spark, base, tb.MOLDS).where(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull()).select(
        "mold_code", "window_start", "window_end")
    day = F.to_date("registration_time")
    return shots.join(molds, "mold_code").where(day.between(F.col("window_start"), F.col("window_end"))).select(
        "id", "mold_code", "registration_time", "cast_pressure")


def suspect_values(spark: SparkSession, base: str) -> DataFrame:
    """Shots and sensor columns with null, sentinel, spike or invalid readings, with the reason."""
    shots = tb.shots_once(spark, base)
    cols = [c for c in tb.double_columns(shots) if c not in tb.MOSTLY_SENTINEL]
    invalid = {"molten_temp": lambda x: x <= 100, "production_cycletime": lambda x: x == 0,
               "physical_strength": lambda x: x == 0, "high_section_speed": lambda x: x == 0}
    items = []
    for c in cols:
        x = F.col(c)
        reason = (F.when(x.isNull(), F.lit("null"))
                  .when(x == tb.SENTINEL, F.lit("sentinel"))
                  .when(x >= 1000, F.lit("spike")))
        if c in invalid:
            reason = reason.when(invalid[c](x), F.lit("invalid"))
        items.append(F.when(reason.isNotNull(), F.struct(F.lit(c).alias("column_name"), x.alias("value"),
                                                         reason.alias("reason"))))
    arr = F.filter(F.array(*items), lambda s: s.isNotNull())
    return shots.select("id", F.explode(arr).alias("_s")).select("id", "_s.*")


def rows_with_nulls(spark: SparkSession, base: str,
                    columns: tuple = ("molten_temp", "cast_pressure", "biscuit_thickness", "sleeve_temperature")
                    ) -> DataFrame:
    """Shots where any of a column set is null, with the null count and whether all are null."""
    shots = tb.shots_once(spark, base, ["mold_code", *columns])
    n = null_count(list(columns))
    return shots.select("id", "mold_code", n.cast("int").alias("n_null")).where(F.col("n_null") > 0).select(
        "id", "mold_code", "n_null", (F.col("n_null") == len(columns)).alias("all_null"),
        F.lit(True).alias("any_null"))


def complete_cases(spark: SparkSession, base: str,
                   columns: tuple = ("cast_pressure", "biscuit_thickness", "passorfail")) -> DataFrame:
    """Shots with all chosen columns present (the point set of a labelled scatter plot)."""
    shots = tb.read_shots(spark, base).select("id", *columns).na.drop(subset=list(columns))
    return tb.unique_shots(shots)


def label_features(spark: SparkSession, base: str) -> DataFrame:
    """Raw column, display label and stage of every model or rule-book feature name."""
    nodes = tb.read_table(spark, base, tb.FOREST_NODES).select(F.col("feature").alias("name")).where(
        F.col("name").isNotNull())
    rules = tb.read_table(spark, base, tb.FEATURE_RULES)
    names = nodes.unionByName(rules.select(F.col("feature").alias("name"))).distinct()
    cats = categorical_columns(tb.read_shots(spark, base))
    stripped = F.regexp_replace(F.col("name"), r"^(num__|cat__)", "")
    raw = stripped
    # longest categorical prefix wins for encoded 'x_v'; an indicator 'x=v' maps to x
    for c in sorted(cats, key=len):
        raw = F.when(stripped.startswith(c + "_") | stripped.startswith(c + "="), F.lit(c)).otherwise(raw)
    names = names.withColumn("raw_name", raw)
    labels = tb.read_table(spark, base, tb.FEATURE_LABELS).select(F.col("name").alias("_ln"), "label")
    stage_exact = rules.select(F.col("feature").alias("_fe"), F.col("stage").alias("_se"))
    stage_raw = rules.select(F.col("feature").alias("_fr"), F.col("stage").alias("_sr"))
    j = (names.join(labels, F.col("raw_name") == F.col("_ln"), "left")
         .join(stage_exact, F.col("name") == F.col("_fe"), "left")
         .join(stage_raw, F.col("raw_name") == F.col("_fr"), "left"))
    return j.select("name", "raw_name", F.coalesce("label", "name").alias("label"),
                    F.coalesce("_se", "_sr").alias("stage"))


def screen_columns(spark: SparkSession, base: str, near_constant: float = 0.85) -> DataFrame:
    """Constant, near-constant and identifier-like columns, with distinct count and top-value share."""
    shots = tb.shots_once(spark, base)
    cols = shots.columns
    long_df = values_as_text(shots).where(F.col("value").isNotNull())
    counts = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"), F.max("c").alias("_top"))
    total = shots.agg(F.count(F.lit(1))).scalar()
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(per_col, "column_name", "left").na.fill(0, ["n_distinct", "_top"])
    share = F.try_divide(F.col("_top").cast("double"), total)
    reason = (F.when(F.col("n_distinct") == total, F.lit("identifier"))
              .when(F.col("n_distinct") <= 1, F.lit("constant"))
              .when(share >= near_constant, F.lit("near_constant")))
    return j.select("column_name", F.col("n_distinct").cast("long"), share.alias("top_share"), reason.alias("reason"))


ONCE = "WITH s AS (SELECT DISTINCT * FROM casting_shots)"

FILTER_PERIOD_SQL = ONCE + """
SELECT id, mold_code, registration_time, cast_pressure, passorfail FROM s
WHERE registration_time >= TIMESTAMP '2025-02-03 00:00:00' AND registration_time < TIMESTAMP '2025-02-10 00:00:00'
  AND mold_code IN ('7105', '7340')
"""

FILTER_GROUP_WINDOWS_SQL = ONCE + """
SELECT s.id, s.mold_code, s.registration_time, s.cast_pressure FROM s JOIN molds m USING (mold_code)
WHERE m.window_start IS NOT NULL AND m.window_end IS NOT NULL
  AND CAST(s.registration_time AS DATE) BETWEEN m.window_start AND m.window_end AND s.cast_pressure >= 200
"""

ROWS_WITH_NULLS_SQL = ONCE + """,
n AS (SELECT id, mold_code, ((molten_temp IS NULL)::INT + (cast_pressure IS NULL)::INT
      + (biscuit_thickness IS NULL)::INT + (sleeve_temperature IS NULL)::INT) AS n_null FROM s)
SELECT id, mold_code, n_null::INTEGER AS n_null, n_null = 4 AS all_null, TRUE AS any_null FROM n WHERE n_null > 0
"""

COMPLETE_CASES_SQL = ONCE + """
SELECT id, cast_pressure, biscuit_thickness, passorfail FROM s
WHERE cast_pressure IS NOT NULL AND biscuit_thickness IS NOT NULL AND passorfail IS NOT NULL
"""
