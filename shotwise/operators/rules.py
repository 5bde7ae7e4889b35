"""Rule-book checks: limit violations, severities, clamping and violation rates.

The rule book is a small configuration table (one row per feature).  It is
read once on the driver, after a size check, and compiled into column
expressions, so checking every shot against every rule is a projection
inside whole-stage code generation: no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    feature: str
    stage: str | None
    position: int
    low: float | None
    high: float | None
    range_min: float | None
    range_max: float | None
    step: float | None
    good_mean: float | None
    adjustable: bool


def _f(v):
    return None if v is None or v != v else float(v)


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect the rule book (bounded in size) ordered by position."""
    n = rules_df.count()
    if n > MAX_RULES:
        raise ValueError(f"rule book has {n} rows; expected a small configuration table")
    rows = rules_df.orderBy("position", "feature").collect()
    return [Rule(r["feature"], r["stage"], int(r["position"]), _f(r["low"]), _f(r["high"]), _f(r["range_min"]),
                 _f(r["range_max"]), _f(r["step"]), _f(r["good_mean"]), bool(r["adjustable"])) for r in rows]


def column_rules(rules: list[Rule], df: DataFrame, kinds=None) -> list[Rule]:
    """Rules whose feature names a column of ``df`` exactly (optionally of the given types)."""
    if kinds is None:
        names = set(df.columns)
    else:
        names = {f.name for f in df.schema.fields if isinstance(f.dataType, kinds)}
    return [r for r in rules if r.feature in names]


def limited(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.low is not None or r.high is not None]


def _lit(v):
    return F.lit(v).cast("double")


def severity_expr(r: Rule, x: Column) -> Column:
    """0..1 violation severity scaled by the plausible range; 0 without a usable range."""
    out = F.lit(0.0)
    if r.low is not None and r.range_min is not None and r.low - r.range_min > 0:
        below = F.least((_lit(r.low) - x) / _lit(r.low - r.range_min), F.lit(1.0))
        out = F.when(x < _lit(r.low), below).otherwise(out)
    if r.high is not None and r.range_max is not None and r.range_max - r.high > 0:
        above = F.least((x - _lit(r.high)) / _lit(r.range_max - r.high), F.lit(1.0))
        out = F.when(x > _lit(r.high), above).otherwise(out)
    return F.coalesce(F.when(x.isNotNull(), out), F.lit(0.0))


def rule_severity(shots: DataFrame, rules: list[Rule], id_col: str = "id") -> DataFrame:
    """One row per shot and limited feature: value and severity."""
    rs = limited(column_rules(rules, shots))
    if not rs:
        return shots.sparkSession.createDataFrame([], "id bigint, feature string, value double, severity double")
    items = [F.struct(F.lit(r.feature).alias("feature"), F.col(r.feature).cast("double").alias("value"),
                      severity_expr(r, F.col(r.feature).cast("double")).alias("severity")) for r in rs]
    return shots.select(F.col(id_col), F.explode(F.array(*items)).alias("_r")).select(id_col, "_r.*")


def limit_deviation(shots: DataFrame, rules: list[Rule], id_col: str = "id") -> DataFrame:
    """One row per shot, feature and side that a non-null value breaks."""
    items = []
    for r in limited(column_rules(rules, shots)):
        x = F.col(r.feature).cast("double")
        for side, lim, broken in (("low", r.low, x < _lit(r.low) if r.low is not None else None),
                                  ("high", r.high, x > _lit(r.high) if r.high is not None else None)):
            if lim is None:
                continue
            gap = F.abs(x - _lit(lim))
            items.append(F.when(broken, F.struct(
                F.lit(r.feature).alias("feature"), F.lit(side).alias("side"), x.alias("value"),
                _lit(lim).alias("limit"), gap.alias("gap"),
                (F.lit(100.0) * gap / _lit(abs(lim)) if lim != 0 else F.lit(None).cast("double")).alias("gap_pct"))))
    if not items:
        return shots.sparkSession.createDataFrame(
            [], "id bigint, feature string, side string, value double, limit double, gap double, gap_pct double")
    exploded = shots.select(F.col(id_col), F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("_d"))
    return exploded.select(id_col, "_d.*")


def clamp_expr(r: Rule, x: Column) -> Column:
    """Move a non-null value into [low, high]; null stays null."""
    out = x
    if r.low is not None:
        out = F.when(x < _lit(r.low), _lit(r.low)).otherwise(out)
    if r.high is not None:
        out = F.when(x > _lit(r.high), _lit(r.high)).otherwise(out)
    return out


CHANGE_TYPE = T.ArrayType(T.StructType([T.StructField("feature", T.StringType()),
                                        T.StructField("old", T.DoubleType()),
                                        T.StructField("new", T.DoubleType())]))


def clamp_to_limits(shots: DataFrame, rules: list[Rule], id_col: str = "id") -> DataFrame:
    """Shots with at least one out-of-limit value, with the change log in rule order."""
    rs = limited(column_rules(rules, shots))
    items = []
    for r in rs:
        x = F.col(r.feature).cast("double")
        new = clamp_expr(r, x)
        items.append(F.when(x.isNotNull() & (new != x), F.struct(
            F.lit(r.feature).alias("feature"), x.alias("old"), new.alias("new"))))
    if not items:
        return shots.sparkSession.createDataFrame([], "id bigint, n_changes int, changes array<struct<feature:string,old:double,new:double>>")
    changes = F.filter(F.array(*items), lambda s: s.isNotNull())
    out = shots.select(F.col(id_col), changes.alias("changes"))
    return out.where(F.size("changes") > 0).select(id_col, F.size("changes").cast("int").alias("n_changes"),
                                                   "changes")


def violation_flags(rules: list[Rule], df: DataFrame) -> list[tuple[str, str, Column]]:
    """(feature, side, violated) for every limit of a double column; null values never violate."""
    out = []
    for r in limited(column_rules(rules, df, (T.DoubleType,))):
        x = F.col(r.feature)
        if r.low is not None:
            out.append((r.feature, "low", x < _lit(r.low)))
        if r.high is not None:
            out.append((r.feature, "high", x > _lit(r.high)))
    return out


def limit_violation_rates(shots: DataFrame, rules: list[Rule], key: str = "mold_code",
                          label: str = "passorfail") -> DataFrame:
    """Per key, feature and side: shots with a value, violations, and failure rates in and out of limit."""
    flags = violation_flags(rules, shots)
    items = [F.struct(F.lit(f).alias("feature"), F.lit(s).alias("side"), F.col(f).isNotNull().alias("has"),
                      v.alias("viol")) for f, s, v in flags]
    long_df = shots.select(key, label, F.explode(F.array(*items)).alias("_v")).select(key, label, "_v.*")
    lab = F.col(label).isNotNull()
    fail = F.col(label) == 1
    viol = F.coalesce(F.col("viol"), F.lit(False))
    within = F.col("has") & ~viol
    out = long_df.groupBy(key, "feature", "side").agg(
        F.count_if(F.col("has")).alias("shots"), F.count_if(viol).alias("violations"),
        F.count_if(viol & fail).alias("_fv"), F.count_if(viol & lab).alias("_lv"),
        F.count_if(within & fail).alias("_fw"), F.count_if(within & lab).alias("_lw"))
    return out.select(key, "feature", "side", "shots", "violations",
                      F.try_divide(F.col("_fv").cast("double"), F.col("_lv")).alias("fail_rate_violating"),
                      F.try_divide(F.col("_fw").cast("double"), F.col("_lw")).alias("fail_rate_within"))


def any_violation(rules: list[Rule], df: DataFrame) -> Column:
    flags = [v for _, _, v in violation_flags(rules, df)]
    if not flags:
        return F.lit(False)
    out = F.lit(False)
    for v in flags:
        out = out | F.coalesce(v, F.lit(False))
    return out
