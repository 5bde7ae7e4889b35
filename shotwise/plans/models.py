"""Jobs around the deployed per-mold forests: scoring, attribution, stage alerts,
top causes, set-point recommendations and model-quality metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shotwise.functions.text import TRIAL_MARK, WORKING_STOPPED
from shotwise.functions.text import is_stopped, is_trial
from shotwise.operators import forest as fm
from shotwise.operators import metrics as mx
from shotwise.operators import rules as rl
from shotwise.operators import score as sc
from shotwise.sources import tables as tb

ALERT_LEVEL = 0.15
SIGNAL_LEVEL = 0.1
SHARE_FLOOR = 0.05
EPS = 1e-6
TOP_CAUSES = 3


class Deployed:
    """The deployed models, their thresholds and the rule book, loaded once per job."""

    def __init__(self, spark: SparkSession, base: str):
        self.forest = fm.compile_forest(tb.read_table(spark, base, tb.FOREST_NODES))
        self.thresholds = sc.load_thresholds(tb.read_table(spark, base, tb.MOLDS))
        self.rules = rl.load_rules(tb.read_table(spark, base, tb.FEATURE_RULES))


def score_shots(spark: SparkSession, base: str) -> DataFrame:
    """Probability and class of every shot from its mold's forest, or a vote of all forests."""
    d = Deployed(spark, base)
    return sc.score(tb.read_shots(spark, base), d.forest, d.thresholds, repeated=True)


def explain_shots(spark: SparkSession, base: str) -> DataFrame:
    """Exact tree attribution per shot and model feature, with base value and probability."""
    d = Deployed(spark, base)
    wide = sc.explain(tb.shots_once(spark, base), d.forest, d.thresholds)
    return sc.explain_long(wide, d.forest)


# Model features that are 1 where a column has a value, whether or not some forest splits on them.
INDICATORS = (f"working={WORKING_STOPPED}", f"tryshot_signal={TRIAL_MARK}")


def _stage_table(d: Deployed, shots: DataFrame) -> dict[str, list[rl.Rule]]:
    """Stage -> rules of known features (a shot column or a model indicator), in position order."""
    known = set(shots.columns) | set(INDICATORS)
    stages: dict[str, list[rl.Rule]] = {}
    for r in d.rules:
        if r.stage is not None and r.feature in known:
            stages.setdefault(r.stage, []).append(r)
    return stages


def _signals(d: Deployed, r: rl.Rule, shots_cols: set[str]) -> tuple[Column, Column, Column]:
    """(s, r, value) of one feature for a row of the wide attribution frame."""
    p = F.col("probability")
    shap = F.coalesce(F.col(f"`shap__{r.feature}`"), F.lit(0.0)) if r.feature in d.forest.features else F.lit(0.0)
    s = F.when((p > 0) & (p <= 1), F.least(F.greatest(shap, F.lit(0.0)) / p, F.lit(1.0))).otherwise(F.lit(0.0))
    if r.feature in shots_cols:
        value = F.col(r.feature).cast("double")
        sev = rl.severity_expr(r, value)
    else:
        value = sc.feature_expr(r.feature)
        sev = F.lit(0.0)
    return s, sev, value


def _alert_frame(spark: SparkSession, base: str, d: Deployed | None = None, shots: DataFrame | None = None):
    d = d or Deployed(spark, base)
    shots = shots if shots is not None else tb.shots_once(spark, base)
    stages = _stage_table(d, shots)
    pt = sorted({r.feature for rs in stages.values() for r in rs if r.feature in shots.columns})
    pt = sorted(set(pt) | {"working", "tryshot_signal"})
    wide = sc.explain(shots, d.forest, d.thresholds, passthrough=pt, only_failures=True)
    return d, shots, stages, wide


def _stage_items(d: Deployed, shots: DataFrame, stages) -> Column:
    cols = set(shots.columns)
    out = []
    for stage, rs in stages.items():
        feats = []
        for r in rs:
            s, sev, value = _signals(d, r, cols)
            mid = None
            if r.range_min is not None and r.range_max is not None:
                mid = (r.range_min + r.range_max) / 2.0
            direction = (F.when(value.isNull() | F.lit(mid is None), F.lit("neutral"))
                         .when(value > F.lit(mid), F.lit("high")).otherwise(F.lit("low")))
            feats.append(F.struct(F.lit(r.feature).alias("feature"), F.lit(r.position).alias("position"),
                                  s.alias("s"), sev.alias("r"), direction.alias("direction")))
        out.append(F.struct(F.lit(stage).alias("stage"), F.array(*feats).alias("feats"),
                            F.lit(len(rs)).alias("n")))
    return F.array(*out)


def _score_of(arr: Column, field: str, n: Column) -> Column:
    mx_ = F.array_max(F.transform(arr, lambda e: e[field]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + e[field])
    return F.lit(0.7) * mx_ + F.lit(0.3) * total / n


def _staged(spark: SparkSession, base: str, d: Deployed | None = None, shots: DataFrame | None = None
            ) -> DataFrame:
    d, shots, stages, wide = _alert_frame(spark, base, d, shots)
    items = _stage_items(d, shots, stages)
    return wide.where(F.col("predicted") == 1).select("id", F.explode(items).alias("_st")).select(
        "id", F.col("_st.stage").alias("stage"), F.col("_st.feats").alias("feats"), F.col("_st.n").alias("n"))


def stage_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Model, rule and fused score with a grade, per predicted failure and process stage."""
    st = _staged(spark, base)
    return grade_stages(st)


def stage_alerts_for(d: Deployed, shots: DataFrame) -> DataFrame:
    """Stage alerts of the given shots (one row per id) with already loaded models and rules."""
    return grade_stages(staged_features(d, shots))


def staged_features(d: Deployed, shots: DataFrame) -> DataFrame:
    """Per predicted failure among the shots and process stage, how strongly model and rules point to each feature."""
    return _staged(shots.sparkSession, "", d, shots)


def grade_stages(st: DataFrame) -> DataFrame:
    model = _score_of(F.col("feats"), "s", F.col("n"))
    rule = _score_of(F.col("feats"), "r", F.col("n"))
    out = st.select("id", "stage", model.alias("model_score"), rule.alias("rule_score"))
    out = out.withColumn("fused_score", (F.col("model_score") + F.col("rule_score")) / 2)
    m_hi, r_hi = F.col("model_score") > ALERT_LEVEL, F.col("rule_score") > ALERT_LEVEL
    grade = (F.when(m_hi & r_hi, F.lit("strong_cause")).when(m_hi, F.lit("model_only"))
             .when(r_hi, F.lit("rule_only")).otherwise(F.lit("normal")))
    return out.withColumn("grade", grade)


def top_causes(spark: SparkSession, base: str) -> DataFrame:
    """Top three causes per predicted failure and stage, with share, signal, impact and direction."""
    return rank_causes(_staged(spark, base))


def rank_causes(st: DataFrame) -> DataFrame:
    ss = F.aggregate(F.col("feats"), F.lit(0.0), lambda a, e: a + e["s"])
    rs = F.aggregate(F.col("feats"), F.lit(0.0), lambda a, e: a + e["r"])
    st = st.withColumn("_ss", ss).withColumn("_rs", rs)
    shares = F.transform(F.col("feats"), lambda e: F.struct(
        (F.lit(0.5) * e["s"] / (F.col("_ss") + EPS) + F.lit(0.5) * e["r"] / (F.col("_rs") + EPS)).alias("share"),
        e["position"].alias("position"), e["feature"].alias("feature"), e["s"].alias("s"), e["r"].alias("r"),
        e["direction"].alias("direction")))
    ordered = F.array_sort(shares, lambda a, b: F.when(a["share"] > b["share"], F.lit(-1))
                           .when(a["share"] < b["share"], F.lit(1))
                           .otherwise(a["position"] - b["position"]))
    top = F.filter(F.slice(ordered, 1, TOP_CAUSES), lambda e: e["share"] > SHARE_FLOOR)
    ex = st.select("id", "stage", F.posexplode(top).alias("_pos", "_c"))
    s, r = F.col("_c.s"), F.col("_c.r")
    signal = (F.when((s > SIGNAL_LEVEL) & (r > SIGNAL_LEVEL), F.lit("both")).when(s > SIGNAL_LEVEL, F.lit("model"))
              .when(r > SIGNAL_LEVEL, F.lit("rule")).otherwise(F.lit("weak")))
    impact = (F.when(s > 0.3, F.lit("very_high")).when(s > 0.15, F.lit("high")).when(s > 0.05, F.lit("medium"))
              .when(s > 0.01, F.lit("low")).otherwise(F.lit("minimal")))
    return ex.select("id", "stage", (F.col("_pos") + 1).cast("int").alias("rank"),
                     F.col("_c.feature").alias("feature"), F.col("_c.share").alias("share"),
                     signal.alias("signal"), impact.alias("impact"), F.col("_c.direction").alias("direction"))


def adjustment_priority(spark: SparkSession, base: str) -> DataFrame:
    """Adjustable features of each predicted failure ordered by |attribution|, with the direction."""
    d = Deployed(spark, base)
    shots = tb.shots_once(spark, base)
    cands = [r for r in d.rules if r.feature in shots.columns and r.adjustable and r.step is not None]
    wide = sc.explain(shots, d.forest, d.thresholds, only_failures=True)
    items = []
    for r in cands:
        shap = F.col(f"`shap__{r.feature}`") if r.feature in d.forest.features else F.lit(None).cast("double")
        items.append(F.struct(F.lit(r.feature).alias("feature"), F.lit(r.position).alias("position"),
                              F.coalesce(shap, F.lit(0.0)).alias("shap")))
    arr = F.filter(F.array(*items), lambda e: F.abs(e["shap"]) >= sc.MIN_ATTRIBUTION)
    ordered = F.array_sort(arr, lambda a, b: F.when(F.abs(a["shap"]) > F.abs(b["shap"]), F.lit(-1))
                           .when(F.abs(a["shap"]) < F.abs(b["shap"]), F.lit(1))
                           .otherwise(a["position"] - b["position"]))
    ex = wide.where(F.col("predicted") == 1).select("id", F.posexplode(ordered).alias("_pos", "_c"))
    return ex.select("id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c.feature").alias("feature"),
                     F.col("_c.shap").alias("shap"),
                     F.when(F.col("_c.shap") > 0, F.lit("decrease")).otherwise(F.lit("increase")).alias("direction"))


def recommend_adjustments(spark: SparkSession, base: str) -> DataFrame:
    """Clamp, then greedy set-point steps until the failure probability is at most 0.3."""
    d = Deployed(spark, base)
    return sc.recommend(tb.shots_once(spark, base), d.forest, d.thresholds, d.rules, bounded=False)


def recommend_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Recommendation that never crosses the good-part mean and keeps only gains over 0.01."""
    d = Deployed(spark, base)
    return sc.recommend(tb.shots_once(spark, base), d.forest, d.thresholds, d.rules, bounded=True)


def adjustment_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per recommended change with the feature's display label."""
    rec = recommend_adjustments(spark, base)
    ex = rec.select("id", "initial_probability", "final_probability", "success",
                    F.posexplode_outer("changes").alias("_pos", "_c"))
    labels = tb.read_table(spark, base, tb.FEATURE_LABELS).select(F.col("name").alias("_ln"),
                                                                   F.col("label").alias("_lab"))
    j = ex.join(labels, F.col("_c.feature") == F.col("_ln"), "left")
    return j.select("id", F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int").alias("seq"),
                    F.col("_c.phase").alias("phase"), F.col("_c.feature").alias("feature"),
                    F.when(F.col("_c").isNotNull(), F.coalesce(F.col("_lab"), F.col("_c.feature"))).alias("label"),
                    F.col("_c.old").alias("old"), F.col("_c.new").alias("new"),
                    "initial_probability", "final_probability", "success")


def shap_importance(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked per mold by mean absolute attribution."""
    long_df = explain_shots(spark, base)
    imp = long_df.groupBy("mold_code", "feature").agg(F.avg(F.abs("shap")).alias("importance"))
    w = Window.partitionBy("mold_code").orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def _labelled_scores(spark: SparkSession, base: str, own_only: bool = False) -> DataFrame:
    d = Deployed(spark, base)
    s = sc.score(tb.read_shots(spark, base), d.forest, d.thresholds, passthrough=["passorfail"], repeated=True)
    s = s.where(F.col("passorfail").isNotNull())
    return s.where(F.col("source") == "own") if own_only else s


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and F2 per mold and overall."""
    return mx.confusion_metrics(_labelled_scores(spark, base), "mold_code", "passorfail", "predicted")


def class_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return mx.class_report(_labelled_scores(spark, base), "passorfail", "predicted")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC per mold, ties counted half."""
    return mx.roc_auc(_labelled_scores(spark, base), "mold_code", "passorfail", "probability")


def tune_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Per mold, the decision threshold in 0.01..0.99 that maximises F2."""
    return mx.tune_threshold(_labelled_scores(spark, base, own_only=True), "mold_code", "passorfail",
                             "probability")


def mold_day_quality(spark: SparkSession, base: str) -> DataFrame:
    """Daily quality sheet per mold: shots, failures, trial and stopped shots, violations, predicted failures."""
    d = Deployed(spark, base)
    shots = tb.read_shots(spark, base)
    flags = shots.select(
        "*", F.to_date("registration_time").alias("_day"), is_trial().alias("_trial"),
        is_stopped().alias("_stopped"), rl.any_violation(d.rules, shots).alias("_viol"))
    s = sc.score(flags, d.forest, d.thresholds, passthrough=["_day", "passorfail", "_trial", "_stopped", "_viol"], repeated=True)
    return s.groupBy("mold_code", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(F.col("passorfail") == 1).alias("failures"),
        F.count_if("_trial").alias("trial_shots"), F.count_if("_stopped").alias("stopped"),
        F.count_if("_viol").alias("violating_shots"), F.count_if(F.col("predicted") == 1).alias("predicted_fail"))
