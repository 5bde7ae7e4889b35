from pyspark.sql import functions as F

from shotwise.operators import rules as rl
from shotwise.plans import models


def _rule(feature, stage, position, low=None, high=None, rmin=None, rmax=None):
    return rl.Rule(feature, stage, position, low, high, rmin, rmax, 1.0, None, True)


def test_severity_vector(spark):
    rules = [_rule("cast_pressure", "injection", 5, low=312.0, rmin=40.0, rmax=380.0),
             _rule("low_section_speed", "injection", 6, low=102.0, high=116.0, rmin=0.0, rmax=200.0)]
    df = spark.createDataFrame([(1, 176.0, 158.0), (2, 312.0, None)],
                               "id bigint, cast_pressure double, low_section_speed double")
    got = {(r.id, r.feature): r.severity for r in rl.rule_severity(df, rules).collect()}
    assert got[(1, "cast_pressure")] == 0.5
    assert abs(got[(1, "low_section_speed")] - (158 - 116) / (200 - 116)) < 1e-12
    assert got[(2, "cast_pressure")] == 0.0 and got[(2, "low_section_speed")] == 0.0


def test_clamp_never_fills_nulls(spark):
    rules = [_rule("cast_pressure", "injection", 5, low=312.0), _rule("biscuit_thickness", "injection", 8,
                                                                        low=42.0, high=56.0),
             _rule("low_section_speed", "injection", 6, low=102.0, high=116.0)]
    df = spark.createDataFrame([(1, 300.0, 60.0, None)],
                               "id bigint, cast_pressure double, biscuit_thickness double, low_section_speed double")
    row = rl.clamp_to_limits(df, rules).collect()[0]
    assert row.n_changes == 2
    assert [(c.feature, c.old, c.new) for c in row.changes] == [("cast_pressure", 300.0, 312.0),
                                                                ("biscuit_thickness", 60.0, 56.0)]


def _stage_row(spark):
    # injection stage, p = 0.8: pressure s = 0.25/0.8, r = 0.5; biscuit s = 0.08/0.8; two quiet features
    feats = [("cast_pressure", 5, 0.25 / 0.8, 0.5, "low"), ("low_section_speed", 6, 0.0, 0.0, "low"),
             ("high_section_speed", 7, 0.0, 0.0, "low"), ("biscuit_thickness", 8, 0.08 / 0.8, 0.0, "low")]
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(p).alias("position"), F.lit(s).alias("s"),
                             F.lit(r).alias("r"), F.lit(d).alias("direction")) for f, p, s, r, d in feats])
    return spark.range(1).select(F.col("id"), F.lit("injection").alias("stage"), arr.alias("feats"),
                                 F.lit(4).alias("n"))


def test_stage_grade_vector(spark):
    row = models.grade_stages(_stage_row(spark)).collect()[0]
    assert abs(row.model_score - 0.2496875) < 1e-12
    assert abs(row.rule_score - 0.3875) < 1e-12
    assert abs(row.fused_score - 0.31859375) < 1e-12
    assert row.grade == "strong_cause"
