"""The whole story of each predicted failure: where it comes from and what to change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.operators import score as sc
from shotwise.plans import models
from shotwise.session import materialize
from shotwise.sources import tables as tb

STAGES = "array<struct<stage:string,grade:string,causes:array<string>>>"
CHANGES = "array<struct<phase:string,label:string,old:double,new:double>>"


def stage_records(alerts: DataFrame, causes: DataFrame, places: DataFrame, label: Column) -> DataFrame:
    """Per shot its ``stages`` in order of their ``place``, each with its grade and the labels of its causes by rank."""
    ranked = causes.select("id", "stage", F.struct("rank", label.alias("label")).alias("cause"))
    listed = ranked.groupBy("id", "stage").agg(F.sort_array(F.collect_list("cause")).alias("causes"))
    graded = alerts.select("id", "stage", "grade").join(listed, ["id", "stage"], "left").join(places, "stage", "left")
    names = F.coalesce(F.col("causes.label"), F.array().cast("array<string>"))
    record = F.struct("place", "stage", "grade", names.alias("causes"))
    stages = F.transform(F.sort_array(F.collect_list(record)), lambda s: F.struct(s["stage"], s["grade"], s["causes"]))
    return graded.groupBy("id").agg(stages.cast(STAGES).alias("stages"))


def diagnose_failures(spark: SparkSession, base: str) -> DataFrame:
    """One record per predicted failure: probability, grade and causes of each process stage, and what to change.

    Shots of molds without a model have neither stages nor changes.
    """
    deployed = models.Deployed(spark, base)
    every = tb.read_shots(spark, base)
    scored = sc.score(every, deployed.forest, deployed.thresholds, passthrough=["line", "registration_time"], repeated=True)
    failures = materialize(scored.where("predicted = 1"), "predicted-failures")
    # Only these shots are explained and searched for better settings.
    own = failures.where("source = 'own'").select("id")
    shots = materialize(tb.unique_shots(every.join(own, "id", "left_semi")), "failing-shots")

    names = tb.read_table(spark, base, tb.FEATURE_LABELS).where("label is not null")
    known = names.agg(F.map_from_entries(F.collect_list(F.struct("name", "label")))).scalar()  # fixed, small table

    def label(feature: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col("known"), feature), feature)

    places = tb.read_table(spark, base, tb.FEATURE_RULES).where("stage is not null").groupBy("stage").agg(F.min("position").alias("place"))
    staged = materialize(models.staged_features(deployed, shots), "staged-features")
    stages = stage_records(models.grade_stages(staged), models.rank_causes(staged).withColumn("known", known), places, label(F.col("feature")))
    advice = sc.recommend(shots, deployed.forest, deployed.thresholds, deployed.rules).withColumn("known", known)
    changes = F.transform("changes", lambda c: F.struct(c["phase"], label(c["feature"]), c["old"], c["new"])).cast(CHANGES)
    advice = advice.select("id", changes.alias("changes"), F.col("final_probability").alias("expected_probability"), "success")
    return failures.join(stages, "id", "left").join(advice, "id", "left").select(
        "id", "line", "mold_code", "registration_time", "probability", "source", F.coalesce("stages", F.array().cast(STAGES)).alias("stages"),
        F.coalesce("changes", F.array().cast(CHANGES)).alias("changes"), "expected_probability", "success")
