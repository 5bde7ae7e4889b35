import os

from pyspark.sql import functions as F

from shotwise.plans import diagnosis, models


def test_record_of_a_shot(spark):
    alerts = spark.createDataFrame([(1, "late", "normal"), (1, "early", "both"), (2, "late", "rule_only")], "id long, stage string, grade string")
    causes = spark.createDataFrame([(1, "early", 2, "b"), (1, "early", 1, "c"), (1, "early", 3, "a")],
                                   "id long, stage string, rank int, feature string")
    places = spark.createDataFrame([("late", 7), ("early", 2)], "stage string, place int")
    got = {r.id: [(s.stage, s.grade, s.causes) for s in r.stages]
           for r in diagnosis.stage_records(alerts, causes, places, F.upper("feature")).collect()}
    assert got == {1: [("early", "both", ["C", "B", "A"]), ("late", "normal", [])], 2: [("late", "rule_only", [])]}


def test_agrees_with_the_single_jobs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    found = {r.id: r for r in diagnosis.diagnose_failures(spark, base).collect()}
    failures = {r.id: r for r in models.score_shots(spark, base).where("predicted = 1").collect()}
    assert found and {i: (r.probability, r.source) for i, r in found.items()} == {i: (r.probability, r.source) for i, r in failures.items()}
    graded = {(r.id, r.stage, r.grade) for r in models.stage_alerts(spark, base).collect()}
    assert {(i, s.stage, s.grade) for i, r in found.items() for s in r.stages} == graded
    n_causes = models.top_causes(spark, base).count()
    assert sum(len(s.causes) for r in found.values() for s in r.stages) == n_causes
    advice = {r.id: r for r in models.recommend_adjustments(spark, base).collect()}
    for i, r in found.items():
        if r.source == "vote":
            assert (r.stages, r.changes, r.expected_probability, r.success) == ([], [], None, None)
        else:
            assert (r.expected_probability, r.success) == (advice[i].final_probability, advice[i].success)
            assert [(c.phase, c.old, c.new) for c in r.changes] == [(c.phase, c.old, c.new) for c in advice[i].changes]
