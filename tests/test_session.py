"""Session helpers."""

import pytest

from shotwise import session
from shotwise.session import SHUFFLE_CLEANUP, even_tasks, frees_shuffles


def test_shuffles_are_freed_during_the_job_only(spark):
    @frees_shuffles
    def job(df, fail=False):
        if fail:
            raise ValueError
        return df.groupBy("id").count().checkpoint(), df.sparkSession.conf.get(SHUFFLE_CLEANUP)

    before = spark.conf.get(SHUFFLE_CLEANUP)
    counts, during = job(spark.range(10))
    assert during == "true" and counts.count() == 10
    with pytest.raises(ValueError):
        job(spark.range(1), fail=True)
    assert spark.conf.get(SHUFFLE_CLEANUP) == before


def test_tasks_grow_with_the_rows(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(c) for c in names]
    with even_tasks(spark, 1000, rows_a_task=10) as tasks:
        rows = spark.range(1000).repartition("id").selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert tasks == 100 and len(rows) > 90 and max(r["count"] for r in rows) < 40
    assert [spark.conf.get(c) for c in names] == before


def test_no_task_reads_more_than_its_share(spark, tmp_path, monkeypatch):
    spark.range(0, 16000, 1, 16).write.parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(session, "READ_A_TASK", "1k")
    with even_tasks(spark, 16000):
        read = spark.read.parquet(f"{tmp_path}/rows").selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert sum(r["count"] for r in read) == 16000 and max(r["count"] for r in read) <= 1000
