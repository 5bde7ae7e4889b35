"""Streaming jobs run to completion over the delivered files (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotwise.plans.models import Deployed, stage_alerts_for
from shotwise.session import ensure_local_checkpoint_dir, shared_dir
from shotwise.streaming import shots as st

INGEST_COLUMNS = ["id", "mold_code", "line", "registration_time", "received_at", "passorfail"]


def stream_ingest_shots(spark: SparkSession, base: str) -> DataFrame:
    """Each shot id once, streamed with a 4-day watermark into a checkpointed Parquet sink."""
    ensure_local_checkpoint_dir(spark)
    sink, ckpt = shared_dir(spark, "stream-shots"), shared_dir(spark, "stream-shots-ckpt")
    st.ingest(st.shot_stream(spark, base), INGEST_COLUMNS, sink, ckpt)
    return spark.read.parquet(sink).select(*INGEST_COLUMNS)


def stream_hourly_quality(spark: SparkSession, base: str) -> DataFrame:
    """Hourly shots, labelled shots, failures and rate per mold, streamed and counted once per id."""
    ensure_local_checkpoint_dir(spark)
    table, ckpt = shared_dir(spark, "stream-hourly"), shared_dir(spark, "stream-hourly-ckpt")
    st.hourly_quality(st.shot_stream(spark, base), table, ckpt)
    return st.read_hourly_quality(spark, table)


def stream_defect_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stage alerts of predicted failures, computed per arriving shot and appended once."""
    ensure_local_checkpoint_dir(spark)
    d = Deployed(spark, base)
    table, ckpt = shared_dir(spark, "stream-alerts"), shared_dir(spark, "stream-alerts-ckpt")
    st.defect_alerts(st.shot_stream(spark, base), lambda shots: stage_alerts_for(d, shots), table, ckpt)
    return spark.read.parquet(f"{table}/alerts").select(
        "id", "stage", "model_score", "rule_score", "fused_score", "grade")


HOURLY_QUALITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM casting_shots)
SELECT mold_code, date_trunc('hour', registration_time) AS hour_start, count(*)::BIGINT AS shots,
       count(passorfail)::BIGINT AS labelled, count(*) FILTER (WHERE passorfail = 1)::BIGINT AS failures,
       (count(*) FILTER (WHERE passorfail = 1))::DOUBLE / NULLIF(count(passorfail), 0) AS rate
FROM s GROUP BY ALL
"""

STREAM_INGEST_SQL = """
SELECT DISTINCT id, mold_code, line, registration_time, received_at, passorfail FROM casting_shots
"""
