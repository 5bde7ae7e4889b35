"""Ingest, quarantine, keyed-upsert and CSV-export jobs.

Tables these jobs write go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), each in a fresh sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotwise.plans.cleaning import clean_shots
from shotwise.session import ensure_local_checkpoint_dir, shared_dir
from shotwise.sources import ingest as ig

EXPORT_COLUMNS = ["id", "mold_code", "registration_time", "cast_pressure", "passorfail"]
UPSERT_COLUMNS = ["id", "mold_code", "registration_time", "received_at", "passorfail", "cast_pressure"]


def ingest_shots(spark: SparkSession, base: str) -> DataFrame:
    """Typed shot table (one row per id), written partitioned by day and read back."""
    ensure_local_checkpoint_dir(spark)
    table, side = shared_dir(spark, "shots"), shared_dir(spark, "quarantine")
    ig.run_ingest(spark, base, table, side)
    return spark.read.parquet(table).select(*ig.INGEST_COLUMNS)


def quarantine_bad_shots(spark: SparkSession, base: str) -> DataFrame:
    """Shots unfit for analysis with every reason that applies: the side table that the ingest job writes.

    The main table, written beside it, still receives every shot.
    """
    ensure_local_checkpoint_dir(spark)
    side = shared_dir(spark, "quarantine")
    ig.run_ingest(spark, base, shared_dir(spark, "shots"), side)
    return spark.read.parquet(side)


def upsert_shots(spark: SparkSession, base: str) -> DataFrame:
    """Daily delivery batches merged by id in arrival order, with a replay of the largest batch."""
    ensure_local_checkpoint_dir(spark)
    target = shared_dir(spark, "upsert")
    shots = ig.read_delivered(spark, base).select(*UPSERT_COLUMNS)
    return ig.upsert_deliveries(spark, shots, target).select(*UPSERT_COLUMNS)


def export_clean_csv(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned shots exported as header CSV files, read back as text."""
    ensure_local_checkpoint_dir(spark)
    path = shared_dir(spark, "export")
    ig.export_csv(clean_shots(spark, base), EXPORT_COLUMNS, path)
    return ig.read_csv_as_text(spark, path, EXPORT_COLUMNS)


ONCE = "WITH s AS (SELECT DISTINCT * FROM casting_shots)"

QUARANTINE_BAD_SHOTS_SQL = ONCE + """,
t AS (SELECT *, CASE WHEN regexp_full_match(date || ' ' || time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                     THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts,
             ((molten_temp IS NULL)::INT + (facility_operation_cycleTime IS NULL)::INT + (production_cycletime IS NULL)::INT
              + (low_section_speed IS NULL)::INT + (high_section_speed IS NULL)::INT + (molten_volume IS NULL)::INT
              + (cast_pressure IS NULL)::INT + (biscuit_thickness IS NULL)::INT + (upper_mold_temp1 IS NULL)::INT
              + (upper_mold_temp2 IS NULL)::INT + (upper_mold_temp3 IS NULL)::INT + (lower_mold_temp1 IS NULL)::INT
              + (lower_mold_temp2 IS NULL)::INT + (lower_mold_temp3 IS NULL)::INT + (sleeve_temperature IS NULL)::INT
              + (physical_strength IS NULL)::INT + (Coolant_temperature IS NULL)::INT) AS n_null
      FROM s)
SELECT id, 'no_label' AS reason, mold_code, registration_time FROM t WHERE passorfail IS NULL OR passorfail NOT IN (0, 1)
UNION ALL SELECT id, 'no_sensors', mold_code, registration_time FROM t WHERE n_null >= 17
UNION ALL SELECT id, 'bad_time_text', mold_code, registration_time FROM t WHERE ts IS NULL
UNION ALL SELECT id, 'time_mismatch', mold_code, registration_time FROM t WHERE ts IS NOT NULL AND ts <> registration_time
"""

UPSERT_SHOTS_SQL = """
SELECT DISTINCT id, mold_code, registration_time, received_at, passorfail, cast_pressure FROM casting_shots
"""
