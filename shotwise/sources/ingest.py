"""Delivered shot files: typed ingest, quarantine side table, keyed upsert, CSV export.

Writes are idempotent so a re-run or a retried task leaves the same table:
ingest overwrites exactly the day partitions it produces, and the upsert
keeps an append-only log of delivery batches (one folder per batch key,
rewritten whole on replay) plus a commit file, read back as "the newest
batch's row per id".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotwise.functions.text import is_trial, strict_timestamp, working_state
from shotwise.operators.clean import MANY_NULLS, null_count
from shotwise.session import read_if_there
from shotwise.sources.tables import SHOTS, table_path

_D, _S, _L, _I, _TS = T.DoubleType(), T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()

# Declared layout of a delivered shot file.
SHOT_SCHEMA = T.StructType([
    T.StructField("id", _L), T.StructField("line", _S), T.StructField("name", _S),
    T.StructField("mold_name", _S), T.StructField("time", _S), T.StructField("date", _S),
    T.StructField("count", _L), T.StructField("working", _S), T.StructField("emergency_stop", _S),
    T.StructField("molten_temp", _D), T.StructField("facility_operation_cycleTime", _D),
    T.StructField("production_cycletime", _D), T.StructField("low_section_speed", _D),
    T.StructField("high_section_speed", _D), T.StructField("molten_volume", _D),
    T.StructField("cast_pressure", _D), T.StructField("biscuit_thickness", _D),
    T.StructField("upper_mold_temp1", _D), T.StructField("upper_mold_temp2", _D),
    T.StructField("upper_mold_temp3", _D), T.StructField("lower_mold_temp1", _D),
    T.StructField("lower_mold_temp2", _D), T.StructField("lower_mold_temp3", _D),
    T.StructField("sleeve_temperature", _D), T.StructField("physical_strength", _D),
    T.StructField("Coolant_temperature", _D), T.StructField("EMS_operation_time", _I),
    T.StructField("registration_time", _TS), T.StructField("passorfail", _I),
    T.StructField("tryshot_signal", _S), T.StructField("mold_code", _S),
    T.StructField("heating_furnace", _S), T.StructField("received_at", _TS),
])

INGEST_COLUMNS = ["id", "line", "mold_code", "shot_ts", "ts_repaired", "day", "hour", "weekday", "count",
                  "working", "trial_shot", "label", "cast_pressure", "molten_temp", "sleeve_temperature",
                  "registration_time", "received_at"]


def read_delivered(spark: SparkSession, base: str) -> DataFrame:
    """Delivered shot rows read with the declared schema (no inference)."""
    return spark.read.schema(SHOT_SCHEMA).parquet(table_path(base, SHOTS))


def typed_shots(raw: DataFrame) -> DataFrame:
    """One typed row per shot id with normalised event time and text fields."""
    once = raw.dropDuplicates(["id"])
    parsed = strict_timestamp("date", "time")
    shot_ts = F.coalesce(parsed, F.col("registration_time"))
    return once.select(
        "id", "line", "mold_code", shot_ts.alias("shot_ts"), parsed.isNull().alias("ts_repaired"),
        F.to_date(shot_ts).alias("day"), F.hour(shot_ts).alias("hour"),
        F.weekday(shot_ts).cast("int").alias("weekday"), "count", working_state("working").alias("working"),
        is_trial("tryshot_signal").alias("trial_shot"), F.col("passorfail").alias("label"),
        "cast_pressure", "molten_temp", "sleeve_temperature", "registration_time", "received_at")


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per shot id and reason that makes it unfit for analysis."""
    once = raw.dropDuplicates(["id"])
    doubles = [f.name for f in once.schema.fields if isinstance(f.dataType, T.DoubleType)]
    parsed = strict_timestamp("date", "time")
    reasons = [
        ("no_label", F.col("passorfail").isNull() | ~F.col("passorfail").isin(0, 1)),
        ("no_sensors", null_count(doubles) >= min(MANY_NULLS, len(doubles))),
        ("bad_time_text", parsed.isNull()),
        ("time_mismatch", parsed.isNotNull() & (parsed != F.col("registration_time"))),
    ]
    items = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in reasons]
    arr = F.filter(F.array(*items), lambda r: r.isNotNull())
    return once.select("id", F.explode(arr).alias("reason"), "mold_code", "registration_time")


def run_ingest(spark: SparkSession, base: str, table: str, quarantine_table: str) -> None:
    """Write the typed shot table (partitioned by day) and the quarantine side table.

    Dynamic partition overwrite replaces exactly the day partitions written,
    so running the job again on the same files leaves the table unchanged.
    """
    raw = read_delivered(spark, base)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        typed_shots(raw).write.mode("overwrite").partitionBy("day").parquet(table)
        quarantine(raw).write.mode("overwrite").parquet(quarantine_table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


# ----------------------------------------------------------------------------- keyed upsert

COMMITS = "_commits"


def _commits(spark: SparkSession, target: str) -> list[str]:
    """Committed batch keys in commit order (the commit log is a small JSON table beside the data)."""
    path = f"{target.rstrip('/')}/{COMMITS}"
    log = read_if_there(spark.read.schema("batch string, order long").json, path)
    return [r["batch"] for r in sorted(log.collect(), key=lambda r: r["order"])] if log is not None else []


def _record_commits(spark: SparkSession, target: str, keys: list[str]) -> None:
    done = _commits(spark, target)
    new = [k for k in keys if k not in done]
    if new:
        rec = spark.createDataFrame([(k, len(done) + i) for i, k in enumerate(new)], "batch string, order long")
        rec.coalesce(1).write.mode("append").json(f"{target.rstrip('/')}/{COMMITS}")


def _write_batches(batches: DataFrame, target: str, key: str) -> None:
    """Write batch folders (``batch=<key>``), replacing exactly the batches present."""
    spark = batches.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (batches.dropDuplicates(["batch", key]).write.mode("overwrite").partitionBy("batch")
         .parquet(f"{target.rstrip('/')}/log"))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def merge_batch(batch: DataFrame, target: str, batch_key: str, key: str = "id") -> None:
    """Merge one delivery batch into the keyed target and record the commit.

    The batch lands in its own folder (rewritten whole on replay), so a
    replayed or retried batch changes nothing; the commit record is written
    only after the data, so a restart resumes after the last committed batch.
    """
    _write_batches(batch.withColumn("batch", F.lit(batch_key)), target, key)
    _record_commits(batch.sparkSession, target, [batch_key])


def read_merged(spark: SparkSession, target: str, key: str = "id") -> DataFrame:
    """The target table: for each key, the row of the most recently merged batch."""
    done = _commits(spark, target)
    if not done:
        return None
    order = spark.createDataFrame([(b, i) for i, b in enumerate(done)], "_b string, _order long")
    log = spark.read.parquet(f"{target.rstrip('/')}/log")
    log = log.withColumn("_b", F.col("batch").cast("string")).drop("batch")
    # committed batches only; the order table has one row per batch
    log = log.join(order, "_b").drop("_b")
    cols = [c for c in log.columns if c not in (key, "_order")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_order")).alias("_row"))
    return latest.select(key, "_row.*")


def upsert_deliveries(spark: SparkSession, shots: DataFrame, target: str, day_col: str = "received_at",
                      replay_largest: bool = True) -> DataFrame:
    """Merge one batch per calendar day of arrival, in day order, resuming after committed batches.

    All pending batches are written by one job (a folder per batch) and then
    committed in day order; the result equals merging them one by one.
    """
    batch_key = F.date_format(F.to_date(day_col), "yyyy-MM-dd")
    done = _commits(spark, target)
    keyed = shots.withColumn("batch", batch_key)
    pending = keyed
    if done:
        days = sorted({b.split("_")[0] for b in done})
        merged = spark.read.parquet(f"{target.rstrip('/')}/log").select("id")
        # a day may grow after its commit: ids that are not merged yet form a further batch of that day
        grown = (keyed.where(F.col("batch").isin(days)).join(merged, "id", "left_anti")
                 .withColumn("batch", F.concat_ws("_", "batch", F.lit(len(done)))).select(*keyed.columns))
        pending = keyed.where(~F.col("batch").isin(days)).unionAll(grown)
    keys = sorted(r[0] for r in pending.select("batch").distinct().collect())
    if keys:
        _write_batches(pending, target, "id")
        _record_commits(spark, target, keys)
    if replay_largest:
        top = keyed.groupBy("batch").count().orderBy(F.col("count").desc(), "batch").first()
        if top is not None:
            merge_batch(keyed.where(F.col("batch") == top["batch"]).drop("batch"), target, top["batch"])
    return read_merged(spark, target)


# ----------------------------------------------------------------------------- CSV export

EXPORT_OPTIONS = {"header": "true", "nullValue": "", "encoding": "UTF-8", "sep": ",",
                  "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def export_csv(df: DataFrame, columns: list[str], path: str) -> None:
    """Header CSV files of the chosen columns: UTF-8 without byte-order mark, empty field for null."""
    df.select(*columns).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Exported files read back with every field as text; an empty field reads as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", "true").option("nullValue", "").csv(path)
