"""Structured Streaming jobs over shot deliveries.

Every job reads delivered shot files as a stream with the declared schema,
checkpoints its progress in the shared checkpoint folder, and writes its
sink so that a restart from the checkpoint neither loses nor repeats rows:

* ``ingest``: streaming de-duplication by id with a 4-day event-time
  watermark (state for an id is dropped once the watermark passes its
  registration time plus 4 days), appended to a Parquet sink.
* ``hourly_quality`` and ``defect_alerts``: ``foreachBatch`` jobs.  Each
  micro-batch drops ids already seen in earlier epochs (looked up only
  within the 4-day horizon of the batch's event times), then writes its
  results into a folder named by the epoch.  A replayed epoch rewrites the
  same folder, so sinks are exactly-once; the hourly table is the sum of
  the per-epoch deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.session import read_if_there
from shotwise.sources.ingest import SHOT_SCHEMA
from shotwise.sources.tables import SHOTS

LATENESS = "4 days"
EVENT_TIME = "_event_time"
HORIZON_DAYS = 4


def shot_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered shot files under ``base`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a pattern that only the table itself matches: a stream can't start from the name of a single file
    stream = reader.parquet(f"{base.rstrip('/')}/{SHOTS}.parque[t]")
    # watermarks need an instant-typed column; the zone-free event time is read in the session zone
    return stream.withColumn(EVENT_TIME, F.col("registration_time").cast("timestamp"))


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def ingest(stream: DataFrame, columns: list[str], sink: str, checkpoint: str) -> None:
    """Append each shot id once, when first seen; repeats inside the watermark horizon are dropped."""
    deduped = (stream.withWatermark(EVENT_TIME, LATENESS)
               .dropDuplicatesWithinWatermark(["id"]).select(*columns))
    _run(deduped.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint))


def _new_rows(batch: DataFrame, seen_path: str, epoch: int) -> DataFrame:
    """Rows of this micro-batch whose id no earlier epoch has seen (within the lateness horizon)."""
    spark = batch.sparkSession
    b = batch.dropDuplicates(["id"])
    lo = b.agg(F.min("registration_time")).first()[0]
    seen = read_if_there(spark.read.parquet, seen_path)
    if seen is not None and lo is not None:
        horizon = F.lit(lo) - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
        seen = seen.where((F.col("epoch") < epoch) & (F.col("day") >= F.to_date(horizon)))
        b = b.join(seen.select("id"), "id", "left_anti")
    return b


def _record_seen(new: DataFrame, seen_path: str, epoch: int) -> None:
    (new.select("id", F.to_date("registration_time").alias("day"))
     .write.mode("overwrite").parquet(f"{seen_path}/epoch={epoch}"))


def hourly_quality(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Per mold and clock hour of event time: shots, labelled shots and failures, counted once per id."""
    seen_path, delta_path = f"{table}/seen", f"{table}/delta"

    def process(batch: DataFrame, epoch: int) -> None:
        new = _new_rows(batch, seen_path, epoch).cache()
        hour = F.date_trunc("hour", F.col("registration_time")).cast("timestamp_ntz")
        delta = new.groupBy("mold_code", hour.alias("hour_start")).agg(
            F.count(F.lit(1)).alias("shots"), F.count("passorfail").alias("labelled"),
            F.count_if(F.col("passorfail") == 1).alias("failures"))
        delta.write.mode("overwrite").parquet(f"{delta_path}/epoch={epoch}")
        _record_seen(new, seen_path, epoch)
        new.unpersist()

    _run(stream.withWatermark(EVENT_TIME, LATENESS).writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint))


def read_hourly_quality(spark: SparkSession, table: str) -> DataFrame:
    d = spark.read.parquet(f"{table}/delta")
    agg = d.groupBy("mold_code", "hour_start").agg(
        F.sum("shots").alias("shots"), F.sum("labelled").alias("labelled"), F.sum("failures").alias("failures"))
    return agg.select("mold_code", "hour_start", F.col("shots").cast("long"), F.col("labelled").cast("long"),
                      F.col("failures").cast("long"),
                      F.try_divide(F.col("failures").cast("double"), F.col("labelled")).alias("rate"))


def defect_alerts(stream: DataFrame, alerts_for, table: str, checkpoint: str) -> None:
    """Stage alerts of each newly arrived shot, appended once per epoch folder."""
    seen_path, out_path = f"{table}/seen", f"{table}/alerts"

    def process(batch: DataFrame, epoch: int) -> None:
        new = _new_rows(batch, seen_path, epoch).cache()
        alerts_for(new).write.mode("overwrite").parquet(f"{out_path}/epoch={epoch}")
        _record_seen(new, seen_path, epoch)
        new.unpersist()

    _run(stream.withWatermark(EVENT_TIME, LATENESS).writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint))
