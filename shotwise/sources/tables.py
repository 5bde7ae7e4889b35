"""Readers for the shop tables and small schema helpers.

Every table is one Parquet dataset under a base folder, named after the
table.  Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHOTS = "casting_shots"
MOLDS = "molds"
FOREST_NODES = "forest_nodes"
SHOT_REJECTS = "shot_rejects"
FEATURE_RULES = "feature_rules"
FEATURE_LABELS = "feature_labels"

# Columns that identify a shot or its timing rather than describe the process.
HIDDEN_COLUMNS = ("id", "date", "time", "registration_time", "received_at", "passorfail")
# Integer-coded columns that are categories, not magnitudes.
FORCED_CATEGORICAL = ("mold_code", "EMS_operation_time")
# Die-temperature channels that hold the 1449 sentinel on almost every shot.
MOSTLY_SENTINEL = ("upper_mold_temp3", "lower_mold_temp3")
SENTINEL = 1449.0


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_shots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SHOTS)


def unique_shots(shots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per shot id.

    Rows that share an id are the same delivered row written twice, so any
    one of them stands for the id.  Projecting first lets the scan read only
    the needed columns; the de-duplication is a hash aggregate on ``id`` with
    map-side combining, so repeated deliveries collapse before the shuffle.
    """
    if columns is not None:
        cols = ["id"] + [c for c in columns if c != "id"]
        shots = shots.select(*cols)
    return shots.dropDuplicates(["id"])


def shots_once(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return unique_shots(read_shots(spark, base), columns)


def double_columns(df: DataFrame) -> list[str]:
    """Names of the double-typed (sensor) columns in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def numeric_columns(df: DataFrame) -> list[str]:
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def type_family(dt: T.DataType) -> str:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                       T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    return "other"


def long_form(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
              value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into ``(ids..., name, value)`` rows.

    The unpivot is an Expand inside the same whole-stage-codegen span as the
    scan, so it feeds partial aggregation without materialising the wide table.
    """
    if not columns:
        schema = df.select(*ids).schema.add(name, T.StringType()).add(value, T.DoubleType())
        return df.sparkSession.createDataFrame([], schema)
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)


def rules_for_columns(rules: DataFrame, shots: DataFrame, kinds: tuple = (T.DoubleType,)) -> DataFrame:
    """Rule-book rows whose feature names a column of ``shots`` of the given kinds (exact name)."""
    names = [f.name for f in shots.schema.fields if isinstance(f.dataType, kinds)]
    return rules.where(F.col("feature").isin(names))
