"""Shots delivered as CSV text, read leniently into typed rows.

A delivery is a folder of header CSV files in UTF-8.  Text may hold commas,
quotes (doubled), line breaks and spaces at its ends.  A field without anything
is null, one of two quotes is an empty text.  Quoted line breaks keep a file from
being split, so a large delivery should come in many files.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotwise.functions.text import strict_date
from shotwise.session import read_if_there
from shotwise.sources.ingest import SHOT_SCHEMA

# How both sides of a delivery write and read it.
DELIVERY_FORMAT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What the parser puts into a field without anything; any text that no delivery holds.
NOTHING = "\x01nothing\x01"

RUNNING_WORDS = ("가동", "y", "1", "true")
STOPPED_WORDS = ("비가동", "n", "0", "false")
GOOD_LABEL, FAILED_LABEL = "합", "불"


@F.arrow_udf(T.StringType())
def nfc(texts: pa.Array) -> pa.Array:
    """Texts in Unicode's composed form."""
    seen = texts.dictionary_encode()
    composed = [None if t is None else unicodedata.normalize("NFC", t) for t in seen.dictionary.to_pylist()]
    return pa.array(composed, pa.string()).take(seen.indices)


def read_delivery(spark: SparkSession, path: str, schema: T.StructType = SHOT_SCHEMA) -> DataFrame:
    """The delivery at ``path + '.parquet'`` if there is one, else the CSV files at ``path + '.csv'``.

    Columns follow the header's order, which is that of ``schema``.  A field that
    can't be read as its type is null, and so are the missing ones of a short row.
    """
    copy = read_if_there(spark.read.parquet, f"{path}.parquet")
    if copy is not None:
        return copy
    options = {**DELIVERY_FORMAT, "multiLine": "true", "mode": "PERMISSIVE", "nullValue": NOTHING, "emptyValue": ""}
    return spark.read.schema(schema).options(**options).csv(f"{path}.csv")


def clock_part(time: Column, at: int, largest: int) -> Column:
    """A part of a clock text as a number from 0 to ``largest``; 0 if it is missing or no whole number."""
    part = F.trim(F.get(F.split(time, ":"), F.lit(at)))
    whole = F.when(part.rlike(r"^[+-]?[0-9]+\z"), part.cast("double"))
    return F.greatest(F.lit(0), F.least(F.lit(largest), F.coalesce(whole, F.lit(0)))).cast("int")


def shot_minute(day: str = "date", time: str = "time") -> Column:
    """The minute of a shot from its day and clock texts; null without a real day."""
    date = strict_date(day)
    return F.when(date.isNotNull(), F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.day(date), clock_part(F.col(time), 0, 23), clock_part(F.col(time), 1, 59), F.lit(0)))


def running_flag(state: str = "working") -> Column:
    """'Y' or 'N' for the known words, in any case and Unicode form; other texts stay, trimmed and composed."""
    text = nfc(F.trim(F.col(state)))
    return F.when(F.lower(text).isin(*RUNNING_WORDS), "Y").when(F.lower(text).isin(*STOPPED_WORDS), "N").otherwise(text)


def quality_label(result: str = "passorfail") -> Column:
    """The inspection result as its display word; results other than 0 and 1 stay as text."""
    return F.when(F.col(result) == 0, GOOD_LABEL).when(F.col(result) == 1, FAILED_LABEL).otherwise(F.col(result).cast("string"))


def delivered_shots(delivery: DataFrame) -> DataFrame:
    """One typed row per shot id of a delivery."""
    return delivery.dropDuplicates(["id"]).select(
        "id", "mold_code", "mold_name", shot_minute().alias("shot_minute"), running_flag().alias("running"),
        quality_label().alias("quality"), (F.col("high_section_speed") - F.col("low_section_speed")).alias("speed_difference"))
