"""The permanent archive of the live feed: distinct tidy readings, and a quarantine for the rest.

Both tables only ever gain rows that they do not hold yet, so archiving a
feed again, whole or after a failure half-way, changes nothing.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from nacelle.functions.timestamps import parse_event_time, utc_day
from nacelle.schemas import READING_CHANNELS, READING_SCHEMA
from nacelle.session import ship_code
from nacelle.sources import json_decode

ARCHIVE_COLUMNS = ["turbine_id", "farm_id", "event_time", *READING_CHANNELS, "status"]
RECORD = ["topic", "partition", "offset"]


def composed(text: Column) -> Column:
    """Text in Unicode form NFC, for which Spark has no function; each distinct text of a batch is composed once.

    Arrow's own ``utf8_normalize`` leaves letters decomposed for this form.
    """
    ship_code()

    @F.arrow_udf("string")
    def nfc(values: pa.Array) -> pa.Array:
        texts = values.dictionary_encode()
        tidy = [unicodedata.normalize("NFC", text) for text in texts.dictionary.to_pylist()]
        return pa.array(tidy, pa.string()).take(texts.indices)
    return nfc(text)


def tidy_readings(feed: DataFrame) -> DataFrame:
    """One row per distinct reading with a turbine and an event time, ids and status in one spelling."""
    decoded = json_decode.decode(feed, READING_SCHEMA)
    tidy = decoded.select(
        F.upper(F.trim("turbine_id")).alias("turbine_id"), composed(F.col("farm_id")).alias("farm_id"),
        parse_event_time("timestamp").alias("event_time"), *READING_CHANNELS, F.lower(F.trim("status")).alias("status"))
    return tidy.filter("turbine_id is not null and event_time is not null").distinct()


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Each record that gives no archived reading, once, with its value and the first reason that applies."""
    needed = T.StructType([READING_SCHEMA["turbine_id"], READING_SCHEMA["timestamp"]])
    checked = json_decode.decode(feed, needed, keep=[*RECORD, "ingest_time", "value"], drop_invalid=False, flag_col="bad")
    reason = (F.when(F.col("bad"), "not_object").when(F.col("turbine_id").isNull(), "no_turbine")
              .when(parse_event_time("timestamp").isNull(), "no_event_time"))
    return (checked.select(*RECORD, "ingest_time", "value", reason.alias("reason"))
            .filter("reason is not null").dropDuplicates(RECORD))


def _append_missing(rows: DataFrame, path: str, keys: list[str], day: Column) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` lacks, by day; returns the table."""
    dated = rows.withColumn("day", day)
    spark = rows.sparkSession
    dated.limit(0).write.mode("ignore").partitionBy("day").parquet(path)
    held = spark.read.schema(dated.schema).parquet(path).select("day", *keys).alias("held")
    same = F.lit(True)
    for key in ["day", *keys]:
        same = same & F.col(f"new.{key}").eqNullSafe(F.col(f"held.{key}"))
    missing = dated.alias("new").join(held, same, "left_anti")
    missing.write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def archive_feed(feed: DataFrame, archive_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Add ``feed`` to both tables, each partitioned by UTC day; returns archive and quarantine.

    The archive's day is that of the event, the quarantine's that of arrival.
    One run at a time may write to a pair of tables.
    """
    archive = _append_missing(tidy_readings(feed), archive_path, ARCHIVE_COLUMNS, utc_day("event_time"))
    quarantine = _append_missing(rejected_messages(feed), quarantine_path, RECORD, utc_day("ingest_time"))
    return archive.select(ARCHIVE_COLUMNS), quarantine.drop("day")
