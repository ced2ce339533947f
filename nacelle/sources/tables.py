"""Parquet tables of a data folder, and the cleaned view of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nacelle.functions.rules import nan_to_null
from nacelle.functions.timestamps import parse_event_time
from nacelle.schemas import READING_CHANNELS, READING_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_readings(readings: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Readings with NaN channels as NULL and a parsed UTC ``event_time``.

    Ids, farm names and status are left exactly as sent: no trimming, case
    folding or Unicode normalisation, so variants stay distinct groups.
    """
    channels = [c for c in READING_CHANNELS if c in readings.columns]
    others = [c for c in readings.columns if c not in channels]
    return readings.select(
        *[F.col(c) for c in others],
        *[nan_to_null(c).alias(c) for c in channels],
    ).withColumn("event_time", parse_event_time(F.col(time_col)))


def reading_columns(df: DataFrame) -> DataFrame:
    """Just the fourteen reading columns, in declared order."""
    return df.select(*READING_COLUMNS)
