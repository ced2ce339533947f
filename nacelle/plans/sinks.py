"""Encoding archived rows as topic messages, and publishing them keyed by turbine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from nacelle.operators import condition
from nacelle.schemas import READING_COLUMNS, READING_SCHEMA
from nacelle.session import new_work_dir
from nacelle.sources import json_decode
from nacelle.sources.json_encode import json_value, key_partition
from nacelle.sources.tables import read_table

DEFAULT_PROCESSED_AT = dt.datetime(2025, 6, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


def json_sink_encode(spark: SparkSession, data_dir: str,
                     processed_at: dt.datetime = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Condition-monitoring rows of the archive as JSON values for the output topic."""
    clock = F.lit(processed_at).cast("timestamp")
    rows = condition.condition_monitoring(read_table(spark, data_dir, "turbine_readings"), clock)
    return rows.select(json_value(rows).alias("value"))


def json_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written as JSON and read back with the reading schema."""
    readings = read_table(spark, data_dir, "turbine_readings").select(*READING_COLUMNS)
    encoded = readings.select(json_value(readings).alias("value"))
    return json_decode.decode(encoded, READING_SCHEMA)


def keyed_messages(readings: DataFrame, partitions: int = 12) -> DataFrame:
    """(key, value, partition) messages; one key always maps to one partition."""
    readings = readings.select(*READING_COLUMNS)
    return readings.select(F.col("turbine_id").alias("key"), json_value(readings).alias("value"),
                           key_partition(F.col("turbine_id"), partitions).alias("partition"))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages into one sub-folder per partition.

    No shuffle: every task writes its own rows into the partition folders, so
    a turbine that sends a third of the feed fills one folder from many
    tasks instead of one task writing it alone.
    """
    messages.write.mode("errorifexists").partitionBy("partition").parquet(path)


def keyed_publish(spark: SparkSession, data_dir: str, partitions: int = 12,
                  out_path: str | None = None) -> DataFrame:
    """Publish archived readings keyed by turbine to a partitioned folder; read it back."""
    path = out_path or new_work_dir(spark, "keyed-publish")
    publish_to_folder(keyed_messages(read_table(spark, data_dir, "turbine_readings"), partitions), path)
    return spark.read.parquet(path).select("key", "value", F.col("partition").cast("int"))


JSON_SINK_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if k.typeName() == "double" else c
    for c, k in ((f.name, f.dataType) for f in READING_SCHEMA.fields)) + " FROM turbine_readings"
