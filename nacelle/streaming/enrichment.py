"""Live readings with the attributes of a turbine register that changes while the stream runs.

The register is a folder of versions, each valid from a moment on. Every
micro-batch reads it anew, so a version published while the stream runs applies
to the next micro-batch, without a restart. A reading takes the version that is
valid at its arrival: a replay gives the same rows, and rows already written
never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from nacelle.functions.power import PowerCurve, expected_power
from nacelle.functions.rules import nan_to_null
from nacelle.operators.fleet import FLEET_ATTRIBUTES
from nacelle.streaming.jobs import decoded

ENRICHED_SCHEMA = ("partition int, offset bigint, turbine_id string, timestamp string, wind_speed_m_s double, active_power_kw double, "
                   "site_type string, rated_power_kw double, configured_status string, bearing_degradation boolean, expected_power_kw double")
FIRST_VERSION = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def publish_register(fleet: DataFrame, folder: str, valid_from: dt.datetime | Column = FIRST_VERSION) -> None:
    """Add a whole register to the versions in ``folder``; it applies to readings that arrive from ``valid_from`` on."""
    start = valid_from if isinstance(valid_from, Column) else F.lit(valid_from)
    fleet.select("turbine_id", *FLEET_ATTRIBUTES, start.cast("timestamp").alias("valid_from")).write.mode("append").parquet(folder)


def enrich_as_of(readings: DataFrame, versions: DataFrame, curve: PowerCurve = PowerCurve()) -> DataFrame:
    """Readings with the register row of their turbine, as valid at ``ingest_time``, and their expected power.

    Ids match exactly. A turbine that the valid version lacks gets NULLs, even
    if an older version knew it.
    """
    following = F.lead("valid_from").over(Window.orderBy("valid_from"))  # one row per version
    spans = versions.select("valid_from").distinct().withColumn("valid_to", following)
    register = versions.join(spans, "valid_from").withColumnRenamed("turbine_id", "__id")
    valid = ((F.col("turbine_id") == F.col("__id")) & (F.col("ingest_time") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("ingest_time") < F.col("valid_to"))))
    joined = readings.join(register, valid, "left")
    return joined.select("partition", "offset", "turbine_id", "timestamp", "wind_speed_m_s", "active_power_kw", *FLEET_ATTRIBUTES,
                         expected_power(nan_to_null("wind_speed_m_s"), F.col("rated_power_kw"), curve).alias("expected_power_kw"))


def start_enrichment(feed: DataFrame, register_folder: str, table_path: str, checkpoint: str, once: bool = False,
                     processing_time: str = "10 seconds") -> StreamingQuery:
    """Write every reading of ``feed`` with its register attributes, one folder per micro-batch under ``table_path``.

    A micro-batch that is repeated after a failure replaces its own folder, so
    every reading is written once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        versions = batch.sparkSession.read.parquet(register_folder)
        enrich_as_of(batch, versions).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = decoded(feed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time)).start()


def enriched_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{table_path}/batch=*")
