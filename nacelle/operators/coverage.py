"""Which registered turbines sent nothing, per farm and window of arrival time.

Silence sends no message, so the clock has to show it: ticks travel with the
messages, one or more per window. A tick stands for every farm of the register,
which gives wholly silent farms a row, and it moves the watermark, which closes
windows although no message follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from nacelle.schemas import CLOCK_TOPIC, READING_SCHEMA, struct
from nacelle.sources.json_decode import decode

COVERAGE_SCHEMA = ("farm_id string, window_start timestamp, window_end timestamp, registered bigint, "
                   "reporting bigint, silent array<string>")
EVERY_FARM = ""  # no turbine has this id


def tidy_id(turbine_id: Column) -> Column:
    return F.nullif(F.upper(F.trim(turbine_id)), F.lit(EVERY_FARM))


def fleet_coverage(messages: DataFrame, fleet: DataFrame, size: str = "30 seconds", delay: str = "5 seconds") -> DataFrame:
    """Per farm of the register and window: turbines registered, turbines reporting, and the ids of the silent ones.

    ``messages`` are feed messages with clock ticks among them, streamed or
    not. A turbine reports with any message that names it, in whatever case and
    padding; its farm is the register's. State is one set of ids per farm and
    open window, at most as large as the farm.
    """
    ids = struct([(f.name, f.dataType) for f in READING_SCHEMA if f.name == "turbine_id"])
    seen = decode(messages.withWatermark("ingest_time", delay), ids, keep=["topic", "ingest_time"], drop_invalid=False)
    seen = seen.select("ingest_time", F.when(F.col("topic") == CLOCK_TOPIC, F.lit(EVERY_FARM)).otherwise(tidy_id(F.col("turbine_id"))).alias("key"))
    turbines = fleet.select(tidy_id(F.col("turbine_id")).alias("key"), "farm_id", "turbine_id")
    farms = fleet.select(F.lit(EVERY_FARM).alias("key"), "farm_id", F.lit(None).cast("string").alias("turbine_id")).distinct()
    rosters = fleet.groupBy("farm_id").agg(F.sort_array(F.collect_set("turbine_id")).alias("roster"))
    reported = (seen.join(turbines.union(farms), "key").groupBy("farm_id", F.window("ingest_time", size).alias("window"))
                .agg(F.collect_set("turbine_id").alias("reported")))
    return (reported.join(rosters, "farm_id")
            .select("farm_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    F.size("roster").cast("bigint").alias("registered"), F.size("reported").cast("bigint").alias("reporting"),
                    F.array_except("roster", "reported").alias("silent")))
