"""Distinct turbines of a farm over any span of hours, from one stored sketch per farm and hour.

Sketches of sets merge without counting a turbine twice and can be subtracted.
So the stored hours also tell how many turbines of one span sent nothing in the
next, again without reading the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from nacelle.functions.timestamps import utc_floor
from nacelle.operators.profiles import span_hours

# Counts are exact up to 4,096 turbines of a farm, and beyond that within 5% at three standard errors.
LOG_SKETCH_SIZE = 12


def hourly_presence(readings: DataFrame) -> DataFrame:
    """``farm_id, hour, heard``: the turbines with a reading in each hour; readings without a turbine or a time don't count."""
    known = readings.filter("turbine_id is not null and event_time is not null")
    return (known.groupBy("farm_id", utc_floor("event_time", 3600).alias("hour"))
            .agg(F.theta_sketch_agg("turbine_id", LOG_SKETCH_SIZE).alias("heard")))


def turbines_heard(presence: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct turbines per farm and span, and how many of the farm's previous span are missing.

    ``spans`` are ``[span_start, span_end)`` in whole hours. A farm has a row
    for each span in which it was heard; ``gone_silent`` compares it with the
    row before, by start and then end, and is null in the first.
    """
    merged = (presence.join(span_hours(spans), "hour").groupBy("farm_id", "span_start", "span_end")
              .agg(F.theta_union_agg("heard", LOG_SKETCH_SIZE).alias("heard")))
    before = F.lag("heard").over(Window.partitionBy("farm_id").orderBy("span_start", "span_end"))
    return (merged.withColumn("before", before)
            .select("farm_id", "span_start", "span_end", F.theta_sketch_estimate("heard").alias("turbines"),
                    F.theta_sketch_estimate(F.theta_difference("before", "heard")).alias("gone_silent")))
