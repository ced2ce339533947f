"""Vibration over any span of hours, from one stored summary per turbine and hour.

A summary holds the number of readings, their maximum and a quantile sketch.
Sketches merge, with the same error bound for any number of hours, so a
question about a month reads some hundred summaries per turbine and no reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from nacelle.functions.timestamps import utc_floor

# Keeps the rank of an estimate within 0.5% of the asked one, far beyond the usual 99% confidence.
SKETCH_SIZE = 2_048
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
VIB = "nacelle_vibration_mm_s"


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """``turbine_id, hour, readings, max_vibration, sketch`` of all readings with a turbine, a time and a vibration."""
    known = readings.select("turbine_id", utc_floor("event_time", 3600).alias("hour"), VIB)
    grouped = known.filter(F.col("turbine_id").isNotNull() & F.col(VIB).isNotNull()).groupBy("turbine_id", "hour")
    return grouped.agg(F.count(VIB).alias("readings"), F.max(VIB).alias("max_vibration"),
                       F.kll_sketch_agg_double(VIB, F.lit(SKETCH_SIZE)).alias("sketch")).filter("hour is not null")


def days(summaries: DataFrame) -> DataFrame:
    """The spans of all UTC days that have summaries."""
    start = utc_floor("hour", 86_400)
    return summaries.select(start.alias("span_start"), (start + F.expr("INTERVAL 24 HOURS")).alias("span_end")).distinct()


def span_hours(spans: DataFrame) -> DataFrame:
    """A row for each hour of each span; a span that ends before it starts has none."""
    hours = F.sequence("span_start", F.col("span_end") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    return spans.filter("span_start < span_end").distinct().withColumn("hour", F.explode(hours))


def vibration_profile(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Readings, percentiles and maximum per turbine and span; ``spans`` are ``[span_start, span_end)`` in whole hours."""
    merged = (summaries.join(span_hours(spans), "hour").groupBy("turbine_id", "span_start", "span_end")
              .agg(F.sum("readings").alias("readings"), F.max("max_vibration").alias("max_vibration"),
                   F.kll_merge_agg_double("sketch").alias("sketch")))
    estimates = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()]
    return merged.select("turbine_id", "span_start", "span_end", "readings", *estimates, "max_vibration")
