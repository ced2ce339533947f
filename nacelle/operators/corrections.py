"""Farm windows that closed before all their readings had arrived, with complete statistics.

A window closes once a reading arrives whose event time lies the watermark
delay past the window's end. That arrival time is one value per window,
found from the earliest arrivals per window; readings are never ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from nacelle.operators.windows import farm_stats_aggregates, farm_stats_columns

DAY_MICROS = 86_400_000_000


def closing_times(times: DataFrame, size_us: int, delay_us: int) -> DataFrame:
    """Per window start that holds a reading: the arrival time that closed the window.

    ``times`` has event_time and ingest_time. A reading closes its latest
    closable window and all before it, so a window's closing time is the
    least over itself and later windows: within days first, then across.
    """
    at = F.unix_micros("event_time")
    own = at - F.pmod(at, F.lit(size_us))
    past = at - F.lit(size_us + delay_us)
    closed = past - F.pmod(past, F.lit(size_us))
    arrivals = times.groupBy(own.alias("own"), closed.alias("closed")).agg(F.min("ingest_time").alias("arrived"))
    entries = arrivals.select(F.inline(F.array(
        F.struct(F.col("own").alias("start"), F.lit(None).cast("timestamp").alias("arrived")),
        F.struct(F.col("closed").alias("start"), F.col("arrived")))))
    windows = (entries.filter("start is not null").groupBy("start").agg(F.min("arrived").alias("arrived"))
               .withColumn("day", F.floor(F.col("start") / F.lit(DAY_MICROS))))
    within = Window.partitionBy("day").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, 0)
    later_days = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = windows.groupBy("day").agg(F.min("arrived").alias("first")).select("day", F.min("first").over(later_days).alias("later"))
    return (windows.withColumn("closed_at", F.min("arrived").over(within)).join(days, "day")
            .select("start", F.least("closed_at", "later").alias("closed_at")))


def late_window_corrections(readings: DataFrame, times: DataFrame, size_seconds: int = 30,
                            delay_seconds: float = 5.0) -> DataFrame:
    """Statistics over all readings of every farm window with a late one, and how many were late.

    A reading is late if it arrived after its window had closed. ``readings``
    must have event_time, ingest_time and NaN channels as NULL; ``times`` are
    the same readings' two times, given apart so that they can be decoded alone.
    """
    size_us, delay_us = size_seconds * 1_000_000, int(delay_seconds * 1_000_000)
    at = F.unix_micros("event_time")
    placed = readings.withColumn("start", at - F.pmod(at, F.lit(size_us)))
    joined = placed.join(closing_times(times, size_us, delay_us), "start")
    late = F.count_if(F.col("ingest_time") > F.col("closed_at")).alias("late_readings")
    window = F.struct(F.timestamp_micros("start").alias("start"), F.timestamp_micros(F.col("start") + size_us).alias("end"))
    stats = joined.groupBy("farm_id", "start").agg(late, *farm_stats_aggregates()).filter("late_readings > 0")
    farm, start, end, *values = farm_stats_columns()
    return stats.withColumn("window", window).select(farm, start, end, "late_readings", *values)
