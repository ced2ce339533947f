"""Windowed statistics per farm or turbine on event (or arrival) time.

All aggregates are algebraic (exact sums, counts, min, max), so
Spark combines them map-side before the shuffle on (key, window); a farm or
turbine that sends a third of all rows costs no more than any other after
the partial aggregate. In a stream the same expressions run on a
watermarked input and Spark keeps one small state row per key and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from nacelle.functions.rounding import added_parts, rounded_avg, rounded_sum, sum_parts
from nacelle.functions.rules import AnomalyThresholds, SeverityThresholds, severity, vibration_anomaly

POWER, WIND, FREQ = "active_power_kw", "wind_speed_m_s", "grid_frequency_hz"


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_micros(text: str) -> int:
    """Microseconds of a duration such as '30 seconds', '2 minutes' or '1 hour'."""
    amount, unit = text.split()
    return int(float(amount) * _UNITS[unit.lower().rstrip("s")] * 1_000_000)


def with_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Add a ``window`` struct (start, end) of the epoch-aligned windows holding ``time_col``.

    A stream uses ``F.window`` so that the watermark can close windows. A
    batch computes the bounds arithmetically and leaves a NULL window for a
    NULL time, to be dropped after the aggregate: filtering first would make
    Catalyst evaluate the time column twice, once in the filter and once in
    the projection. A sliding window repeats each row once per window.
    """
    if df.isStreaming:
        w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
        return df.withColumn("window", w)
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide else size_us
    us = F.unix_micros(F.col(time_col))
    last = us - F.pmod(us, F.lit(slide_us))
    if slide_us == size_us:
        start = last
        df = df.withColumn("__start", start)
    else:
        k = -(-size_us // slide_us)
        steps = F.when(us.isNotNull(), F.sequence(F.lit(0), F.lit(k - 1)))
        df = (df.withColumn("__last", last).withColumn("__i", F.explode_outer(steps))
              .withColumn("__start", F.col("__last") - F.col("__i") * F.lit(slide_us))
              .filter(F.col("__start").isNull() | (F.col("__start") + F.lit(size_us) > us))
              .drop("__last", "__i"))
    window = F.when(F.col("__start").isNotNull(), F.struct(
        F.timestamp_micros(F.col("__start")).alias("start"),
        F.timestamp_micros(F.col("__start") + F.lit(size_us)).alias("end")))
    return df.withColumn("window", window).drop("__start")


def window_agg(df: DataFrame, key: str, time_col: str, size: str, slide: str | None,
               aggs: list[Column]) -> DataFrame:
    """Aggregate per key and window; rows without a time are left out.

    In a batch the rows without a time form one group per key, removed
    after the aggregate through a count of timed rows: a filter on the
    window itself would be pushed below the aggregate and the shuffle, and
    evaluate the time parsing twice. A stream groups by ``F.window``.
    """
    if df.isStreaming:
        w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
        return df.groupBy(F.col(key), w.alias("window")).agg(*aggs)
    grouped = with_windows(df, time_col, size, slide).groupBy(key, "window")
    out = grouped.agg(*aggs, F.count("window").alias("__timed"))
    return out.filter(F.col("__timed") > 0).drop("__timed")


def farm_stats_aggregates() -> list[Column]:
    """Partial-aggregate friendly inputs of the farm statistics."""
    return [
        *sum_parts(POWER, "__p"), *sum_parts(WIND, "__w"), *sum_parts(FREQ, "__f"),
        F.max(WIND).alias("__w_max"), F.min(FREQ).alias("__f_min"), F.max(FREQ).alias("__f_max"),
        F.count(F.lit(1)).alias("turbine_count"),
        F.count_if(F.col("status") == F.lit("running")).alias("running_count"),
    ]


def farm_stats_columns(key: str = "farm_id") -> list[Column]:
    """Final columns of the farm statistics, in sink order."""
    return [
        F.col(key), F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        rounded_sum("__p", 1).alias("total_power_kw"),
        rounded_avg("__p", 1).alias("avg_power_kw"),
        rounded_avg("__w", 2).alias("avg_wind_speed"),
        F.round(F.col("__w_max"), 2).alias("max_wind_speed"),
        rounded_avg("__f", 3).alias("avg_grid_freq_hz"),
        F.round(F.col("__f_min"), 3).alias("min_grid_freq_hz"),
        F.round(F.col("__f_max"), 3).alias("max_grid_freq_hz"),
        F.col("turbine_count"), F.col("running_count"),
    ]


def power_grid_stats(readings: DataFrame, time_col: str = "event_time", size: str = "30 seconds",
                     slide: str | None = None) -> DataFrame:
    """Per farm and window: power total and averages, wind, grid frequency, counts.

    ``readings`` must have NaN channels as NULL. Rows with a NULL time fall in
    no window. ``turbine_count`` counts readings, as the sink defines it. Totals
    and averages are exact and rounded once; a window with a value beyond a
    billion gets those of double precision.
    With ``slide`` the windows overlap (size and slide as in ``F.window``).
    """
    if slide and not readings.isStreaming and duration_micros(size) % duration_micros(slide) == 0:
        panes = window_agg(readings, "farm_id", time_col, slide, None, farm_stats_aggregates())
        return _windows_of_panes(panes, duration_micros(size), duration_micros(slide)).select(*farm_stats_columns())
    stats = window_agg(readings, "farm_id", time_col, size, slide, farm_stats_aggregates())
    return stats.select(*farm_stats_columns())


def _windows_of_panes(panes: DataFrame, size_us: int, slide_us: int) -> DataFrame:
    """Sliding windows added up from panes as long as the slide: panes are repeated, readings are not."""
    merged = [part for name in ("__p", "__w", "__f") for part in added_parts(name)]
    merged += [F.max("__w_max").alias("__w_max"), F.min("__f_min").alias("__f_min"), F.max("__f_max").alias("__f_max"),
               F.sum("turbine_count").alias("turbine_count"), F.sum("running_count").alias("running_count")]
    steps = F.explode(F.sequence(F.lit(0), F.lit(size_us // slide_us - 1)))
    start = F.unix_micros("window.start") - F.col("__step") * F.lit(slide_us)
    window = F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + F.lit(size_us)).alias("end"))
    return (panes.withColumn("__step", steps).withColumn("window", window).groupBy("farm_id", "window")
            .agg(*merged))


def turbine_window_stats(readings: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Per turbine and window: readings, average power and vibration, peaks."""
    aggs = [F.count(F.lit(1)).alias("readings"),
            *sum_parts(POWER, "__p"), *sum_parts("nacelle_vibration_mm_s", "__v"),
            F.max("nacelle_vibration_mm_s").alias("__v_max"), F.max("bearing_temp_celsius").alias("__t_max")]
    return (window_agg(readings, "turbine_id", "event_time", size, None, aggs)
            .select("turbine_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "readings",
                    rounded_avg("__p", 1).alias("avg_power_kw"),
                    rounded_avg("__v", 3).alias("avg_vibration"),
                    F.round("__v_max", 3).alias("max_vibration"),
                    F.round("__t_max", 1).alias("max_bearing_temp")))


def severity_mix(readings: DataFrame, size: str = "30 seconds",
                 thresholds: SeverityThresholds = SeverityThresholds()) -> DataFrame:
    """Per farm and window, readings counted by condition severity."""
    sev = severity(F.col("nacelle_vibration_mm_s"), F.col("bearing_temp_celsius"), thresholds)
    aggs = [F.count_if(F.col("__sev") == F.lit(s)).alias(f"{s}_count") for s in ("normal", "warning", "critical")]
    counts = window_agg(readings.withColumn("__sev", sev), "farm_id", "event_time", size, None, aggs)
    return (counts
            .select("farm_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "normal_count", "warning_count", "critical_count"))


STATUS_WORDS = ("running", "idle", "fault", "maintenance")


def status_mix(readings: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Per farm and window, readings counted by exact status word, plus the rest."""
    st = F.col("status")
    known = F.coalesce(st.isin(*STATUS_WORDS), F.lit(False))
    aggs = [F.count_if(st == F.lit(s)).alias(s) for s in STATUS_WORDS] + [F.count_if(~known).alias("other_count")]
    counts = window_agg(readings, "farm_id", "event_time", size, None, aggs)
    return (counts
            .select("farm_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), *STATUS_WORDS, "other_count"))


def frequency_excursions(farm_stats: DataFrame, low: float = 49.8, high: float = 50.2) -> DataFrame:
    """Farm windows whose average frequency is not strictly inside (low, high)."""
    avg = F.col("avg_grid_freq_hz")
    return (farm_stats.filter(avg.isNotNull() & ~((avg > low) & (avg < high)))
            .select("farm_id", "window_start", "window_end", "avg_grid_freq_hz",
                    "min_grid_freq_hz", "max_grid_freq_hz", "turbine_count"))


def alert_counts(readings: DataFrame, size: str = "30 seconds",
                 thresholds: AnomalyThresholds = AnomalyThresholds()) -> DataFrame:
    """Per farm and window with alerts: alert count and distinct alerting turbines.

    The distinct count is exact: alerting rows are first reduced to distinct
    (farm, window, turbine) triples (a partial aggregate), then counted.
    """
    flag = vibration_anomaly(F.col("turbine_id"), F.col("nacelle_vibration_mm_s"),
                             F.col("bearing_temp_celsius"), F.col("status"), thresholds)
    alerting = with_windows(readings.filter(flag), "event_time", size).filter(F.col("window").isNotNull())
    alerting = alerting.select("farm_id", "turbine_id", "window")
    per_turbine = alerting.groupBy("farm_id", "window", "turbine_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_turbine.groupBy("farm_id", "window")
            .agg(F.sum("n").alias("alerts"), F.count("turbine_id").alias("alerting_turbines"))
            .select("farm_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "alerts", "alerting_turbines"))
