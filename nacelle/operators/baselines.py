"""Per-turbine baselines of vibration and bearing temperature, and departures from them.

Fixed thresholds treat every turbine alike; a turbine's own normal level
depends on its make, age and site. The baseline is learned per turbine from
its readings in normal operation (status exactly 'running'): count, mean and
sample standard deviation of each channel, one partial aggregate. A reading
departs from its baseline when either channel lies more than ``k`` standard
deviations from the turbine's mean. The baseline table has one row per
turbine id; adaptive execution picks the join by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

VIB, TEMP = "nacelle_vibration_mm_s", "bearing_temp_celsius"


def learn_baselines(readings: DataFrame, normal_status: str = "running") -> DataFrame:
    """Per turbine: readings in normal operation, mean and spread of each channel."""
    normal = readings.filter(F.col("turbine_id").isNotNull() & (F.col("status") == F.lit(normal_status)))
    return normal.groupBy("turbine_id").agg(
        F.count(VIB).alias("vib_n"), F.avg(VIB).alias("vib_mean"), F.stddev_samp(VIB).alias("vib_sd"),
        F.count(TEMP).alias("temp_n"), F.avg(TEMP).alias("temp_mean"), F.stddev_samp(TEMP).alias("temp_sd"))


def _z(value: str, mean: str, sd: str, n: str, min_readings: int):
    usable = (F.col(n) >= min_readings) & (F.col(sd) > 0)
    return F.when(usable, (F.col(value) - F.col(mean)) / F.col(sd))


def baseline_departures(readings: DataFrame, baselines: DataFrame, k: float = 4.0,
                        min_readings: int = 30, exempt_status: str = "maintenance") -> DataFrame:
    """Readings more than ``k`` baseline deviations away on vibration or temperature.

    Turbines with fewer than ``min_readings`` normal readings on a channel, or
    no spread, have no baseline for it. Parked turbines never raise.
    """
    joined = readings.join(baselines, "turbine_id")
    vib_z = _z(VIB, "vib_mean", "vib_sd", "vib_n", min_readings)
    temp_z = _z(TEMP, "temp_mean", "temp_sd", "temp_n", min_readings)
    scored = joined.withColumn("vibration_z", vib_z).withColumn("temperature_z", temp_z)
    hit = (F.abs(F.col("vibration_z")) > k) | (F.abs(F.col("temperature_z")) > k)
    return (scored.filter(F.coalesce(hit, F.lit(False)) & ~F.col("status").eqNullSafe(F.lit(exempt_status)))
            .select("turbine_id", "farm_id", "timestamp", "status", VIB, TEMP, "vibration_z", "temperature_z"))
