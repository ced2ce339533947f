"""A fault model learned from the archive, usable wherever the fixed alert rule is.

The model is a logistic regression on vibration and bearing temperature,
with the reported status ``fault`` as label. Readings are first counted on a
grid of rounded values, so every reading takes part in training while the
iterations run over a table whose size the sensors' ranges bound. The fitted
model is a Column expression: scoring stays in the JVM, in batch and stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

VIB, TEMP = "nacelle_vibration_mm_s", "bearing_temp_celsius"


@dataclass(frozen=True)
class AnomalyModel:
    """Weights of the two channels, and their means, which stand in for missing values."""
    intercept: float
    vibration_weight: float
    temperature_weight: float
    mean_vibration: float
    mean_temperature: float

    def score(self, vibration: Column, temperature: Column) -> Column:
        """Probability between 0 and 1 that the reading is of a fault; NULL when both channels are."""
        line = (F.lit(self.intercept) + F.lit(self.vibration_weight) * F.coalesce(vibration, F.lit(self.mean_vibration))
                + F.lit(self.temperature_weight) * F.coalesce(temperature, F.lit(self.mean_temperature)))
        return F.when(vibration.isNotNull() | temperature.isNotNull(), 1 / (1 + F.exp(-line)))

    def rule(self, threshold: float = 0.5, exempt_status: str = "maintenance"):
        """An alert rule: the score reaches ``threshold`` and the turbine is not parked."""
        def alert(turbine_id: Column, vibration: Column, temperature: Column, status: Column) -> Column:
            high = F.coalesce(self.score(vibration, temperature) >= threshold, F.lit(False))
            return high & ~status.eqNullSafe(F.lit(exempt_status))
        return alert


def fit_anomaly_model(readings: DataFrame, fault_status: str = "fault") -> AnomalyModel:
    """Learn from readings with NaN channels as NULL; both classes weigh the same.

    Readings without a status or either channel teach nothing. Raises
    ValueError when the readings hold no fault or nothing but faults.
    """
    usable = readings.filter(F.col(VIB).isNotNull() & F.col(TEMP).isNotNull() & F.col("status").isNotNull())
    label = (F.lower(F.trim("status")) == fault_status).cast("double")
    grid = (usable.groupBy(F.round(VIB, 1).alias(VIB), F.round(TEMP, 0).alias(TEMP), label.alias("label"))
            .agg(F.count(F.lit(1)).alias("n")).persist())
    try:
        n, faults, vibration, temperature = grid.agg(
            F.sum("n"), F.sum(F.col("n") * F.col("label")), F.sum(F.col("n") * F.col(VIB)), F.sum(F.col("n") * F.col(TEMP))).first()
        if not faults or faults == n:
            raise ValueError("the model needs readings both with and without faults")
        weight = F.col("n") * F.when(F.col("label") == 1, n / (2 * faults)).otherwise(n / (2 * (n - faults)))
        rows = VectorAssembler(inputCols=[VIB, TEMP], outputCol="features").transform(grid.withColumn("weight", weight))
        fitted = LogisticRegression(weightCol="weight", regParam=0.001).fit(rows)
    finally:
        grid.unpersist()
    by_vibration, by_temperature = (float(w) for w in fitted.coefficients)
    return AnomalyModel(float(fitted.intercept), by_vibration, by_temperature, vibration / n, temperature / n)
