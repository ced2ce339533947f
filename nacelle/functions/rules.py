"""Condition severity and the vibration anomaly rule as native Columns.

Both rules treat an unknown comparison as false, so a NULL reading never
raises an alert and is labelled normal. NaN must be turned into NULL first:
Spark orders NaN above every number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, functions as F


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


@dataclass(frozen=True)
class SeverityThresholds:
    """First match wins: critical, then warning, else normal."""
    critical_vibration: float = 10.0
    critical_temperature: float = 75.0
    warning_vibration: float = 5.0
    warning_temperature: float = 60.0


@dataclass(frozen=True)
class AnomalyThresholds:
    """Vibration limits by turbine type plus a combined vibration-and-heat test.

    Turbines whose id starts with ``prefix`` (the offshore fleet) tolerate more
    vibration than the others.
    """
    prefix: str = "WTG-NA"
    prefixed_vibration: float = 4.0
    other_vibration: float = 3.5
    combined_vibration: float = 3.0
    combined_temperature: float = 65.0
    exempt_status: str = "maintenance"


def severity(vibration: Column, temperature: Column,
             t: SeverityThresholds = SeverityThresholds()) -> Column:
    """'critical', 'warning' or 'normal'; oil pressure plays no part."""
    return (F.when((vibration > t.critical_vibration) | (temperature > t.critical_temperature), "critical")
             .when((vibration > t.warning_vibration) | (temperature > t.warning_temperature), "warning")
             .otherwise("normal"))


def vibration_anomaly(turbine_id: Column, vibration: Column, temperature: Column,
                      status: Column, t: AnomalyThresholds = AnomalyThresholds()) -> Column:
    """True when a reading should raise a vibration alert; never NULL.

    A parked turbine (status exactly ``exempt_status``) never alerts; a NULL
    status can. A NULL id takes the non-prefixed limit.
    """
    limit = F.when(turbine_id.startswith(t.prefix), F.lit(t.prefixed_vibration)).otherwise(F.lit(t.other_vibration))
    hit = (vibration > limit) | ((vibration > t.combined_vibration) & (temperature > t.combined_temperature))
    return F.coalesce(~status.eqNullSafe(F.lit(t.exempt_status)) & hit, F.lit(False))


def vibration_anomaly_py(turbine_id, vibration, temperature, status,
                         t: AnomalyThresholds = AnomalyThresholds()) -> bool:
    """The same rule on plain Python values, for user functions and checks."""
    if status == t.exempt_status:
        return False
    if vibration is None or vibration != vibration:
        return False
    prefixed = turbine_id is not None and turbine_id.startswith(t.prefix)
    limit = t.prefixed_vibration if prefixed else t.other_vibration
    if vibration > limit:
        return True
    if temperature is None or temperature != temperature:
        return False
    return vibration > t.combined_vibration and temperature > t.combined_temperature
