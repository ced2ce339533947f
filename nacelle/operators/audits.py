"""Data-quality audits of a whole feed or output table.

Each audit is one global aggregation: every check is a count computed in
the same pass (partial aggregates per task, one tiny final merge), then the
single result row is unpivoted into one row per check:
``(check, rows_checked, violations, passed)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from nacelle.functions.rules import SeverityThresholds, severity


class Check:
    """A named check: how many rows it looked at and how many failed.

    A check on the whole table instead wants a number of rows or values:
    ``hits`` counts the rows of which it wants one, ``members`` names the column
    of which it wants two different values.
    """

    def __init__(self, name: str, rows_checked: Column, violations: Column, share: Column | None = None,
                 hits: Column | None = None, members: str | None = None):
        self.name, self.rows_checked, self.violations, self.share = name, rows_checked, violations, share
        self.hits, self.members = hits, members

    @property
    def wanted(self) -> int:
        return 2 if self.members else int(self.hits is not None)

    def parts(self, k: int) -> list[Column]:
        """Aggregates of a part of a table that add up to the check of the whole; ``k`` numbers their names."""
        if self.members:
            return [F.collect_set(self.members).alias(f"members{k}")]
        count = self.violations.alias(f"violations{k}") if self.hits is None else self.hits.alias(f"hits{k}")
        return [self.rows_checked.alias(f"rows{k}"), count]


def _n() -> Column:
    return F.count(F.lit(1))


def non_empty() -> Check:
    return Check("non_empty", _n(), F.when(_n() == 0, 1).otherwise(0), hits=_n())


def present(field: str) -> Check:
    return Check(f"{field}_present", _n(), F.count_if(F.col(field).isNull()))


def at_least_two(field: str, name: str) -> Check:
    distinct = F.count_distinct(F.col(field))
    return Check(name, distinct, F.when(distinct >= 2, 0).otherwise(1), members=field)


def run_checks(df: DataFrame, checks: list[Check], with_share: bool = False) -> DataFrame:
    """Evaluate ``checks`` in one aggregation and return one row per check."""
    aggs = []
    for i, c in enumerate(checks):
        aggs += [c.rows_checked.cast("long").alias(f"r{i}"), c.violations.cast("long").alias(f"v{i}")]
        if with_share:
            aggs.append((c.share if c.share is not None else F.lit(None)).cast("double").alias(f"s{i}"))
    one = df.agg(*aggs)

    def fields(i: int) -> list[Column]:
        cols = [F.lit(checks[i].name).alias("check"), F.col(f"r{i}").alias("rows_checked"),
                F.col(f"v{i}").alias("violations"), (F.col(f"v{i}") == 0).alias("passed")]
        return cols + ([F.col(f"s{i}").alias("share")] if with_share else [])

    rows = F.array(*[F.struct(*fields(i)) for i in range(len(checks))])
    return one.select(F.inline(rows))


READING_REQUIRED = ["turbine_id", "farm_id", "active_power_kw", "wind_speed_m_s",
                    "nacelle_vibration_mm_s", "bearing_temp_celsius"]
CONDITION_REQUIRED = ["turbine_id", "farm_id", "nacelle_vibration_mm_s", "bearing_temp_celsius",
                      "oil_pressure_bar", "severity", "original_status"]
ALERT_REQUIRED = ["turbine_id", "nacelle_vibration_mm_s", "bearing_temp_celsius"]
POWER_REQUIRED = ["farm_id", "window_start", "window_end", "total_power_kw", "avg_power_kw",
                  "avg_wind_speed", "turbine_count", "running_count"]


def audit_readings(readings: DataFrame) -> DataFrame:
    """Feed is non-empty; every reading has the six fields the jobs need."""
    return run_checks(readings, [non_empty()] + [present(f) for f in READING_REQUIRED])


def condition_checks(thresholds: SeverityThresholds = SeverityThresholds()) -> list[Check]:
    """Condition table: non-empty, required fields, severity recomputes, two or more turbines."""
    expected = severity(F.col("nacelle_vibration_mm_s"), F.col("bearing_temp_celsius"), thresholds)
    sev_bad = F.count_if(F.col("severity").isNull() | (F.col("severity") != expected))
    return ([non_empty()] + [present(f) for f in CONDITION_REQUIRED]
            + [Check("severity_matches", _n(), sev_bad), at_least_two("turbine_id", "at_least_two_turbines")])


def audit_condition(rows: DataFrame, thresholds: SeverityThresholds = SeverityThresholds()) -> DataFrame:
    return run_checks(rows, condition_checks(thresholds))


def alert_checks(turbine: str = "WTG-NA-007", vibration: float = 2.5, temperature: float = 60.0) -> list[Check]:
    """Alerts table: non-empty, required fields, every alert elevated, the named turbine present."""
    vib = F.coalesce(F.col("nacelle_vibration_mm_s"), F.lit(0.0))
    temp = F.coalesce(F.col("bearing_temp_celsius"), F.lit(0.0))
    not_elevated = F.count_if(~((vib > vibration) | (temp > temperature)))
    named = F.count_if(F.col("turbine_id") == F.lit(turbine))
    return ([non_empty()] + [present(f) for f in ALERT_REQUIRED]
            + [Check("elevated", _n(), not_elevated),
               Check("named_turbine", _n(), F.when(named > 0, 0).otherwise(1),
                     share=F.when(_n() > 0, named / _n()), hits=named)])


def audit_alerts(rows: DataFrame, turbine: str = "WTG-NA-007") -> DataFrame:
    return run_checks(rows, alert_checks(turbine), with_share=True)


def power_checks(low: float = 49.8, high: float = 50.2, tolerance: float = 0.2) -> list[Check]:
    """Power table: non-empty, fields, positive counts, totals match averages, 50 Hz, two farms."""
    total, avg, count = F.col("total_power_kw"), F.col("avg_power_kw"), F.col("turbine_count")
    comparable = total.isNotNull() & avg.isNotNull() & F.coalesce(count > 0, F.lit(False))
    expected = avg * count
    off = F.abs(total - expected) >= F.lit(tolerance) * F.abs(expected) + F.lit(1.0)
    freq = F.col("avg_grid_freq_hz")
    return ([non_empty()] + [present(f) for f in POWER_REQUIRED]
            + [Check("count_positive", _n(), F.count_if(count.isNull() | (count <= 0))),
                 Check("total_consistent", F.count_if(comparable), F.count_if(comparable & off)),
                 Check("freq_in_band", F.count_if(freq.isNotNull()),
                       F.count_if(freq.isNotNull() & ~((freq > low) & (freq < high)))),
                 at_least_two("farm_id", "at_least_two_farms")])


def audit_power(rows: DataFrame) -> DataFrame:
    return run_checks(rows, power_checks())
