"""Audits of the decoded feed and of the three audited output topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nacelle.operators import audits
from nacelle.plans.feed import SINK_DECODE_SQL, JSON_DECODE_READINGS_SQL, decode_sinks, json_decode_readings
from nacelle.plans.farm_windows import SEVERITY_SQL
from nacelle.sources.tables import read_table


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    messages = read_table(spark, data_dir, "sink_messages").filter(F.col("topic") == topic)
    return decode_sinks(messages)


def audit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on the decoded live feed."""
    return audits.audit_readings(json_decode_readings(spark, data_dir))


def audit_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on the condition-monitoring topic."""
    return audits.audit_condition(_topic(spark, data_dir, "condition-monitoring"))


def audit_alerts(spark: SparkSession, data_dir: str, turbine: str = "WTG-NA-007") -> DataFrame:
    """Checks on the alerts topic, with the named turbine's share of alerts."""
    return audits.audit_alerts(_topic(spark, data_dir, "alerts"), turbine)


def audit_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on the power-grid topic."""
    return audits.audit_power(_topic(spark, data_dir, "power-grid"))


def _audit_sql(source: str, checks: list[tuple[str, str, str]], share: dict | None = None) -> str:
    parts = []
    for name, rows, bad in checks:
        s = f", {share[name] if share and name in share else 'CAST(NULL AS DOUBLE)'} AS share" if share is not None else ""
        parts.append(f"SELECT '{name}' AS \"check\", CAST({rows} AS BIGINT) AS rows_checked, "
                     f"CAST({bad} AS BIGINT) AS violations, CAST({bad} AS BIGINT) = 0 AS passed{s} FROM src")
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(parts)


def _present(fields: list[str]) -> list[tuple[str, str, str]]:
    return [(f"{f}_present", "count(*)", f"count(*) FILTER (WHERE {f} IS NULL)") for f in fields]


_NON_EMPTY = ("non_empty", "count(*)", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END")

AUDIT_READINGS_SQL = _audit_sql(JSON_DECODE_READINGS_SQL, [_NON_EMPTY] + _present(audits.READING_REQUIRED))

_CM = f"SELECT * FROM ({SINK_DECODE_SQL}) WHERE topic = 'condition-monitoring'"
AUDIT_CONDITION_SQL = _audit_sql(_CM, [_NON_EMPTY] + _present(audits.CONDITION_REQUIRED) + [
    ("severity_matches", "count(*)",
     f"count(*) FILTER (WHERE severity IS NULL OR severity <> ({SEVERITY_SQL}))"),
    ("at_least_two_turbines", "count(DISTINCT turbine_id)",
     "CASE WHEN count(DISTINCT turbine_id) >= 2 THEN 0 ELSE 1 END")])

_AL = f"SELECT * FROM ({SINK_DECODE_SQL}) WHERE topic = 'alerts'"
AUDIT_ALERTS_SQL = _audit_sql(_AL, [_NON_EMPTY] + _present(audits.ALERT_REQUIRED) + [
    ("elevated", "count(*)", "count(*) FILTER (WHERE NOT (coalesce(nacelle_vibration_mm_s, 0) > 2.5 "
                             "OR coalesce(bearing_temp_celsius, 0) > 60))"),
    ("named_turbine", "count(*)",
     "CASE WHEN count(*) FILTER (WHERE turbine_id = 'WTG-NA-007') > 0 THEN 0 ELSE 1 END")],
    share={"named_turbine": "CASE WHEN count(*) > 0 THEN "
                            "count(*) FILTER (WHERE turbine_id = 'WTG-NA-007') / count(*) END"})

_PG = f"SELECT * FROM ({SINK_DECODE_SQL}) WHERE topic = 'power-grid'"
_CMP = "total_power_kw IS NOT NULL AND avg_power_kw IS NOT NULL AND turbine_count > 0"
AUDIT_POWER_SQL = _audit_sql(_PG, [_NON_EMPTY] + _present(audits.POWER_REQUIRED) + [
    ("count_positive", "count(*)", "count(*) FILTER (WHERE turbine_count IS NULL OR turbine_count <= 0)"),
    ("total_consistent", f"count(*) FILTER (WHERE {_CMP})",
     f"count(*) FILTER (WHERE {_CMP} AND abs(total_power_kw - avg_power_kw * turbine_count) "
     f">= 0.2 * abs(avg_power_kw * turbine_count) + 1)"),
    ("freq_in_band", "count(avg_grid_freq_hz)",
     "count(*) FILTER (WHERE avg_grid_freq_hz IS NOT NULL AND NOT (avg_grid_freq_hz > 49.8 AND avg_grid_freq_hz < 50.2))"),
    ("at_least_two_farms", "count(DISTINCT farm_id)", "CASE WHEN count(DISTINCT farm_id) >= 2 THEN 0 ELSE 1 END")])
