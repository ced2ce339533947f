"""Audits pass on clean output and catch seeded defects."""

import datetime as dt

from nacelle.operators import audits

CM = ("turbine_id string, farm_id string, nacelle_vibration_mm_s double, bearing_temp_celsius double, "
      "oil_pressure_bar double, severity string, original_status string")


def _checks(df):
    return {r.check: (r.rows_checked, r.violations, r.passed) for r in df.collect()}


def test_condition_audit(spark):
    # Output rows made up for the test.
    clean = [("T1", "F", 1.0, 40.0, 4.0, "normal", "running"), ("T2", "F", 11.0, 40.0, 4.0, "critical", "fault")]
    ok = _checks(audits.audit_condition(spark.createDataFrame(clean, CM)))
    assert len(ok) == 10 and all(p for _, _, p in ok.values())
    seeded = clean + [("T1", None, 6.0, 40.0, 4.0, "Warning", "running")]
    bad = _checks(audits.audit_condition(spark.createDataFrame(seeded, CM)))
    assert bad["severity_matches"] == (3, 1, False)
    assert bad["farm_id_present"] == (3, 1, False)
    one = _checks(audits.audit_condition(spark.createDataFrame(clean[:1], CM)))
    assert one["at_least_two_turbines"] == (1, 1, False)
    empty = _checks(audits.audit_condition(spark.createDataFrame([], CM)))
    assert empty["non_empty"] == (0, 1, False)


def test_alert_audit_share(spark):
    schema = "turbine_id string, nacelle_vibration_mm_s double, bearing_temp_celsius double"
    rows = [("WTG-NA-007", 5.0, 40.0), ("WTG-NA-007", 1.0, 70.0), ("X", 1.0, None), ("Y", None, 50.0)]
    got = {r.check: r for r in audits.audit_alerts(spark.createDataFrame(rows, schema)).collect()}
    assert got["elevated"].violations == 2
    assert got["named_turbine"].share == 0.5 and got["named_turbine"].passed
    assert got["non_empty"].share is None
    missing = {r.check: r for r in audits.audit_alerts(spark.createDataFrame(rows[2:], schema)).collect()}
    assert missing["named_turbine"].violations == 1 and missing["named_turbine"].share == 0.0


def test_power_audit(spark):
    schema = ("farm_id string, window_start timestamp, window_end timestamp, total_power_kw double, "
              "avg_power_kw double, avg_wind_speed double, turbine_count bigint, running_count bigint, "
              "avg_grid_freq_hz double")
    t = dt.datetime(2024, 1, 1)
    rows = [("A", t, t, 300.0, 100.0, 5.0, 3, 3, 50.0), ("B", t, t, 1000.0, 100.0, 5.0, 3, 3, 49.8),
            ("B", t, t, -0.6, -0.3, 3.1, 2, 0, 50.0), ("C", t, t, None, 1.0, 1.0, 0, 0, None)]
    got = _checks(audits.audit_power(spark.createDataFrame(rows, schema)))
    assert len(got) == 13
    assert got["total_consistent"] == (3, 1, False)
    assert got["freq_in_band"] == (3, 1, False)
    assert got["count_positive"] == (4, 1, False)
    assert got["total_power_kw_present"] == (4, 1, False)
    assert got["at_least_two_farms"] == (3, 0, True)
