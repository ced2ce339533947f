"""Window statistics on small handmade readings: values, rounding, sliding, sizes."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from nacelle.operators import windows

T0 = dt.datetime(2024, 1, 1)
# Readings made up for the test: (farm, seconds after T0, power, wind, frequency, status)
ROWS = [
    ("A", 0, 1000.0, 8.0, 50.0, "running"),
    ("A", 10, 3000.0, 10.0, 50.02, "running"),
    ("A", 29.999, None, 12.0, 49.98, "fault"),
    ("A", 30, 500.0, 7.0, 50.01, "running"),
    ("B", 5, 0.0, 3.0, 49.99, "maintenance"),
    ("B", 6, -0.6, 3.2, 50.01, "idle"),
]


def _readings(spark, rows=ROWS):
    data = [(f, T0 + dt.timedelta(seconds=s), p, w, fr, st) for f, s, p, w, fr, st in rows]
    return spark.createDataFrame(data, "farm_id string, event_time timestamp, active_power_kw double, "
                                       "wind_speed_m_s double, grid_frequency_hz double, status string")


def test_tumbling_values(spark):
    got = {(r.farm_id, r.window_start): r for r in windows.power_grid_stats(_readings(spark)).collect()}
    a0 = got[("A", T0)]
    assert (a0.total_power_kw, a0.avg_power_kw, a0.avg_wind_speed, a0.max_wind_speed) == (4000.0, 2000.0, 10.0, 12.0)
    assert (a0.avg_grid_freq_hz, a0.min_grid_freq_hz, a0.max_grid_freq_hz) == (50.0, 49.98, 50.02)
    assert (a0.turbine_count, a0.running_count) == (3, 2)
    a30 = got[("A", T0 + dt.timedelta(seconds=30))]
    assert (a30.total_power_kw, a30.turbine_count, a30.window_end) == (500.0, 1, T0 + dt.timedelta(seconds=60))
    b0 = got[("B", T0)]
    assert (b0.total_power_kw, b0.avg_power_kw, b0.avg_wind_speed, b0.running_count) == (-0.6, -0.3, 3.1, 0)
    assert b0.avg_grid_freq_hz == 50.0
    assert len(got) == 3


def test_rounding_is_half_away_from_zero(spark):
    rows = [("C", 1, 0.1, 1.0, 50.0, "idle"), ("C", 2, 0.2, 1.01, 50.0, "idle"),
            ("D", 1, -0.1, 1.0, 50.0, "idle"), ("D", 2, -0.2, 1.0, 50.0, "idle"),
            ("E", 1, None, None, None, None)]
    got = {r.farm_id: r for r in windows.power_grid_stats(_readings(spark, rows)).collect()}
    assert got["C"].avg_power_kw == 0.2 and got["D"].avg_power_kw == -0.2
    assert got["C"].avg_wind_speed == 1.01 and got["C"].total_power_kw == 0.3
    assert got["E"].avg_power_kw is None and got["E"].total_power_kw is None and got["E"].running_count == 0


def test_one_absurd_reading_spares_all_other_windows(spark):
    rows = [("C", 1, 0.04, 1.0, 50.0, "idle"), ("C", 2, 0.04, 1.0, 50.0, "idle"), ("D", 1, 1e30, 1e30, 1e30, "idle")]
    for slide in (None, "15 seconds"):
        got = {r.farm_id: r for r in windows.power_grid_stats(_readings(spark, rows), slide=slide).collect()}
        assert (got["C"].total_power_kw, got["C"].avg_power_kw) == (0.1, 0.0)
        assert (got["D"].total_power_kw, got["D"].max_wind_speed, got["D"].avg_grid_freq_hz) == (1e30, 1e30, 1e30)


def test_sliding_puts_each_reading_in_four_windows(spark):
    df = _readings(spark)
    out = windows.power_grid_stats(df, size="2 minutes", slide="30 seconds")
    assert out.agg(F.sum("turbine_count")).first()[0] == 4 * df.count()
    starts = sorted(r.window_start for r in out.filter(F.col("farm_id") == "A").collect())
    assert starts[0] == T0 - dt.timedelta(seconds=90)
    at30 = [r.window_start for r in out.filter((F.col("farm_id") == "A")).collect()
            if r.window_start <= T0 + dt.timedelta(seconds=30) < r.window_end]
    assert sorted(at30) == [T0 + dt.timedelta(seconds=s) for s in (-60, -30, 0, 30)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10 ** 12, max_value=10 ** 13)), min_size=1, max_size=30),
       st.sampled_from([("30 seconds", None), ("1 hour", None), ("2 minutes", "30 seconds"),
                        ("100 seconds", "30 seconds")]))
def test_batch_windows_equal_spark_windows(spark, micros, spec):
    size, slide = spec
    df = spark.createDataFrame([(m,) for m in micros], "m long").select(
        F.when(F.col("m").isNotNull(), F.timestamp_micros("m")).alias("t"))
    ours = windows.with_windows(df, "t", size, slide).filter(F.col("window").isNotNull())
    spark_window = F.window("t", size, slide) if slide else F.window("t", size)
    theirs = df.select("t", spark_window.alias("window"))
    def key(r):
        return (r.t, r.window.start, r.window.end)

    assert sorted(map(key, ours.select("t", "window").collect())) == sorted(map(key, theirs.collect()))
