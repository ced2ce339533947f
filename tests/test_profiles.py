"""Vibration profiles against the readings themselves, and open windows against the finished feed."""

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from nacelle.operators import windows
from nacelle.operators.presence import hourly_presence, turbines_heard
from nacelle.operators.profiles import hourly_summaries, vibration_profile

VIB = "nacelle_vibration_mm_s"


def check(rows, values_of):
    for r in rows:
        values = sorted(values_of(r))
        assert (r.readings, r.max_vibration) == (len(values), values[-1])
        for share, estimate in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert bisect_left(values, estimate) <= (share + 0.005) * len(values) and bisect_right(values, estimate) >= (share - 0.005) * len(values)


def test_long_spans_keep_the_error_bound(spark):
    start = dt.datetime(2024, 1, 1)
    rows = spark.range(400_000).select(F.lit("T").alias("turbine_id"), F.timestamp_seconds(F.unix_seconds(F.lit(start)) + F.col("id") * 2).alias("event_time"),
                                       (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1000.0).alias(VIB))
    span = spark.createDataFrame([(start + dt.timedelta(hours=3), start + dt.timedelta(hours=203))], "span_start timestamp, span_end timestamp")
    found = vibration_profile(hourly_summaries(rows), span).collect()
    inside = [r[0] for r in rows.filter((F.col("event_time") >= F.lit(start + dt.timedelta(hours=3))) & (F.col("event_time") < F.lit(start + dt.timedelta(hours=203)))).select(VIB).collect()]
    assert len(found) == 1 and len(inside) == 360_000
    check(found, lambda r: inside)


def test_turbines_are_counted_once_over_any_span(spark):
    start = dt.datetime(2024, 1, 1)
    at = F.timestamp_seconds(F.unix_seconds(F.lit(start)) + F.pmod("id", F.lit(72)) * 3600)
    # 30,000 turbines, each heard in several hours, far beyond what a sketch holds exactly; farm B loses all but one.
    large = spark.range(90_000).select(F.lit("A").alias("farm_id"), F.concat(F.lit("T"), F.pmod("id", F.lit(30_000))).alias("turbine_id"), at.alias("event_time"))
    small = spark.createDataFrame([("B", "x", start), ("B", "y", start), ("B", "x", start + dt.timedelta(hours=30)), ("B", None, start), ("B", "z", None)], large.schema)
    rows = large.union(small)
    spans = [(0, 72), (5, 30), (24, 48), (50, 51), (9, 9)]
    table = spark.createDataFrame([tuple(start + dt.timedelta(hours=h) for h in span) for span in spans], "span_start timestamp, span_end timestamp")
    got = {(r.farm_id, *(int((t - start).total_seconds() // 3600) for t in (r.span_start, r.span_end))): r for r in turbines_heard(hourly_presence(rows), table).collect()}
    assert set(got) == {("A", *s) for s in spans[:4]} | {("B", 0, 72), ("B", 24, 48)}
    for first, last in spans[:4]:
        exact = len({k % 30_000 for k in range(90_000) if first <= k % 72 < last})
        assert abs(got["A", first, last].turbines - exact) <= 0.05 * exact
    assert [(got["B", *s].turbines, got["B", *s].gone_silent) for s in ((0, 72), (24, 48))] == [(2, None), (1, 1)]
