"""JSON encoding for the output topics, round trips and keyed publishing."""

import datetime as dt
import json

from pyspark.sql import functions as F, types as T

from conftest import data_dir
from nacelle.plans import sinks
from nacelle.schemas import READING_COLUMNS
from nacelle.sources.json_encode import json_value


def test_nulls_kept_nan_written_as_null_and_fixed_time_format(spark):
    df = spark.createDataFrame([("T", None, float("nan"), dt.datetime(2024, 1, 2, 3, 4, 5, 678900))],
                               "a string, b string, v double, ts timestamp")
    value = json.loads(df.select(json_value(df).alias("j")).first().j)
    assert value == {"a": "T", "b": None, "v": None, "ts": "2024-01-02 03:04:05.678"}
    assert list(value) == ["a", "b", "v", "ts"]


def test_condition_messages_have_sink_members_in_order(spark):
    d = data_dir("odd")
    first = json.loads(sinks.json_sink_encode(spark, d).first().value)
    assert list(first) == ["turbine_id", "farm_id", "nacelle_vibration_mm_s", "bearing_temp_celsius",
                           "oil_pressure_bar", "rotor_rpm", "wind_speed_m_s", "severity", "original_status",
                           "processed_at", "original_ts"]
    assert first["processed_at"] == "2025-06-03 00:00:00.000"


def test_roundtrip_gives_rows_back(spark):
    d = data_dir("odd")
    source = spark.read.parquet(f"{d}/turbine_readings.parquet").select(*READING_COLUMNS)
    cleaned = source.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c)
                              for c, t in source.dtypes])
    back = sinks.json_sink_roundtrip(spark, d)
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_keyed_publish_confines_each_key(spark):
    d = data_dir("odd")
    out = sinks.keyed_publish(spark, d)
    assert out.count() == spark.read.parquet(f"{d}/turbine_readings.parquet").count()
    spread = out.filter(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert spread.filter(F.col("p") > 1).count() == 0
    assert out.filter(F.col("partition") < 0).count() == 0


def test_conform_inserts_by_position(spark):
    from nacelle.schemas import ASSET_EVENT_SCHEMA
    from nacelle.sources.sink_tables import conform
    df = spark.createDataFrame([("T", "F", "idle", 3, 1.5, "ts", None)],
                               "a string, b string, c string, d int, e double, f string, g timestamp")
    out = conform(df, ASSET_EVENT_SCHEMA)
    assert out.schema == ASSET_EVENT_SCHEMA
    assert out.first().wind_speed_m_s == 3.0
    import pytest
    with pytest.raises(ValueError):
        conform(df.drop("g"), ASSET_EVENT_SCHEMA)


def test_encoded_times_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = json.loads(sinks.json_sink_encode(spark, data_dir("sf0.001")).first().value)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first["processed_at"] == "2025-06-03 00:00:00.000"


def test_keyed_values_decode_back_to_the_readings(spark):
    from nacelle.schemas import READING_SCHEMA
    from nacelle.sources import json_decode
    d = data_dir("odd")
    out = sinks.keyed_publish(spark, d)
    back = json_decode.decode(out, READING_SCHEMA, keep=["key"])
    assert back.filter(~F.col("key").eqNullSafe(F.col("turbine_id"))).count() == 0
    source = spark.read.parquet(f"{d}/turbine_readings.parquet").select(*READING_COLUMNS)
    cleaned = source.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c)
                              for c, t in source.dtypes])
    assert back.drop("key").exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back.drop("key")).count() == 0
