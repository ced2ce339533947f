"""Lenient decoding of malformed messages and parsing of timestamp text."""

import datetime as dt

from pyspark.sql import functions as F, types as T

from nacelle.functions.timestamps import parse_event_time
from nacelle.plans.feed import decode_sinks, inspect_messages
from nacelle.sources import json_decode

TOY = T.StructType([T.StructField("a", T.StringType()), T.StructField("v", T.DoubleType())])

# Deliberately malformed message values, made up for the test.
CASES = [
    ('{"a":"x","v":1.5}', ("x", 1.5)),
    ('{"a":"x"}', ("x", None)),
    ('{"a":"x","v":"bad"}', ("x", None)),
    ('{"a":"x","v":"1.5"}', ("x", None)),
    ('{"a":7,"v":2,"z":1}', ("7", 2.0)),
    ('{"a":"Nords\\u00f8"}', ("Nordsø", None)),
    ('{"a":"Nordsø"}', ("Nordsø", None)),
    ('{"a":true}', ("true", None)),
    ('{"A":"x","v":1}', (None, 1.0)),
    ('{}', (None, None)),
    ('{"a":"x","v":"NaN"}', ("x", None)),
    ('{"a":{"q":1},"v":1}', (None, 1.0)),
    ('{"a":[1, 2]}', (None, None)),
    ('{"a":"{not an object}"}', ("{not an object}", None)),
    ('{"a":"[1]"}', ("[1]", None)),
    ('{"a":"x","v":', None),
    ('oops', None),
    ('null', None),
    ('42', None),
    ('[{"a":"x"}]', None),
    ('', None),
    (None, None),
    ('{"a":"x","v":NaN}', None),
    # Deliberately broken: text after the object, two objects, a spare bracket, single quotes, a raw tab.
    ('{"a":"x"} tail', None),
    ('{"a":"x"}{"a":"y"}', None),
    ('{"a":"x"},{"a":"y"}', None),
    ('{"a":"x"}}', None),
    ('{"a":"x"}]', None),
    ('{"a":"x"}],[{"a":"y"}', None),
    ("{'a':'x'}", None),
    ('{"a":"x\ty"}', None),
    ('[{"a":"x"},{"a":"y"}]', None),
    (' {"a":"x"} ', ("x", None)),
    ('{}', (None, None)),
]


def test_reject_reasons_tell_broken_text_from_other_json(spark):
    values = {'{"a":"x"} tail': "not_json", "{'a':'x'}": "not_json", '1,2': "not_json", '1],[2': "not_json", '{"a":"x"}}': "not_json",
              '42': "not_object", 'null': "not_object", '[{"a":"x"}]': "not_object", '"text"': "not_object", '{"b":1}': "no_reading_fields", '{"a":"x"}': "ok"}
    df = spark.createDataFrame([(v,) for v in values], "value string").withColumn("j", json_decode.parse_value(F.col("value"), TOY))
    reason = json_decode.reject_reason(F.col("value"), F.col("j"), ["a", "v"], [F.col("j.a"), F.col("j.v")], F.lit(1))
    assert {r[0]: r[1] for r in df.select("value", reason).collect()} == values


def test_malformed_values(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    got = {r.i: (r.a, r.v) for r in json_decode.decode(df, TOY, keep=["i"]).collect()}
    expected = {i: out for i, (_, out) in enumerate(CASES) if out is not None}
    assert got == expected


def test_flags_instead_of_dropping(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    got = {r.i: r.bad for r in json_decode.decode(df, TOY, keep=["i"], drop_invalid=False, flag_col="bad").collect()}
    assert got == {i: out is None for i, (_, out) in enumerate(CASES)}


TIMES = [
    ("2024-01-01T00:00:07.179575+00:00", dt.datetime(2024, 1, 1, 0, 0, 7, 179575)),
    ("2024-01-01T00:00:07+00:00", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01T02:00:07+02:00", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01 00:00:07", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01T00:00:07Z", dt.datetime(2024, 1, 1, 0, 0, 7)),
    ("2024-01-01T00:00:07.5", dt.datetime(2024, 1, 1, 0, 0, 7, 500000)),
    ("bad", None), ("", None), ("1748822407", None), ("02/06/2025 00:00:07", None),
    ("2025-13-45T99:00:00+00:00", None), ("2025-02-30T00:00:00Z", None),
    (" 2024-01-01T00:00:07Z", None), ("2024-01-01T00:00:07Z ", None), ("2024-01-01", None),
    ("2024-01-01T00:00:07.1234567Z", None), (None, None),
]


def test_event_time_parse(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r.e for r in df.select(parse_event_time("t").alias("e")).collect()]
    assert got == [e for _, e in TIMES]


def test_event_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:07",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1704067207 * 1_000_000


def test_sink_decode_keeps_only_each_topics_fields(spark):
    # Made-up output messages of two topics.
    msgs = [("alerts", '{"turbine_id":"T","severity":"critical","status":"fault","detected_at":"x"}'),
            ("power-grid", '{"farm_id":"F","window_start":"2024-01-01 00:00:30.000","turbine_count":3,'
                           '"running_count":2.5,"status":"running"}'),
            ("condition-monitoring", '{"processed_at":"2024-01-01T00:00:00","severity":"normal"}')]
    df = spark.createDataFrame([(t, v, 0, i) for i, (t, v) in enumerate(msgs)],
                               "topic string, value string, partition int, offset bigint")
    rows = {r.topic: r for r in decode_sinks(df).collect()}
    assert rows["alerts"].severity is None and rows["alerts"].status == "fault"
    assert rows["power-grid"].status is None and rows["power-grid"].turbine_count == 3
    assert rows["power-grid"].running_count is None
    assert rows["power-grid"].window_start == dt.datetime(2024, 1, 1, 0, 0, 30)
    assert rows["condition-monitoring"].processed_at is None


def test_inspect_falls_back_to_key_then_question_mark(spark):
    msgs = [("K1", '{"status":"idle","nacelle_vibration_mm_s":6}'), ("K2", "oops"), (None, "[1]"),
            (None, '{"turbine_id":"T9","nacelle_vibration_mm_s":null}')]
    df = spark.createDataFrame([(k, v, "t", 0, i) for i, (k, v) in enumerate(msgs)],
                               "msg_key string, value string, topic string, partition int, offset bigint")
    got = [(r.turbine, r.status, r.unparseable, r.high_vibration) for r in inspect_messages(df).orderBy("offset").collect()]
    assert got == [("K1", "idle", False, True), ("K2", "?", True, False), ("?", "?", True, False),
                   ("T9", "?", False, False)]
