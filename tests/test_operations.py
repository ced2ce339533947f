"""The archive, work orders on alerts, and the fault model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from nacelle.operators.archive import archive_feed, rejected_messages, tidy_readings
from nacelle.operators.maintenance import attach_open_orders
from nacelle.session import new_work_dir
from nacelle.sources.tables import read_table


def test_archiving_again_adds_nothing(spark):
    messages = read_table(spark, data_dir("odd"), "signal_feed")
    root = new_work_dir(spark, "archive-twice")
    paths = f"{root}/archive", f"{root}/quarantine"
    half = messages.filter(F.col("offset") % 2 == 0)
    archive_feed(half, *paths)
    first = [t.count() for t in archive_feed(messages, *paths)]
    second = [t.count() for t in archive_feed(messages, *paths)]
    assert first == second == [tidy_readings(messages).count(), rejected_messages(messages).count()]
    assert min(first) > 0


def test_messages_are_quarantined_for_the_first_reason(spark):
    # Made-up messages.
    good = '{"turbine_id": " wtg-1 ", "timestamp": "2025-01-01T00:00:00Z", "status": "Running "}'
    values = [good, good.replace("-1 ", "-1"), None, "oops", '{"timestamp": "bad"}', '{"turbine_id": "x", "timestamp": "bad"}', "oops"]
    now = dt.datetime(2025, 1, 1)
    rows = [(None, v, "t", 0, min(i, 5) if v == "oops" else i, now) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "msg_key string, value string, topic string, partition int, offset long, ingest_time timestamp")
    tidy = tidy_readings(messages).select("turbine_id", "status").collect()
    assert [tuple(r) for r in tidy] == [("WTG-1", "running")]
    reasons = {r.offset: r.reason for r in rejected_messages(messages).collect()}
    assert reasons.keys() == {2, 3, 4, 5} and reasons[2] == reasons[3] == "not_object" and reasons[4] == "no_turbine"


def test_orders_open_and_close_on_the_second(spark):
    at = lambda h, m=0: dt.datetime(2025, 1, 2, h, m)
    alerts = spark.createDataFrame([("T1", at(8)), ("t1 ", at(9)), ("T1", None), (None, at(8)), ("T2", at(8))],
                                   "turbine_id string, event_time timestamp")
    orders = spark.createDataFrame(
        [(1, "T1", at(8), at(9), None), (2, " T1", at(9), None, "x"), (3, "t1", None, at(8, 30), ""),
         (4, "T1", at(9), at(7), None), (5, None, at(1), None, None)],
        "work_order long, turbine_id string, opened_at timestamp, closed_at timestamp, description string")
    days = alerts.select("turbine_id", F.to_date("event_time").alias("day"))
    found = attach_open_orders(alerts, days, orders).collect()
    assert {(r.turbine_id, r.event_time): [o.work_order for o in r.open_orders] for r in found} == {
        ("T1", at(8)): [3, 1], ("t1 ", at(9)): [2], ("T1", None): [], (None, at(8)): [], ("T2", at(8)): []}
