"""Incidents, trial rules, published topics and subscribers, against batch answers."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of
from nacelle.functions.rules import vibration_anomaly_py
from nacelle.plans import deployments, feed
from nacelle.sources.tables import read_table

SMALL = data_dir("sf0.001")
LONGER = data_dir("sf0.1")  # long enough for incidents to grow and close


def test_a_trial_rule_changes_only_its_own_alerts(spark):
    same = deployments.alert_rule_trial(spark, SMALL, vibration_anomaly_py).collect()
    assert same and all(r.default_alerts == r.supplied_alerts == r.both_alerts for r in same)
    trial = {r.turbine_id: r for r in deployments.alert_rule_trial(spark, SMALL).collect()}
    assert {t: r.default_alerts for t, r in trial.items() if r.default_alerts} == {r.turbine_id: r.default_alerts for r in same}
    rows = feed.json_decode_alert_fields(spark, SMALL).collect()
    both = sum(deployments.hot_or_shaking(*v) and vibration_anomaly_py(*v) for v in
               ((r.turbine_id, r.nacelle_vibration_mm_s, r.bearing_temp_celsius, r.status) for r in rows))
    assert sum(r.both_alerts for r in trial.values()) == both


def test_published_messages_are_the_tables_rows(spark):
    found = {r.topic: r for r in deployments.topic_publish_equals_table(spark, SMALL).collect()}
    fields = {"condition-monitoring": 11, "asset-events": 7, "power-grid": 12, "alerts": 8}
    assert found.keys() == fields.keys()
    for topic, r in found.items():
        assert r.table_rows == r.messages > 0 and r.members == r.messages * fields[topic] and r.unmatched == 0


def test_a_changed_message_has_no_counterpart(spark):
    table = spark.createDataFrame([("a", 1.5), ("a", 1.5), ("b", None)], "id string, x double")
    messages = spark.createDataFrame([('{"id":"a","x":1.5}',), ('{"id":"b","x":null}',), ('{"id":"a","x":1.6}',)], "value string")
    assert tuple(deployments.compare_with_messages(table, messages).first()) == (3, 3, 6, 2)


def test_subscribers_read_every_message_from_their_start(spark):
    got = rows_of(deployments.subscriber_start_positions(spark, SMALL))
    times = duck(SMALL).execute("SELECT min(ingest_time), max(ingest_time) FROM signal_feed").fetchone()
    half = times[0] + (times[1] - times[0]) / 2
    source = read_table(spark, SMALL, "signal_feed")
    count = lambda df, name: df.groupBy(F.lit(name).alias("subscriber"), "partition").agg(
        F.count(F.lit(1)), F.min("ingest_time"), F.max("ingest_time"))
    assert got == rows_of(count(source, "earliest").union(count(source.filter(F.col("ingest_time") > half), "latest")))
