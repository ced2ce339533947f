"""Streams equal batch on closed windows; late rows drop; restarts lose and repeat nothing."""

import datetime as dt
import glob
import json
import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame, functions as F

from conftest import data_dir
from nacelle.operators import  windows
from nacelle.operators.coverage import fleet_coverage
from nacelle.plans import feed
from nacelle.schemas import ENVELOPE_SCHEMA, POWER_GRID_SCHEMA
from nacelle.sources.topics import folder_stream, with_clock
from nacelle.streaming import jobs
from nacelle.streaming.landing import land_feed, with_replayed_clock
from nacelle.streaming.transitions import stream_status_transitions

T0 = dt.datetime(2024, 1, 1)
SMALL = data_dir("sf0.001")


def _messages(spark, seconds, step):
    # Made-up feed messages: one farm, one turbine, given event seconds.
    rows = []
    for i, s in enumerate(seconds):
        value = json.dumps({"turbine_id": "T1", "farm_id": "A", "status": "running", "active_power_kw": 1.0,
                            "timestamp": (T0 + dt.timedelta(seconds=s)).isoformat() + "+00:00"})
        rows.append(("T1", value, "turbine-signals", 0, step * 100 + i, T0 + dt.timedelta(minutes=step)))
    return spark.createDataFrame(rows, "msg_key string, value string, topic string, partition int, "
                                       "offset bigint, ingest_time timestamp")


def test_watermark_steps_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="wm-", dir=os.environ.get("TMPDIR", "/tmp"))
    landed, table, ckpt = f"{work}/landed", f"{work}/table", f"{work}/ckpt"
    steps = [([1, 20], 0), ([12], 0), ([34], 0), ([29], 0), ([35], 1), ([28], 0), ([70], 1)]
    expected_total = {5: [(T0, 4)], 7: [(T0, 4), (T0 + dt.timedelta(seconds=30), 2)]}
    for k, (seconds, _) in enumerate(steps, start=1):
        land_feed(spark, _messages(spark, seconds, k), landed, slice_seconds=60)
        q = jobs.start_table_sink(jobs.power_grid_job(folder_stream(spark, landed)), table, ckpt)
        q.awaitTermination()
        if k == 6:
            assert jobs.dropped_by_watermark(q) == 1
        if os.path.exists(table):
            got = sorted((r.window_start, r.turbine_count) for r in spark.read.parquet(table).collect())
        else:
            got = []
        if k in expected_total:
            assert got == expected_total[k]
        elif k < 5:
            assert got == []


def _batch_windows(spark, folder_of_tables):
    decoded = feed.decode_feed(spark.read.parquet(f"{folder_of_tables}/signal_feed.parquet"))
    readings = jobs.with_event_time(decoded.filter(F.col("timestamp").isNotNull()), None)
    batch = windows.power_grid_stats(readings)
    cutoff = readings.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=5)
    return batch.filter(F.col("window_end") <= F.lit(cutoff))


def _work_dirs(spark, prefix):
    from nacelle.session import ensure_checkpoint_root
    root = ensure_checkpoint_root(spark).replace("file:", "")
    return [os.path.join(root, d) for d in os.listdir(root) if d.startswith(prefix)]


@pytest.fixture(scope="module")
def scattered(spark):
    """The small feed stored as a topic is: several files for each partition."""
    folder = tempfile.mkdtemp(prefix="scattered-", dir=os.environ.get("TMPDIR", "/tmp"))
    stored = spark.read.parquet(f"{SMALL}/signal_feed.parquet").repartition(12, "partition", F.col("offset") % 4)
    stored.write.parquet(f"{folder}/signal_feed.parquet")
    return folder


@pytest.fixture(scope="module")
def long_feed(spark):
    """A made-up feed of 40 arrival slices, ten minutes apart, with a reading that arrives three hours late."""
    folder = tempfile.mkdtemp(prefix="long-feed-", dir=os.environ.get("TMPDIR", "/tmp"))
    minutes = [_messages(spark, [600 * k] if k != 30 else [600 * k, 600 * 12], 10 * k) for k in range(40)]
    reduce(DataFrame.union, minutes).coalesce(1).write.parquet(f"{folder}/signal_feed.parquet")
    spark.createDataFrame([("T1", "A"), ("T2", "A")], "turbine_id string, farm_id string").write.parquet(f"{folder}/fleet.parquet")
    return folder


@pytest.mark.parametrize("clock", ["ingest_time", "processing_time"])
def test_windows_close_on_the_clock_without_a_later_message(spark, clock):
    import time

    root = tempfile.mkdtemp(prefix="clock-")
    now = dt.datetime.now(dt.timezone.utc)
    _messages(spark, range(20), 0).withColumn("ingest_time", F.lit(now)).coalesce(1).write.parquet(f"{root}/landed")
    feed_with_clock = with_clock(spark, folder_stream(spark, f"{root}/landed"))
    out = jobs.power_grid_arrival_job(feed_with_clock, size="3 seconds", delay="1 second", clock=clock)
    query = jobs.start_table_sink(out, f"{root}/table", f"{root}/checkpoint", once=False, processing_time="1 second")
    table, until = spark.read.schema(POWER_GRID_SCHEMA), time.monotonic() + 120
    try:
        while not (rows := table.parquet(f"{root}/table").collect() if os.path.isdir(f"{root}/table/_spark_metadata") else []):
            assert query.isActive and time.monotonic() < until
            time.sleep(1)
    finally:
        query.stop()
    assert [r.turbine_count for r in rows] == [20]


def test_coverage_equals_a_plain_count(spark):
    fleet = spark.createDataFrame([("W-1", "A"), ("w-2 ", "A"), ("W-3", "B")], "turbine_id string, farm_id string")
    said = [(0, " w-1"), (10, "W-1"), (40, "W-2"), (40, "W-9"), (125, "W-1")]
    rows = [("k", json.dumps({"turbine_id": who, "farm_id": "B"}), "t", 0, k, T0 + dt.timedelta(seconds=at)) for k, (at, who) in enumerate(said)]
    rows += [("k", bad, "t", 0, 90, T0 + dt.timedelta(seconds=at)) for bad, at in ((None, 2), ("oops", 3), ('{"turbine_id": " "}', 151))]
    messages = with_replayed_clock(spark.createDataFrame(rows, ENVELOPE_SCHEMA), every_seconds=30)
    last = T0 + dt.timedelta(seconds=180)
    got = sorted((r.farm_id, int((r.window_start - T0).total_seconds()), r.registered, r.reporting, r.silent)
                 for r in fleet_coverage(messages, fleet).collect() if r.window_end <= last)
    reporting = {("A", 0): ["W-1"], ("A", 30): ["w-2 "], ("A", 120): ["W-1"]}
    farms = {"A": ["W-1", "w-2 "], "B": ["W-3"]}
    assert got == [(farm, at, len(ids), len(reporting.get((farm, at), [])), [i for i in ids if i not in reporting.get((farm, at), [])])
                   for farm, ids in farms.items() for at in range(0, 180, 30)]


def test_silent_turbines_leave_the_state(spark):
    root = tempfile.mkdtemp(prefix="forget-")
    statuses = [(0, "T1", "running"), (1, "T1", "idle"), (2, "T2", "running"), (90, "T2", "fault"), (91, "T1", "running"), (200, "T2", "idle"), (300, "T2", "idle")]
    for k, (minute, turbine, status) in enumerate(statuses):
        value = json.dumps({"turbine_id": turbine, "status": status, "timestamp": (T0 + dt.timedelta(minutes=minute)).isoformat() + "Z"})
        land_feed(spark, spark.createDataFrame([(turbine, value, "t", 0, k, T0 + dt.timedelta(minutes=minute))], ENVELOPE_SCHEMA), f"{root}/landed")
    readings = jobs.with_event_time(jobs.decoded(folder_stream(spark, f"{root}/landed")))
    query = jobs.start_table_sink(stream_status_transitions(readings, forget_after="2 hours"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    got = sorted((r.turbine_id, r.previous_status, r.status) for r in spark.read.parquet(f"{root}/table").collect())
    assert got == [("T1", "idle", "running"), ("T1", "running", "idle"), ("T2", "fault", "idle"), ("T2", "running", "fault")]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_register_versions_apply_by_arrival(spark):
    from nacelle.streaming.enrichment import enriched_table, publish_register, start_enrichment

    root = tempfile.mkdtemp(prefix="register-")
    fleet = "turbine_id string, site_type string, rated_power_kw double, configured_status string, bearing_degradation boolean"
    publish_register(spark.createDataFrame([("T1", "offshore", 100.0, "running", True)], fleet), f"{root}/register")
    _messages(spark, [0, 1], 1).write.parquet(f"{root}/landed")
    query = start_enrichment(folder_stream(spark, f"{root}/landed"), f"{root}/register", f"{root}/table", f"{root}/checkpoint", processing_time="0 seconds")
    try:
        query.processAllAvailable()
        publish_register(spark.createDataFrame([("T1", "offshore", 200.0, "running", True)], fleet), f"{root}/register", T0 + dt.timedelta(minutes=3))
        publish_register(spark.createDataFrame([("T2", "onshore", 1.0, "running", True)], fleet), f"{root}/register", T0 + dt.timedelta(minutes=5))
        for minute in (2, 3, 5):
            _messages(spark, [minute], minute).write.mode("append").parquet(f"{root}/landed")
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(((r.offset, r.rated_power_kw) for r in enriched_table(spark, f"{root}/table").collect()))
    assert got == [(100, 100.0), (101, 100.0), (200, 100.0), (300, 200.0), (500, None)]


def test_streamed_transitions_order_ties_and_drop_late_rows(spark):
    from nacelle.session import new_work_dir
    from nacelle.streaming.jobs import JobPaths
    from nacelle.streaming.transitions import stream_status_transitions

    def msgs(step, rows):
        # Made-up feed messages of one turbine: (event second, status).
        data = []
        for i, (sec, status) in enumerate(rows):
            value = json.dumps({"turbine_id": "T1", "farm_id": "A", "status": status,
                                "timestamp": (T0 + dt.timedelta(seconds=sec)).isoformat() + "+00:00"})
            data.append(("T1", value, "turbine-signals", 0, step * 100 + i, T0 + dt.timedelta(minutes=step)))
        return spark.createDataFrame(data, "msg_key string, value string, topic string, partition int, "
                                           "offset bigint, ingest_time timestamp")

    paths = JobPaths(new_work_dir(spark, "transition-steps"))
    landed, table, ckpt = f"{paths.root}/landed", paths.table("t"), paths.checkpoint("t")
    steps = [[(0, "running"), (10, "running"), (10, "running")],
             [(20, "idle"), (20, "fault")],
             [(40, "running")],
             [(5, "maintenance"), (60, "running")],
             [(100, "idle")]]
    for k, rows in enumerate(steps, start=1):
        land_feed(spark, msgs(k, rows), landed, slice_seconds=60)
        readings_ = jobs.with_event_time(jobs.decoded(folder_stream(spark, landed)))
        jobs.start_table_sink(stream_status_transitions(readings_), table, ckpt).awaitTermination()
    got = sorted((r.event_time, r.previous_status, r.status) for r in spark.read.parquet(table).collect())
    def at(sec):
        return T0 + dt.timedelta(seconds=sec)

    # Ties at second 20 are taken in status order; the late 'maintenance' at
    # second 5 is dropped; 'idle' at 100 is still ahead of the watermark.
    assert got == sorted([(at(20), "running", "fault"), (at(20), "fault", "idle"), (at(40), "idle", "running")])
