"""Start the four feed jobs as independent streaming queries.

Each job reads the feed through its own source instance and writes its
table with its own checkpoint, so jobs can be stopped, restarted or fail
one at a time. Topics are published from the committed tables by a second
query per job, with its own checkpoint as well.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nacelle.schemas import ALERT_SCHEMA, ASSET_EVENT_SCHEMA, CONDITION_SCHEMA, POWER_GRID_SCHEMA
from nacelle.sources.sink_tables import conform
from nacelle.streaming import jobs
from nacelle.streaming.jobs import JobPaths

# Table name, topic name, table schema, job transform.
JOBS = {
    "condition_monitoring": ("condition-monitoring", CONDITION_SCHEMA, jobs.condition_monitoring_job),
    "asset_events": ("asset-events", ASSET_EVENT_SCHEMA, jobs.asset_events_job),
    "power_grid_stats": ("power-grid", POWER_GRID_SCHEMA, jobs.power_grid_job),
    "alerts": ("alerts", ALERT_SCHEMA, jobs.anomaly_alerts_job),
}


def start_jobs(spark: SparkSession, feed: Callable[[], DataFrame], paths: JobPaths, once: bool = False,
               processing_time: str = "10 seconds", rule: Callable | str | None = None) -> dict[str, StreamingQuery]:
    """Start every job's table query; ``feed`` returns a fresh feed stream.

    ``once`` processes what is available and stops (a catch-up run);
    otherwise the queries run on a ``processing_time`` trigger until stopped.
    ``rule`` replaces the alert rule: a Column function, or the name of a
    registered boolean function.
    """
    started = {}
    for table, (_, schema, job) in JOBS.items():
        out = conform(job(feed(), rule=rule) if table == "alerts" else job(feed()), schema)
        started[table] = jobs.start_table_sink(out, paths.table(table), paths.checkpoint(table), name=table,
                                               once=once, processing_time=processing_time)
    return started


def start_publishers(spark: SparkSession, paths: JobPaths, kafka_options: dict[str, str] | None = None,
                     once: bool = False) -> dict[str, StreamingQuery]:
    """Publish every job table's committed rows to its topic (Kafka or folder).

    ``kafka_options`` holds the producer options without the topic; each
    job's topic name is added to them.
    """
    started = {}
    for table, (topic, schema, _) in JOBS.items():
        options = {**kafka_options, "topic": topic} if kafka_options else None
        started[topic] = jobs.start_table_publisher(spark, paths.table(table), schema,
                                                    paths.checkpoint(f"topic-{topic}"),
                                                    folder=None if options else paths.topic(topic),
                                                    kafka_options=options, once=once)
    return started
