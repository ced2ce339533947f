"""Checks of a deployment before it goes live: a new alert rule, published topics, subscribers' positions.

Each replays the archived feed through the deployed jobs in a fresh work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from nacelle.operators.udf_rules import RowRule, register_rule
from nacelle.schemas import ALERT_SCHEMA
from nacelle.session import new_work_dir
from nacelle.sources.json_encode import SINK_TIMESTAMP_FORMAT
from nacelle.sources.sink_tables import conform
from nacelle.sources.tables import read_table
from nacelle.sources.topics import folder_stream
from nacelle.streaming import deploy, jobs
from nacelle.streaming.jobs import JobPaths
from nacelle.streaming.landing import land_feed, landed_once

SLICE_SECONDS = 3600


def _landed(spark: SparkSession, data_dir: str, name: str) -> tuple[JobPaths, str]:
    return JobPaths(new_work_dir(spark, name)), landed_once(spark, read_table(spark, data_dir, "signal_feed"), SLICE_SECONDS)


def _finish(queries) -> None:
    for query in queries:
        query.awaitTermination()


def hot_or_shaking(turbine_id, vibration, temperature, status) -> bool:
    """A simple rule to try: vibration above 5 mm/s or a bearing above 60 degrees, unless parked."""
    return status != "maintenance" and ((vibration or 0) > 5 or (temperature or 0) > 60)


def alert_rule_trial(spark: SparkSession, data_dir: str, rule: RowRule = hot_or_shaking) -> DataFrame:
    """Per turbine: alerts of the deployed jobs under ``rule``, under the default rule, and under both."""
    paths, landed = _landed(spark, data_dir, "rule-trial")
    register_rule(spark, rule, name="trial_rule")
    feed = lambda: folder_stream(spark, landed, None)
    started = deploy.start_jobs(spark, feed, paths, once=True, rule="trial_rule")
    default = conform(jobs.anomaly_alerts_job(feed()), ALERT_SCHEMA)
    usual = jobs.start_table_sink(default, paths.table("default_alerts"), paths.checkpoint("default_alerts"))
    _finish([*started.values(), usual])

    def alerts(table: str, is_default: bool) -> DataFrame:
        return spark.read.schema(ALERT_SCHEMA).parquet(paths.table(table)).withColumn("is_default", F.lit(is_default))
    # A rule sees these four values alone, so readings equal in them alert under the same rules.
    seen = ["turbine_id", "nacelle_vibration_mm_s", "bearing_temp_celsius", "status"]
    counted = (alerts("default_alerts", True).unionByName(alerts("alerts", False)).groupBy(*seen)
               .agg(F.count_if("is_default").alias("usual"), F.count_if(~F.col("is_default")).alias("trial")))
    return counted.groupBy("turbine_id").agg(F.sum("usual").alias("default_alerts"), F.sum("trial").alias("supplied_alerts"),
                                             F.sum(F.least("usual", "trial")).alias("both_alerts"))


def compare_with_messages(table: DataFrame, messages: DataFrame) -> DataFrame:
    """One row: how many rows and messages there are, the messages' members, and how many have no counterpart."""
    times = {f.name for f in table.schema if isinstance(f.dataType, T.TimestampType)}
    as_sent = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in table.schema])
    rows = table.select(*[F.date_format(c, SINK_TIMESTAMP_FORMAT).alias(c) if c in times else F.col(c) for c in table.columns],
                        F.lit(1).alias("side"), F.lit(0).alias("members"))
    sent = messages.select(F.from_json("value", as_sent).alias("m"), F.lit(-1).alias("side"),
                           F.size(F.json_object_keys("value")).alias("members")).select("m.*", "side", "members")
    pairs = rows.unionByName(sent).groupBy(*table.columns).agg(
        F.count_if(F.col("side") == 1).alias("rows"), F.count_if(F.col("side") == -1).alias("messages"), F.sum("members").alias("members"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return pairs.agg(total("rows").alias("table_rows"), total("messages").alias("messages"), total("members").alias("members"),
                     total(F.abs(F.col("rows") - F.col("messages"))).alias("unmatched"))


def topic_publish_equals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per output topic: whether the messages published are the rows of the job's table."""
    paths, landed = _landed(spark, data_dir, "publish-check")
    _finish(deploy.start_jobs(spark, lambda: folder_stream(spark, landed, None), paths, once=True).values())
    _finish(deploy.start_publishers(spark, paths, once=True).values())
    checks = []
    for table, (topic, schema, _) in deploy.JOBS.items():
        messages = spark.read.schema("key string, value string").parquet(paths.topic(topic))
        found = compare_with_messages(spark.read.schema(schema).parquet(paths.table(table)), messages)
        checks.append(found.select(F.lit(topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, checks)


def subscriber_start_positions(spark: SparkSession, data_dir: str, joined_at=None) -> DataFrame:
    """What two subscribers read that join a running feed at its earliest and at its latest record.

    Both join at ``joined_at`` (by default half-way), read on while messages
    arrive, stop, and resume from their checkpoints when the rest has arrived.
    A folder has no latest offset, so that subscriber keeps its joining time.
    """
    feed = read_table(spark, data_dir, "signal_feed")
    first, last = feed.agg(F.min("ingest_time"), F.max("ingest_time")).first()
    if first is None:
        return spark.createDataFrame([], "subscriber string, partition int, messages long, first_ingest timestamp, last_ingest timestamp")
    joined_at = joined_at or first + (last - first) / 2
    stopped_at = joined_at + (last - joined_at) / 2
    paths = JobPaths(new_work_dir(spark, "subscribers"))
    landed, at = f"{paths.root}/landed", F.col("ingest_time")
    starts = {"earliest": F.lit(True), "latest": at > F.lit(joined_at)}
    for arriving in (at <= joined_at, (at > joined_at) & (at <= stopped_at), at > stopped_at):
        land_feed(spark, feed.filter(arriving), landed, SLICE_SECONDS)
        _finish([jobs.start_table_sink(folder_stream(spark, landed, None).filter(start).select("partition", "ingest_time"),
                                       paths.table(name), paths.checkpoint(name)) for name, start in starts.items()])
    read = [spark.read.schema("partition int, ingest_time timestamp").parquet(paths.table(name)).select(F.lit(name).alias("subscriber"), "*")
            for name in starts]
    return reduce(DataFrame.unionByName, read).groupBy("subscriber", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ingest_time").alias("first_ingest"), F.max("ingest_time").alias("last_ingest"))
