"""The four feed jobs as streaming queries, plus the windowed variants.

Every job is a transform of a stream in the feed envelope; the same
operators run on a batch DataFrame of the feed. Each sink gets its own
query and its own checkpoint, so one job can stop, fail or restart without
touching the others, and a restart resumes from the saved offsets and
window state with no loss and no repeats (the file sink commits each
micro-batch exactly once).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from nacelle.functions.timestamps import parse_event_time
from nacelle.operators import condition, windows
from nacelle.operators.udf_rules import call_rule
from nacelle.schemas import ALERT_INPUT_SCHEMA, READING_SCHEMA
from nacelle.session import start_stream
from nacelle.sources import json_decode
from nacelle.sources.json_encode import to_messages

WATERMARK_DELAY = "5 seconds"
ENVELOPE_KEEP = ["msg_key", "partition", "offset", "ingest_time"]


@dataclass(frozen=True)
class JobPaths:
    """Where one deployment keeps its tables, topic folders and checkpoints."""
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def decoded(feed: DataFrame, schema=READING_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Feed messages decoded leniently; non-objects are dropped."""
    return json_decode.decode(feed, schema, keep=keep or ENVELOPE_KEEP)


def with_event_time(readings: DataFrame, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Readings with parsed event time, and a watermark ``delay`` behind it."""
    out = readings.withColumn("event_time", parse_event_time("timestamp"))
    return out.withWatermark("event_time", delay) if delay else out


# --- job transforms -----------------------------------------------------------

def condition_monitoring_job(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    return condition.condition_monitoring(decoded(feed), clock)


def asset_events_job(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    return condition.asset_events(decoded(feed), clock)


def anomaly_alerts_job(feed: DataFrame, rule: Callable | str | None = None) -> DataFrame:
    """Alerts from the ten-field partial decode. ``rule`` is a Column rule, or
    the name of a registered boolean function, or None for the native rule."""
    if isinstance(rule, str):
        rule = call_rule(rule)
    return condition.anomaly_alerts(decoded(feed, ALERT_INPUT_SCHEMA), rule)


def power_grid_job(feed: DataFrame, size: str = "30 seconds", slide: str | None = None,
                   delay: str = WATERMARK_DELAY) -> DataFrame:
    """Farm statistics per closed event-time window (rows without timestamp text dropped)."""
    readings = decoded(feed).filter(F.col("timestamp").isNotNull())
    return windows.power_grid_stats(with_event_time(readings, delay), size=size, slide=slide)


def _arrival_readings(feed: DataFrame, delay: str) -> DataFrame:
    return decoded(feed.withWatermark("ingest_time", delay)).filter(F.col("timestamp").isNotNull())


def hourly_grid_job(feed: DataFrame, low: float = 49.8, high: float = 50.2, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The farms' 30 s windows of arrival time, rolled up per hour as they close.

    Two stateful steps in one stream: a closed window goes on to its hour, and an
    hour is written once, when its last window has closed. The peak is the
    greatest total of a window, with the first window that has it.
    """
    stats = windows.window_agg(_arrival_readings(feed, delay), "farm_id", "ingest_time", "30 seconds", None, windows.farm_stats_aggregates())
    closed = stats.select(*windows.farm_stats_columns(), F.window_time("window").alias("closed_at"))
    average, start = F.col("avg_grid_freq_hz"), F.unix_micros("window_start")
    hourly = (closed.groupBy("farm_id", F.window("closed_at", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("windows"), F.sum("turbine_count").alias("readings"),
                   F.max(F.struct("total_power_kw", (-start).alias("earlier"))).alias("peak"),
                   F.min("min_grid_freq_hz").alias("min_grid_freq_hz"), F.count_if(~((average > low) & (average < high))).alias("excursions")))
    peak = F.col("peak.total_power_kw")
    return hourly.select("farm_id", F.col("hour.start").alias("hour_start"), "windows", "readings", peak.alias("peak_power_kw"),
                         F.when(peak.isNotNull(), F.timestamp_micros(-F.col("peak.earlier"))).alias("peak_start"), "min_grid_freq_hz", "excursions")


def power_grid_arrival_job(feed: DataFrame, size: str = "30 seconds", delay: str = WATERMARK_DELAY,
                           clock: str = "ingest_time") -> DataFrame:
    """Farm statistics per window of arrival time.

    ``clock='ingest_time'`` windows on the broker's arrival stamp of each
    message; ``clock='processing_time'`` on the wall clock of the micro-batch
    that handles it (Spark's clock is constant within a batch, so a window
    holds whole batches). Any later message closes a window, also one without a
    reading: with ``sources.topics.with_clock`` windows close on time even if the
    feed falls silent.
    """
    if clock == "processing_time":
        feed = feed.withColumn("ingest_time", F.current_timestamp())
    return windows.power_grid_stats(_arrival_readings(feed, delay), time_col="ingest_time", size=size)


def distinct_turbines_job(feed: DataFrame, size: str = "30 seconds", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Distinct reporting turbines per farm and closed event-time window.

    Streams cannot count distinct values directly; the per-window set of ids
    is bounded by the farm's turbines, so it is kept as a set in state.
    """
    readings = with_event_time(decoded(feed), delay).filter(F.col("event_time").isNotNull())
    return (readings.groupBy("farm_id", F.window("event_time", size).alias("window"))
            .agg(F.size(F.collect_set("turbine_id")).cast("long").alias("turbines"))
            .select("farm_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "turbines"))


def alert_incidents_job(feed: DataFrame, rule: Callable | None = None, gap: str = "30 seconds",
                        delay: str = WATERMARK_DELAY) -> DataFrame:
    """Each turbine's alerts merged into incidents: alerts less than ``gap`` apart belong together.

    An incident is written once, when the watermark passes its last alert by
    the gap. ``rule`` is a Column rule without Python. All readings move the
    watermark, not only alerts: the alert test reads the event time inside an
    array filter, or Spark would move it in front of the watermark.
    """
    readings = with_event_time(decoded(feed, ALERT_INPUT_SCHEMA), delay)
    vib, temp = F.col("nacelle_vibration_mm_s"), F.col("bearing_temp_celsius")
    alert = (rule or condition.native_rule())(F.col("turbine_id"), vib, temp, F.col("status"))
    known = F.col("turbine_id").isNotNull()
    alerts = readings.filter(F.size(F.filter(F.array("event_time"), lambda at: at.isNotNull() & known & alert)) > 0)
    return (alerts.groupBy("turbine_id", F.session_window("event_time", gap).alias("session"))
            .agg(F.min("event_time").alias("first_alert"), F.max("event_time").alias("last_alert"),
                 F.count(F.lit(1)).alias("alerts"), F.max(vib).alias("max_vibration"), F.max(temp).alias("max_bearing_temp"))
            .drop("session"))


# --- running queries----------------------------------------------------------

def start_table_sink(df: DataFrame, table_path: str, checkpoint: str, name: str | None = None,
                     once: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream into a Parquet table, exactly once per micro-batch.

    State is kept in the partitions that ``session.start_stream`` chooses at the
    first start; the checkpoint then keeps that number.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time or "10 seconds")
    return start_stream(df.sparkSession, writer)


def start_topic_sink(df: DataFrame, checkpoint: str, folder: str | None = None,
                     kafka_options: dict[str, str] | None = None, once: bool = True) -> StreamingQuery:
    """Publish a stream as unkeyed JSON messages with NULL fields kept.

    With ``kafka_options`` the messages go to Kafka (at-least-once);
    otherwise to a folder of (key, value) Parquet files (exactly once).
    """
    messages = to_messages(df)
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if kafka_options:
        writer = writer.format("kafka").options(**kafka_options)
    else:
        writer = writer.format("parquet").option("path", folder)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return start_stream(df.sparkSession, writer)


def start_table_publisher(spark, table_path: str, schema, checkpoint: str, folder: str | None = None,
                          kafka_options: dict[str, str] | None = None, once: bool = True) -> StreamingQuery:
    """Publish the committed rows of a table sink to its topic.

    The table is the job's exactly-once record; reading its committed files
    as a stream and encoding them is cheap, so the feed is decoded and
    aggregated once per job, not once per sink.
    """
    committed = spark.readStream.schema(schema).parquet(table_path)
    return start_topic_sink(committed, checkpoint, folder=folder, kafka_options=kafka_options, once=once)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over the progress that the session keeps."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
