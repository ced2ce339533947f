"""Topic readers and writers: Kafka when the connector is present, folders otherwise.

The Kafka builders only assemble options; the connector jar is not bundled.
Offline, a topic is a folder of Parquet files with the same envelope
(``msg_key, value, topic, partition, offset, ingest_time``), which a file
stream source reads in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nacelle.schemas import CLOCK_TOPIC, ENVELOPE_SCHEMA


def kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream in the feed's envelope.

    Kafka's own ``timestamp`` column becomes ``ingest_time`` so that it never
    collides with the payload field called ``timestamp``. A query whose saved
    offsets the broker no longer has fails instead of skipping them.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", F.col("timestamp").alias("ingest_time"))


def kafka_sink_options(bootstrap: str, topic: str) -> dict[str, str]:
    """Writer options for publishing (key, value) rows to a Kafka topic."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic}


def folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of envelope Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def as_ticks(times: DataFrame) -> DataFrame:
    """Clock ticks in the feed's envelope from a table or stream with a column ``ingest_time``."""
    given = {"topic": F.lit(CLOCK_TOPIC), "partition": F.lit(0), "offset": F.lit(-1), "ingest_time": F.col("ingest_time")}
    return times.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA])


def with_clock(spark: SparkSession, feed: DataFrame, ticks_per_second: int = 1) -> DataFrame:
    """A live feed and the wall clock as one stream.

    Windows on arrival time close when something later arrives. With the
    clock's ticks among the messages they close on time, also when the feed falls
    silent. Decoding drops the ticks.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", ticks_per_second).load()
    return feed.unionByName(as_ticks(ticks.select(F.col("timestamp").alias("ingest_time"))))
