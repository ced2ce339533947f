"""Landing an archived topic as an ordered folder of files for a file stream.

Offline, the feed topic is replayed from its archive: messages are cut into
slices of arrival time, and each slice becomes one file. A file stream source
takes files oldest first, so every file's modification time is set to its
slice's start; with a few files per trigger the stream sees the feed in arrival
order, slice after slice, however the archive is stored, and its watermark
advances as it would on a live topic read in such steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from nacelle.schemas import ENVELOPE_FIELDS
from nacelle.session import ensure_checkpoint_root, new_work_dir
from nacelle.sources.topics import as_ticks

SLICE_COLUMN = "slice"
# Folders with a landed feed, by the files that it was read from.
_landed: dict[tuple, str] = {}


def slice_of(ingest_time: Column, slice_seconds: int) -> Column:
    us = slice_seconds * 1_000_000
    return F.floor(F.unix_micros(ingest_time) / F.lit(us)).cast("long")


def land_feed(spark: SparkSession, feed: DataFrame, path: str, slice_seconds: int = 60) -> None:
    """Write ``feed`` under ``path``, one file for each arrival slice.

    A slice is written by one task. It holds what the topic received in
    ``slice_seconds``, so its size follows from the fleet and not from the
    archive's length; a shorter slice makes smaller files.
    """
    cols = [name for name, _ in ENVELOPE_FIELDS]
    sliced = feed.select(*cols).withColumn(SLICE_COLUMN, slice_of(F.col("ingest_time"), slice_seconds))
    (sliced.repartition(SLICE_COLUMN).sortWithinPartitions(SLICE_COLUMN, "ingest_time")
     .write.mode("append").partitionBy(SLICE_COLUMN).parquet(path))
    _order_files(spark, path, slice_seconds)


def with_replayed_clock(feed: DataFrame, every_seconds: int = 30, after: str = "1 day") -> DataFrame:
    """``feed`` with the ticks of the clock that ran beside it, and a last one ``after`` its last message.

    A window on arrival time closes when something later arrives. On a live
    topic there is always the clock; a replay needs its ticks, the last of
    which closes the last windows. Decoding drops them like any message
    without a reading.
    """
    ends = feed.agg(F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last")).filter("last is not null")
    steps = F.sequence(F.floor(F.unix_seconds("first") / every_seconds), F.floor(F.unix_seconds("last") / every_seconds))
    times = F.concat(F.transform(steps, lambda k: F.timestamp_seconds(k * every_seconds)), F.array(F.col("last") + F.expr(f"INTERVAL {after}")))
    return feed.unionByName(as_ticks(ends.select(F.explode(times).alias("ingest_time"))))


def landed_once(spark: SparkSession, feed: DataFrame, slice_seconds: int) -> str:
    """Folder of the landed ``feed`` with its clock, written once for all replays of the same files.

    ``feed`` is a table as read from its files. It is landed anew if a file
    has changed since.
    """
    stamp = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    version = feed.agg(F.sum(stamp.cast("decimal(38,0)"))).first()[0]
    key = (ensure_checkpoint_root(spark), tuple(sorted(feed.inputFiles())), version, slice_seconds)
    if key not in _landed or not _file_system(spark, _landed[key]).exists(_path(spark, _landed[key])):
        folder = new_work_dir(spark, "landed-feed")
        land_feed(spark, with_replayed_clock(feed), folder, slice_seconds)
        _landed[key] = folder
    return _landed[key]


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _slice_folders(spark: SparkSession, path: str) -> list:
    found = _file_system(spark, path).listStatus(_path(spark, path))
    return [status.getPath() for status in found if status.isDirectory() and status.getPath().getName().startswith(f"{SLICE_COLUMN}=")]


def count_slices(spark: SparkSession, path: str) -> int:
    """Number of arrival slices in a landed folder."""
    return len(_slice_folders(spark, path))


def _order_files(spark: SparkSession, path: str, slice_seconds: int) -> None:
    """Stamp every landed file with the start of its slice; fail where the storage keeps no such times."""
    fs = _file_system(spark, path)
    for folder in _slice_folders(spark, path):
        stamp = int(folder.getName().split("=", 1)[1]) * slice_seconds * 1000
        for f in fs.listStatus(folder):
            fs.setTimes(f.getPath(), stamp, -1)
            if fs.getFileStatus(f.getPath()).getModificationTime() != stamp:
                raise RuntimeError(f"the storage under {path} does not keep file times, so a replay would be out of order")
