"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Settings every job assumes: UTC wall clock and event times, adaptive
# execution for skewed farms and turbines, Arrow for the few Python paths.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# A job's state is dealt out to this many partitions at least, however few cores have reported yet.
STATE_PARTITIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "nacelle",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build a session with the job defaults; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf()
    if conf.contains("spark.checkpoint.dir"):
        return conf.get("spark.checkpoint.dir")
    return None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder; only a local session may get a fresh one.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; without it the jobs refuse to run, since a machine-local folder is
    not visible to other executors or to a restarted driver. A local session
    without the setting (a laptop, a test) gets a fresh temporary folder.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming work and checkpoints")
        root = tempfile.mkdtemp(prefix="nacelle-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = ensure_checkpoint_root(spark)
    suffix = os.urandom(6).hex()
    return f"{root.rstrip('/')}/{name}-{suffix}"


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with one state partition per core, or fewer if the session's shuffles have fewer.

    Each micro-batch loads and commits every state partition in a task of its own.
    The state of these jobs is small, so more partitions than cores only add such
    tasks. The checkpoint keeps the number of a query's first start.
    """
    setting = "spark.sql.shuffle.partitions"
    shuffles = spark.conf.get(setting)
    spark.conf.set(setting, min(int(shuffles), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, shuffles)


def ship_code() -> None:
    """Send this package's Python functions to workers by value.

    Python UDFs and grouped-state functions defined here then run on
    executors that do not have the package installed.
    """
    import nacelle
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(nacelle)
