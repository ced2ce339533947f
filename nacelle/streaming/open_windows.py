"""What the farm statistics job still holds in its checkpoint: the windows that a restart will continue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``farm_id, window_start, window_end, readings`` of the open windows of a stopped job. The checkpoint is only read.

    The state has a value per aggregate, in the job's order and without names of
    their own; the count of readings is the last but one.
    """
    state = spark.read.format("statestore").load(checkpoint)
    parts = [f"part{k}" for k in range(len(state.schema["value"].dataType))]
    window = state.schema["key"].dataType.names[1]
    kind = "struct<" + ",".join(f"{name}:{field.dataType.simpleString()}" for name, field in zip(parts, state.schema["value"].dataType)) + ">"
    values = F.col("value").cast(kind)
    key = F.col("key")
    return state.select(key["farm_id"].alias("farm_id"), key[window]["start"].alias("window_start"), key[window]["end"].alias("window_end"),
                        values[parts[-2]].alias("readings"))
