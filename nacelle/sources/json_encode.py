"""Encoding rows as JSON message values for the output topics.

NULL fields are written as ``null`` (never omitted), NaN becomes ``null``
because JSON has no NaN, and timestamps are written as
``yyyy-MM-dd HH:mm:ss.SSS`` in the session zone (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from nacelle.functions.rules import nan_to_null

SINK_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": SINK_TIMESTAMP_FORMAT,
                      "timeZone": "UTC"}


def json_value(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of ``columns`` (all by default) in the given order."""
    columns = columns or df.columns
    kinds = {f.name: f.dataType for f in df.schema.fields}
    members = [nan_to_null(c).alias(c) if isinstance(kinds[c], (T.DoubleType, T.FloatType)) else F.col(c)
               for c in columns]
    return F.to_json(F.struct(*members), JSON_WRITE_OPTIONS)


def to_messages(df: DataFrame, columns: list[str] | None = None, key: str | None = None) -> DataFrame:
    """Rows as (key, value) messages; ``key`` names the key column, if any."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), json_value(df, columns).alias("value"))


def key_partition(key: Column, partitions: int) -> Column:
    """A stable partition number for a message key, in [0, partitions)."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")
