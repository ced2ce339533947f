"""Inserting rows into a declared sink table by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The i-th column of ``df`` becomes the i-th sink column, cast to its type.

    A declared sink receives a query's columns by position, as an
    ``INSERT INTO sink SELECT ...`` does; names in ``df`` do not matter, but
    the number of columns must match.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"sink has {len(schema.fields)} columns, query has {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
