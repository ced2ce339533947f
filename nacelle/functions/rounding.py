"""Sums and averages of sensor channels that are exact in decimal and survive any number.

Values are scaled to whole millionths and added as longs: exact, in any order,
and inside whole-stage code generation. The result is rounded once, half away
from zero. A value beyond a billion, which no sensor means, doesn't fit; the
group that holds one gets its plain double-precision sum and average instead,
and nothing overflows.

The expressions are SQL text, so that SQL statements and DataFrame operators
share them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

STEPS = 1_000_000
LARGEST = 1e9


def sum_parts_sql(channel: str, name: str) -> dict[str, str]:
    """Aggregates that the results below are made of, by alias. All can be added up further."""
    units = f"CASE WHEN abs({channel}) <= {LARGEST!r}D THEN CAST(round({channel} * {STEPS}D) AS BIGINT) END"
    return {f"{name}_sum": f"try_sum({units})", f"{name}_fit": f"count({units})",
            f"{name}_n": f"count({channel})", f"{name}_plain": f"sum({channel})"}


def _rounded_sql(name: str, parts: str, plain: str, decimals: int) -> str:
    total, half = f"abs({name}_sum)", f"({parts} * {STEPS // 10 ** decimals})"
    exact = f"{name}_fit = {name}_n AND {total} < 4000000000000000000"
    return (f"CASE WHEN {name}_n = 0 THEN NULL WHEN {exact} THEN "
            f"CAST(sign({name}_sum) * ((2 * {total} + {half}) div (2 * {half})) / {10.0 ** decimals}D AS DOUBLE) "
            f"ELSE round({plain}, {decimals}) END")


def rounded_sum_sql(name: str, decimals: int) -> str:
    """The channel's sum to ``decimals`` places from its parts; NULL if all values are NULL."""
    return _rounded_sql(name, "1", f"{name}_plain", decimals)


def rounded_avg_sql(name: str, decimals: int) -> str:
    """The channel's average to ``decimals`` places from its parts; NULL if all values are NULL."""
    return _rounded_sql(name, f"{name}_n", f"{name}_plain / {name}_n", decimals)


def sum_parts(channel: str, name: str) -> list[Column]:
    return [F.expr(sql).alias(alias) for alias, sql in sum_parts_sql(channel, name).items()]


def added_parts(name: str) -> list[Column]:
    """The parts of several groups as those of all their rows. A sum that overflowed stays without a fit."""
    fit = F.sum(F.when(F.col(f"{name}_sum").isNotNull(), F.col(f"{name}_fit")).otherwise(0))
    return [F.try_sum(f"{name}_sum").alias(f"{name}_sum"), fit.alias(f"{name}_fit"),
            F.sum(f"{name}_n").alias(f"{name}_n"), F.sum(f"{name}_plain").alias(f"{name}_plain")]


def rounded_sum(name: str, decimals: int) -> Column:
    return F.expr(rounded_sum_sql(name, decimals))


def rounded_avg(name: str, decimals: int) -> Column:
    return F.expr(rounded_avg_sql(name, decimals))
