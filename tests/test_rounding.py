"""Exact decimal averages and sums against Python's Decimal arithmetic, and values that no sensor means."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st

from nacelle.functions.rounding import rounded_avg, rounded_sum, sum_parts


def results(spark, values, decimals):
    parts = spark.createDataFrame([(v,) for v in values], "v double").agg(*sum_parts("v", "x"))
    return parts.select(rounded_avg("x", decimals), rounded_sum("x", decimals)).first()


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1, max_value=3), st.integers(min_value=0, max_value=3),
       st.lists(st.one_of(st.none(), st.integers(min_value=-10 ** 7, max_value=10 ** 7)), min_size=1, max_size=40))
def test_exact_average_and_sum(spark, decimals, finer, units):
    scale = Decimal(10) ** (decimals + finer)
    values = [None if u is None else float(Decimal(u) / scale) for u in units]
    average, total = results(spark, values, decimals)
    present = [Decimal(u) / scale for u in units if u is not None]
    if not present:
        assert average is None and total is None
        return
    step = Decimal(1).scaleb(-decimals)
    assert average == float((sum(present) / len(present)).quantize(step, rounding=ROUND_HALF_UP))
    assert total == float(sum(present).quantize(step, rounding=ROUND_HALF_UP))


def test_any_number_leaves_a_result(spark):
    assert tuple(results(spark, [0.04, 0.04], 1)) == (0.0, 0.1)
    assert tuple(results(spark, [1e30, 5.0], 1)) == (5e29, 1e30)
    assert tuple(results(spark, [1e9] * 10_000, 1)) == (1e9, 1e13)
    assert tuple(results(spark, [float("inf"), 1.0], 1)) == (float("inf"), float("inf"))
