"""Physical plans: row jobs stay shuffle-free and JVM-only, scans are pruned."""

from conftest import data_dir
from nacelle.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_aggregate_combines_before_the_shuffle_and_parses_time_once(spark):
    raw = read_table(spark, data_dir("sf0.001"), "turbine_readings")
    from nacelle.operators import windows
    from nacelle.sources.tables import clean_readings
    plan = _plan(windows.power_grid_stats(clean_readings(raw)))
    assert "partial_sum" in plan and plan.count("Exchange hashpartitioning") == 1
    assert plan.count("RLIKE") == 1


def test_each_message_is_parsed_once(spark):
    from nacelle.plans import feed
    plan = _plan(feed.json_decode_readings(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
