"""Alerts with the work orders that were open on their turbine at that moment.

Orders reach back years and most are closed. They are first narrowed to the
turbines and days that have alerts, one list per turbine and day; each alert
then picks from its day's list. A turbine with a large part of all alerts
therefore never meets its whole order history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from nacelle.functions.timestamps import utc_day


def attach_open_orders(alerts: DataFrame, alert_days: DataFrame, orders: DataFrame) -> DataFrame:
    """``alerts`` plus ``open_orders``: number, opening time and description, oldest first.

    ``alerts`` has turbine_id and event_time, ``alert_days`` at least their
    (turbine, day) pairs. Letter case and outer spaces of ids don't matter.
    An order is open from opened_at until before closed_at. One without an
    opening time counts as opened before all alerts; one that closes before
    it opens is never open. The list is empty when nothing was open, and
    when the alert lacks a turbine or an event time.
    """
    unit = F.upper(F.trim("turbine_id"))
    days = alert_days.select(unit.alias("unit"), F.col("day")).distinct()
    midnight = F.timestamp_seconds(F.unix_date("day") * F.lit(86_400))
    relevant = orders.select(unit.alias("unit"), "work_order", "opened_at", "closed_at", "description")
    touches = ((F.col("opened_at").isNull() | (F.col("opened_at") < midnight + F.expr("interval 24 hours")))
               & (F.col("closed_at").isNull() | (F.col("closed_at") > midnight)))
    lists = (days.join(relevant, "unit").filter(touches).groupBy("unit", "day")
             .agg(F.sort_array(F.collect_list(F.struct("opened_at", "work_order", "closed_at", "description"))).alias("orders")))
    joined = (alerts.withColumn("unit", unit).withColumn("day", utc_day("event_time"))
              .join(lists, ["unit", "day"], "left"))
    is_open = lambda o: (F.coalesce(o.opened_at <= F.col("event_time"), F.lit(True))
                         & F.coalesce(o.closed_at > F.col("event_time"), F.lit(True)))
    chosen = F.transform(F.filter("orders", is_open), lambda o: F.struct(o.work_order, o.opened_at, o.description))
    empty = F.array().cast("array<struct<work_order:bigint,opened_at:timestamp,description:string>>")
    return joined.withColumn("open_orders", F.coalesce(chosen, empty)).drop("unit", "day", "orders")
