"""How much warning each fault gave: the alerts of its turbine shortly before.

Each turbine keeps the alert times of one horizon and the faults that the
watermark has yet to pass. When it passes a fault, all alerts before it are in,
and the fault is written. A join of the two streams would write it a whole
horizon later, since Spark keeps its output back until no alert can match any more.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from nacelle.operators.condition import native_rule
from nacelle.operators.windows import duration_micros
from nacelle.session import ship_code

WARNING_SCHEMA = "turbine_id string, fault_time timestamp, warnings bigint, first_warning timestamp"
STATE_SCHEMA = "alerts array<bigint>, faults array<bigint>"


def _release(horizon_us: int) -> Callable:
    def release(key, batches, state):
        passed = state.getCurrentWatermarkMs() * 1000
        alerts, faults = (np.array(times or [], np.int64) for times in (state.get if state.exists else ([], [])))
        if not state.hasTimedOut:
            for pdf in batches:
                times = pdf["event_us"].to_numpy(np.int64)
                alerts = np.append(alerts, times[pdf["is_alert"].to_numpy(bool)])
                # A fault behind the watermark is late; it may have been written before.
                faults = np.append(faults, times[pdf["is_fault"].to_numpy(bool) & (times > passed)])
        alerts, faults = np.unique(alerts), np.unique(faults)
        due, faults = faults[faults <= passed], faults[faults > passed]
        low, high = np.searchsorted(alerts, due - horizon_us), np.searchsorted(alerts, due)
        first = np.append(alerts, 0)[low]
        alerts = alerts[alerts >= passed - horizon_us]
        if len(alerts) or len(faults):
            state.update((alerts.tolist(), faults.tolist()))
            wake_us = int(faults[0]) if len(faults) else int(alerts[-1]) + horizon_us
            state.setTimeoutTimestamp(max(-(-wake_us // 1000), state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if len(due):
            as_time = lambda us: pd.Series(pd.to_datetime(us, unit="us", utc=True))
            yield pd.DataFrame({"turbine_id": [key[0]] * len(due), "fault_time": as_time(due), "warnings": high - low,
                                "first_warning": as_time(first).where(high > low)})

    return release


def fault_warnings(readings: DataFrame, rule: Callable | None = None, horizon: str = "30 minutes") -> DataFrame:
    """Each fault of a watermarked stream of readings, with the alerts of the ``horizon`` before it.

    ``warnings`` counts the distinct moments of alerts and ``first_warning`` is
    the earliest; repeats of a fault add no row. All readings move the
    watermark: the event time is read inside an array filter, or Spark would
    move the test in front of the watermark.
    """
    ship_code()
    alert = (rule or native_rule())(F.col("turbine_id"), F.col("nacelle_vibration_mm_s"), F.col("bearing_temp_celsius"), F.col("status"))
    marked = readings.select("turbine_id", "event_time", F.coalesce(alert, F.lit(False)).alias("is_alert"),
                             F.coalesce(F.col("status") == "fault", F.lit(False)).alias("is_fault"))
    known = F.col("turbine_id").isNotNull() & (F.col("is_alert") | F.col("is_fault"))
    chosen = marked.filter(F.size(F.filter(F.array("event_time"), lambda at: at.isNotNull() & known)) > 0)
    return (chosen.withColumn("event_us", F.unix_micros("event_time")).groupBy("turbine_id")
            .applyInPandasWithState(_release(duration_micros(horizon)), WARNING_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
