"""Status transitions as a stream, with per-turbine state.

Streams cannot use ``lag``; instead each turbine keeps a small state: its
last emitted status and the readings that arrived but are still ahead of
the watermark. When the watermark passes buffered readings they are
released in (event_time, status) order and compared with the last status.
A reading behind the watermark is still taken in as long as the turbine has
released nothing newer; only one older than that is late: it is dropped and
never becomes a previous status. State per turbine is bounded by the rows
of one watermark delay plus one trigger, whatever the turbine's history, and a
turbine that stays silent for long enough leaves the state.
"""

from __future__ import annotations

import math
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from nacelle.operators.windows import duration_micros
from nacelle.session import ship_code

TRANSITION_SCHEMA = "turbine_id string, event_time timestamp, previous_status string, status string"
STATE_SCHEMA = "last_status string, last_us bigint, pending_us array<bigint>, pending_status array<string>"


def _release(forget_us, key, batches, state):
    """Merge new readings into the turbine's buffer and release what the watermark passed."""
    turbine = key[0]
    watermark_us = state.getCurrentWatermarkMs() * 1000
    if state.exists:
        last_status, last_us, times, statuses = state.get
    else:
        last_status, last_us, times, statuses = None, None, [], []
    parts = [pd.DataFrame({"t": pd.array(list(times or []), dtype="int64"),
                           "s": pd.array(list(statuses or []), dtype="object")})]
    if not state.hasTimedOut:
        for pdf in batches:
            fresh = pd.DataFrame({"t": pdf["event_us"].astype("int64"), "s": pdf["status"].astype("object")})
            parts.append(fresh if last_us is None else fresh[fresh["t"] >= last_us])
    rows = pd.concat([p for p in parts if len(p)], ignore_index=True) if any(len(p) for p in parts) else parts[0]
    rows = rows.sort_values(["t", "s"], kind="mergesort", ignore_index=True)
    due = rows["t"] <= watermark_us
    ready, rest = rows[due], rows[~due]
    released = None
    if len(ready):
        previous = ready["s"].shift(1)
        previous.iloc[0] = last_status
        changed = previous.notna() & (ready["s"] != previous)
        last_status, last_us = ready["s"].iloc[-1], int(ready["t"].iloc[-1])
        out = ready[changed]
        if len(out):
            released = pd.DataFrame({
                "turbine_id": [turbine] * len(out),
                "event_time": pd.to_datetime(out["t"].to_numpy(), unit="us", utc=True),
                "previous_status": previous[changed].to_numpy(),
                "status": out["s"].to_numpy()})
    wake_us = int(rest["t"].iloc[0]) if len(rest) else None if last_us is None else last_us + forget_us
    if wake_us is not None and (len(rest) or wake_us > watermark_us):
        state.update((last_status, last_us, rest["t"].tolist(), rest["s"].tolist()))
        state.setTimeoutTimestamp(max(math.ceil(wake_us / 1000), state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()
    if released is not None:
        yield released


def stream_status_transitions(readings: DataFrame, forget_after: str = "30 days") -> DataFrame:
    """Transitions of a watermarked stream of (turbine_id, event_time, status).

    A turbine that sent nothing for ``forget_after`` is forgotten: if it returns,
    its first reading has no previous status.
    """
    ship_code()
    base = (readings.filter(F.col("turbine_id").isNotNull() & F.col("event_time").isNotNull()
                            & F.col("status").isNotNull())
            .select("turbine_id", "event_time", F.unix_micros("event_time").alias("event_us"), "status"))
    return base.groupBy("turbine_id").applyInPandasWithState(
        partial(_release, duration_micros(forget_after)), TRANSITION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
