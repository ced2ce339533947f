"""Declared schemas of the feed, the archive and the four output topics.

Column order is part of every sink's definition: rows are matched by
position when they are inserted into a declared table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TS, I = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.IntegerType()

# The fourteen fields of one reading, in declared order.
READING_FIELDS = [
    ("turbine_id", S), ("farm_id", S), ("timestamp", S),
    ("wind_speed_m_s", D), ("wind_direction_deg", D), ("rotor_rpm", D),
    ("active_power_kw", D), ("reactive_power_kvar", D),
    ("nacelle_vibration_mm_s", D), ("bearing_temp_celsius", D),
    ("oil_pressure_bar", D), ("grid_frequency_hz", D), ("yaw_angle_deg", D),
    ("status", S),
]

# The ten-field subset the alert job declares.
ALERT_INPUT_FIELDS = [
    ("turbine_id", S), ("farm_id", S), ("timestamp", S),
    ("wind_speed_m_s", D), ("rotor_rpm", D), ("active_power_kw", D),
    ("nacelle_vibration_mm_s", D), ("bearing_temp_celsius", D),
    ("oil_pressure_bar", D), ("status", S),
]

READING_COLUMNS = [name for name, _ in READING_FIELDS]
READING_CHANNELS = [name for name, kind in READING_FIELDS if kind == D]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


READING_SCHEMA = struct(READING_FIELDS)
ALERT_INPUT_SCHEMA = struct(ALERT_INPUT_FIELDS)

# Envelope of a topic message as a consumer sees it.
ENVELOPE_FIELDS = [("msg_key", S), ("value", S), ("topic", S), ("partition", I),
                   ("offset", L), ("ingest_time", TS)]
ENVELOPE_SCHEMA = struct(ENVELOPE_FIELDS)

# Output tables, in sink column order.
CONDITION_FIELDS = [
    ("turbine_id", S), ("farm_id", S), ("nacelle_vibration_mm_s", D),
    ("bearing_temp_celsius", D), ("oil_pressure_bar", D), ("rotor_rpm", D),
    ("wind_speed_m_s", D), ("severity", S), ("original_status", S),
    ("processed_at", TS), ("original_ts", S),
]
ASSET_EVENT_FIELDS = [
    ("turbine_id", S), ("farm_id", S), ("status", S), ("wind_speed_m_s", D),
    ("active_power_kw", D), ("event_time_str", S), ("logged_at", TS),
]
POWER_GRID_FIELDS = [
    ("farm_id", S), ("window_start", TS), ("window_end", TS),
    ("total_power_kw", D), ("avg_power_kw", D), ("avg_wind_speed", D),
    ("max_wind_speed", D), ("avg_grid_freq_hz", D), ("min_grid_freq_hz", D),
    ("max_grid_freq_hz", D), ("turbine_count", L), ("running_count", L),
]
ALERT_FIELDS = [
    ("turbine_id", S), ("farm_id", S), ("nacelle_vibration_mm_s", D),
    ("bearing_temp_celsius", D), ("active_power_kw", D), ("status", S),
    ("original_ts", S), ("detected_at", S),
]

CONDITION_SCHEMA = struct(CONDITION_FIELDS)
ASSET_EVENT_SCHEMA = struct(ASSET_EVENT_FIELDS)
POWER_GRID_SCHEMA = struct(POWER_GRID_FIELDS)
ALERT_SCHEMA = struct(ALERT_FIELDS)

# Topic names of the feed and of each output.
FEED_TOPIC = "turbine-signals"
# Topic of clock ticks: messages without a value that travel with a feed and show how late it is.
CLOCK_TOPIC = "clock"
SINK_TOPICS = {
    "condition-monitoring": CONDITION_FIELDS,
    "alerts": ALERT_FIELDS,
    "asset-events": ASSET_EVENT_FIELDS,
    "power-grid": POWER_GRID_FIELDS,
}
