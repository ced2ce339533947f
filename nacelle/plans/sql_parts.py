"""Shared SQL fragments for the DuckDB statements of the query modules."""

# Event time of the timestamp text: the ISO 8601 shape, then a cast in UTC.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3]):[0-9]{{2}}:[0-9]{{2}}"
    "(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
    "THEN try_cast({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
)

CHANNELS = ["wind_speed_m_s", "wind_direction_deg", "rotor_rpm", "active_power_kw",
            "reactive_power_kvar", "nacelle_vibration_mm_s", "bearing_temp_celsius",
            "oil_pressure_bar", "grid_frequency_hz", "yaw_angle_deg"]


def event_time(c: str = "timestamp") -> str:
    return EVENT_TIME_SQL.format(c=c)


def clean(c: str) -> str:
    """NULL for NaN."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Readings with NaN as NULL and a parsed event time.
CLEAN_READINGS_SQL = (
    "SELECT turbine_id, farm_id, timestamp, "
    + ", ".join(f"{clean(c)} AS {c}" for c in CHANNELS)
    + f", status, {event_time()} AS event_time FROM turbine_readings"
)


def _rounded(c: str, parts: str, d: int) -> str:
    """The sum in whole millionths over ``parts``, rounded once to ``d`` decimals, half away from zero."""
    s, half = f"sum(CAST(round({c} * 1000000) AS HUGEINT))", f"({parts} * {10 ** (6 - d)})"
    return (f"CAST(CASE WHEN count({c}) > 0 THEN sign({s}) * ((2 * abs({s}) + {half}) // (2 * {half})) "
            f"/ {float(10 ** d)} END AS DOUBLE)")


def rounded_avg(c: str, d: int) -> str:
    return _rounded(c, f"count({c})", d)


def rounded_sum(c: str, d: int) -> str:
    return _rounded(c, "1", d)


def window_start(seconds: int, shift: str = "0") -> str:
    """Start of the epoch-aligned window of ``seconds`` holding event_time."""
    us = seconds * 1_000_000
    return f"make_timestamp(epoch_us(event_time) // {us} * {us} - ({shift}) * {us})"


FARM_STATS_SELECT = (
    rounded_sum("active_power_kw", 1) + " AS total_power_kw, "
    + rounded_avg("active_power_kw", 1) + " AS avg_power_kw, "
    + rounded_avg("wind_speed_m_s", 2) + " AS avg_wind_speed, "
    "round(max(wind_speed_m_s), 2) AS max_wind_speed, "
    + rounded_avg("grid_frequency_hz", 3) + " AS avg_grid_freq_hz, "
    "round(min(grid_frequency_hz), 3) AS min_grid_freq_hz, "
    "round(max(grid_frequency_hz), 3) AS max_grid_freq_hz, "
    "CAST(count(*) AS BIGINT) AS turbine_count, "
    "CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running_count"
)


def farm_stats_sql(size_s: int, slide_s: int | None = None, source: str = CLEAN_READINGS_SQL,
                   time_col: str = "event_time") -> str:
    """Per-farm window statistics over ``source`` (tumbling or sliding)."""
    if slide_s is None:
        start = window_start(size_s).replace("event_time", time_col)
        return (f"SELECT farm_id, {start} AS window_start, {start} + INTERVAL {size_s} SECOND AS window_end, "
                f"{FARM_STATS_SELECT} FROM ({source}) WHERE {time_col} IS NOT NULL GROUP BY ALL")
    k = size_s // slide_s
    start = window_start(slide_s, "k").replace("event_time", time_col)
    return (f"SELECT farm_id, window_start, window_start + INTERVAL {size_s} SECOND AS window_end, "
            f"{FARM_STATS_SELECT} FROM (SELECT *, {start} AS window_start FROM ({source}), "
            f"range({k}) t(k) WHERE {time_col} IS NOT NULL) GROUP BY farm_id, window_start")
