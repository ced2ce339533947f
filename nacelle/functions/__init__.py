"""Column-level building blocks: time parsing, rules, power curve, exact rounding."""

from nacelle.functions.timestamps import parse_event_time, wall_clock_ms
from nacelle.functions.rules import nan_to_null, severity, vibration_anomaly
from nacelle.functions.rounding import rounded_avg, rounded_sum, sum_parts
