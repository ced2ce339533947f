"""Batch queries over the raw topic messages: decoding, inspection, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from nacelle.functions.timestamps import parse_event_time, parse_utc, utc_day
from nacelle.operators import condition, corrections, members
from nacelle.operators.archive import archive_feed
from nacelle.operators.maintenance import attach_open_orders
from nacelle.plans import sql_parts as q
from nacelle.plans.farm_windows import ANOMALY_SQL
from nacelle.schemas import ALERT_INPUT_SCHEMA, READING_COLUMNS, READING_SCHEMA, SINK_TOPICS
from nacelle.session import new_work_dir
from nacelle.sources import json_decode
from nacelle.sources.tables import clean_readings, read_table

ENVELOPE_KEEP = ["msg_key", "partition", "offset", "ingest_time"]


def decode_feed(feed: DataFrame, schema: T.StructType = READING_SCHEMA,
                keep: list[str] | tuple[str, ...] = ENVELOPE_KEEP) -> DataFrame:
    """Feed messages decoded into readings; values that are not objects are dropped."""
    return json_decode.decode(feed, schema, keep=keep)


def json_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed decoded into the fourteen-field reading schema."""
    return decode_feed(read_table(spark, data_dir, "signal_feed"))


def json_decode_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed decoded into the alert job's ten-field partial schema."""
    return decode_feed(read_table(spark, data_dir, "signal_feed"), ALERT_INPUT_SCHEMA,
                       keep=["partition", "offset"])


# Sink columns that carry timestamp text, and the shape that text must have.
SINK_TIME_COLUMNS = ("processed_at", "logged_at", "window_start", "window_end")
SINK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

SINK_DECODE_COLUMNS = [
    "turbine_id", "farm_id", "nacelle_vibration_mm_s", "bearing_temp_celsius", "oil_pressure_bar",
    "rotor_rpm", "wind_speed_m_s", "active_power_kw", "severity", "original_status", "status",
    "processed_at", "original_ts", "detected_at", "event_time_str", "logged_at", "window_start",
    "window_end", "total_power_kw", "avg_power_kw", "avg_wind_speed", "max_wind_speed",
    "avg_grid_freq_hz", "min_grid_freq_hz", "max_grid_freq_hz", "turbine_count", "running_count",
]


def _sink_union_schema() -> T.StructType:
    kinds: dict[str, T.DataType] = {}
    for fields in SINK_TOPICS.values():
        for name, kind in fields:
            kinds[name] = T.StringType() if name in SINK_TIME_COLUMNS else kind
    return T.StructType([T.StructField(n, kinds[n], True) for n in SINK_DECODE_COLUMNS])


def decode_sinks(messages: DataFrame) -> DataFrame:
    """Output-topic messages decoded, each by its own topic's sink schema.

    One parse per message with the union of the four schemas; a column is
    then kept only for the topics whose schema declares it.
    """
    decoded = json_decode.decode(messages, _sink_union_schema(), keep=["topic", "partition", "offset"])
    out = []
    for name in SINK_DECODE_COLUMNS:
        topics = [t for t, fields in SINK_TOPICS.items() if name in {n for n, _ in fields}]
        value = F.col(name)
        if name in SINK_TIME_COLUMNS:
            value = parse_utc(value, SINK_TIME_PATTERN)
        out.append(F.when(F.col("topic").isin(*topics), value).alias(name))
    return decoded.select("topic", "partition", "offset", *out)


def sink_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four output topics decoded into one typed table."""
    return decode_sinks(read_table(spark, data_dir, "sink_messages"))


INSPECT_SCHEMA = T.StructType([T.StructField(n, k, True) for n, k in [
    ("turbine_id", T.StringType()), ("status", T.StringType()), ("active_power_kw", T.DoubleType()),
    ("wind_speed_m_s", T.DoubleType()), ("nacelle_vibration_mm_s", T.DoubleType()),
    ("bearing_temp_celsius", T.DoubleType()), ("severity", T.StringType())]])


def inspect_messages(messages: DataFrame, high_vibration: float = 5.0) -> DataFrame:
    """Any topic without its schema: who, what status, which readings, and flags."""
    d = json_decode.decode(messages, INSPECT_SCHEMA, keep=["topic", "partition", "offset", "msg_key"],
                           drop_invalid=False, flag_col="unparseable")
    vib = F.col("nacelle_vibration_mm_s")
    return d.select(
        "topic", "partition", "offset",
        F.coalesce(F.col("turbine_id"), F.col("msg_key"), F.lit("?")).alias("turbine"),
        F.coalesce(F.col("status"), F.lit("?")).alias("status"),
        F.col("active_power_kw").alias("power"), F.col("wind_speed_m_s").alias("wind"),
        vib.alias("vibration"), F.col("bearing_temp_celsius").alias("temperature"),
        F.col("severity"), F.col("unparseable"),
        F.coalesce(vib > high_vibration, F.lit(False)).alias("high_vibration"))


def topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member that the messages of the feed and of the output topics have, with types and frequency."""
    topics = [read_table(spark, data_dir, name).select("topic", "value") for name in ("signal_feed", "sink_messages")]
    return members.topic_members(topics[0].union(topics[1]))


def topic_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the feed and of the output topics, inspected schemaless."""
    cols = ["msg_key", "value", "topic", "partition", "offset"]
    messages = (read_table(spark, data_dir, "signal_feed").select(*cols)
                .unionByName(read_table(spark, data_dir, "sink_messages").select(*cols)))
    return inspect_messages(messages)


def key_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message key: how many partitions its messages landed in."""
    feed = read_table(spark, data_dir, "signal_feed").filter(F.col("msg_key").isNotNull())
    per_pair = feed.groupBy("msg_key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("msg_key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("messages"))
            .withColumn("confined", F.col("partitions") == 1))


def event_lag_profile(spark: SparkSession, data_dir: str, watermark_s: float = 5.0) -> DataFrame:
    """Per partition: how far event time trails arrival, against the watermark delay."""
    decoded = decode_feed(read_table(spark, data_dir, "signal_feed"))
    lag = ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0))
    rows = decoded.withColumn("event_time", parse_event_time("timestamp")).withColumn("lag", lag)
    return (rows.groupBy("partition")
            .agg(F.count("lag").alias("readings"),
                 F.count_if(F.col("lag") > watermark_s).alias("over_5s"),
                 F.count_if(F.col("lag") < 0).alias("negative"),
                 F.max("lag").alias("max_lag_s"))
            .filter(F.col("readings") > 0))


def feed_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages counted by what lenient decoding does with them."""
    feed = read_table(spark, data_dir, "signal_feed")
    value = F.col("value")
    parsed = json_decode.parse_value(value, READING_SCHEMA)
    staged = feed.select(value.alias("value"), parsed.alias("j"))
    fields = [F.col("j")[n] for n in READING_COLUMNS]
    reason = json_decode.reject_reason(F.col("value"), F.col("j"), READING_COLUMNS, fields,
                                       parse_event_time(F.col("j")["timestamp"]))
    return staged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def late_window_corrections(spark: SparkSession, data_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    """The farm windows that the live job closed too early, with the statistics of all their readings."""
    feed = read_table(spark, data_dir, "signal_feed")
    readings = clean_readings(decode_feed(feed, keep=["ingest_time"]))
    only_time = T.StructType([T.StructField("timestamp", T.StringType())])
    times = decode_feed(feed, only_time, keep=["ingest_time"]).select("ingest_time", parse_event_time("timestamp").alias("event_time"))
    return corrections.late_window_corrections(readings, times, delay_seconds=delay_seconds)


def archive_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed cleaned into a new archive table, with unusable messages in a quarantine table beside it."""
    root = new_work_dir(spark, "feed-archive")
    archive, _ = archive_feed(read_table(spark, data_dir, "signal_feed"), f"{root}/archive", f"{root}/quarantine")
    return archive


def maintenance_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert of the live feed with the work orders open on its turbine at that moment."""
    alerts = (condition.anomaly_alerts(json_decode_alert_fields(spark, data_dir)).drop("detected_at")
              .withColumn("event_time", parse_event_time("original_ts")))
    days = alerts.select("turbine_id", utc_day("event_time").alias("day"))
    return attach_open_orders(alerts, days, read_table(spark, data_dir, "maintenance_orders"))


# DuckDB statements. A value is kept when it is valid JSON, an object, and has
# no bare NaN/Infinity token (which DuckDB's parser tolerates).
_BARE_NONFINITE = r"""regexp_matches(value, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')"""
VALID_OBJECT_SQL = (f"coalesce(json_type(try_cast(value AS JSON)) = 'OBJECT' "
                    f"AND NOT {_BARE_NONFINITE}, false)")


def _str_field(name: str, v: str = "value") -> str:
    path = f"'$.\"{name}\"'"
    return (f"CASE WHEN json_type({v}, {path}) = 'VARCHAR' THEN json_extract_string({v}, {path}) "
            f"WHEN json_type({v}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract({v}, {path}) AS VARCHAR) END")


def _num_field(name: str, kind: str = "DOUBLE", v: str = "value") -> str:
    path = f"'$.\"{name}\"'"
    allowed = "('BIGINT', 'UBIGINT', 'DOUBLE')" if kind == "DOUBLE" else "('BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type({v}, {path}) IN {allowed} THEN CAST(json_extract({v}, {path}) AS {kind}) END"


def _field(name: str, kind: T.DataType) -> str:
    if isinstance(kind, T.StringType):
        return _str_field(name)
    return _num_field(name, "BIGINT" if isinstance(kind, T.LongType) else "DOUBLE")


JSON_DECODE_READINGS_SQL = (
    "SELECT msg_key, partition, \"offset\", ingest_time AT TIME ZONE 'UTC' AS ingest_time, "
    + ", ".join(f"{_field(f.name, f.dataType)} AS {f.name}" for f in READING_SCHEMA.fields)
    + f" FROM signal_feed WHERE {VALID_OBJECT_SQL}")

JSON_DECODE_ALERT_FIELDS_SQL = (
    "SELECT partition, \"offset\", "
    + ", ".join(f"{_field(f.name, f.dataType)} AS {f.name}" for f in ALERT_INPUT_SCHEMA.fields)
    + f" FROM signal_feed WHERE {VALID_OBJECT_SQL}")


def _sink_sql() -> str:
    schema = _sink_union_schema()
    cols = []
    for f in schema.fields:
        topics = [t for t, fields in SINK_TOPICS.items() if f.name in {n for n, _ in fields}]
        inner = _field(f.name, f.dataType)
        if f.name in SINK_TIME_COLUMNS:
            inner = (f"CASE WHEN regexp_full_match({inner}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                     f"([01][0-9]|2[0-3]):[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
                     f"THEN try_cast({inner} AS TIMESTAMP) END")
        in_topic = ", ".join(f"'{t}'" for t in topics)
        cols.append(f"CASE WHEN topic IN ({in_topic}) THEN {inner} END AS {f.name}")
    return (f"SELECT topic, partition, \"offset\", {', '.join(cols)} FROM sink_messages "
            f"WHERE {VALID_OBJECT_SQL}")


SINK_DECODE_SQL = _sink_sql()

KEY_PARTITION_CHECK_SQL = """
SELECT msg_key, CAST(count(DISTINCT partition) AS BIGINT) AS partitions, CAST(count(*) AS BIGINT) AS messages,
       count(DISTINCT partition) = 1 AS confined
FROM signal_feed WHERE msg_key IS NOT NULL GROUP BY msg_key
"""

EVENT_LAG_PROFILE_SQL = f"""
SELECT partition, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE lag > 5) AS BIGINT) AS over_5s,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative, max(lag) AS max_lag_s
FROM (SELECT partition, (epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0 AS lag
      FROM (SELECT partition, ingest_time, {q.event_time('ts')} AS event_time
            FROM (SELECT partition, ingest_time, {_str_field('timestamp')} AS ts
                  FROM signal_feed WHERE {VALID_OBJECT_SQL})))
WHERE lag IS NOT NULL GROUP BY partition
"""

_ANY_READING_KEY = " OR ".join(f"json_exists(value, '$.\"{n}\"')" for n in READING_COLUMNS)

FEED_REJECT_COUNTS_SQL = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS messages FROM (
  SELECT CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT json_valid(value) OR {_BARE_NONFINITE} THEN 'not_json'
              WHEN json_type(try_cast(value AS JSON)) <> 'OBJECT' THEN 'not_object'
              WHEN NOT ({_ANY_READING_KEY}) THEN 'no_reading_fields'
              WHEN ({q.event_time(_str_field('timestamp'))}) IS NULL THEN 'no_event_time'
              ELSE 'ok' END AS reason
  FROM signal_feed) GROUP BY reason
"""

TOPIC_INSPECT_SQL = f"""
WITH m AS (SELECT msg_key, value, topic, partition, "offset" FROM signal_feed
           UNION ALL SELECT msg_key, value, topic, partition, "offset" FROM sink_messages),
v AS (SELECT *, {VALID_OBJECT_SQL} AS ok FROM m),
o AS (SELECT *, CASE WHEN ok THEN try_cast(value AS JSON) END AS obj FROM v),
d AS (SELECT topic, partition, "offset", msg_key, ok,
             {_str_field('turbine_id', 'obj')} AS t, {_str_field('status', 'obj')} AS s,
             {_num_field('active_power_kw', v='obj')} AS power, {_num_field('wind_speed_m_s', v='obj')} AS wind,
             {_num_field('nacelle_vibration_mm_s', v='obj')} AS vibration,
             {_num_field('bearing_temp_celsius', v='obj')} AS temperature,
             {_str_field('severity', 'obj')} AS severity
      FROM o)
SELECT topic, partition, "offset", coalesce(t, msg_key, '?') AS turbine, coalesce(s, '?') AS status,
       power, wind, vibration, temperature, severity, NOT ok AS unparseable,
       coalesce(vibration > 5, false) AS high_vibration
FROM d
"""

LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH r AS (SELECT *, {q.event_time()} AS event_time FROM ({JSON_DECODE_READINGS_SQL})),
w AS (SELECT *, {q.window_start(30)} AS window_start,
             max(event_time) OVER (ORDER BY ingest_time
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
      FROM r WHERE event_time IS NOT NULL)
SELECT farm_id, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       CAST(count(*) FILTER (WHERE window_start + INTERVAL 35 SECOND <= newest) AS BIGINT) AS late_readings,
       {q.FARM_STATS_SELECT}
FROM w GROUP BY farm_id, window_start
HAVING count(*) FILTER (WHERE window_start + INTERVAL 35 SECOND <= newest) > 0
"""

ARCHIVE_LIVE_FEED_SQL = f"""
WITH decoded AS MATERIALIZED ({JSON_DECODE_READINGS_SQL})
SELECT DISTINCT upper(trim(turbine_id)) AS turbine_id, nfc_normalize(farm_id) AS farm_id, {q.event_time()} AS event_time,
       {", ".join(q.CHANNELS)}, lower(trim(status)) AS status
FROM decoded WHERE turbine_id IS NOT NULL AND {q.event_time()} IS NOT NULL
"""

# Alerts' ids, times and open orders' numbers, one row per alert and order.
OPEN_ORDERS_OF_ALERTS_SQL = f"""
WITH decoded AS MATERIALIZED ({JSON_DECODE_ALERT_FIELDS_SQL}),
a AS (SELECT *, {q.event_time()} AS event_time FROM decoded WHERE {ANOMALY_SQL})
SELECT turbine_id, event_time, work_order
FROM a JOIN (SELECT work_order, turbine_id AS unit, opened_at AT TIME ZONE 'UTC' AS opened_at,
                    closed_at AT TIME ZONE 'UTC' AS closed_at FROM maintenance_orders) o
  ON upper(trim(turbine_id)) = upper(trim(unit))
WHERE event_time IS NOT NULL AND (opened_at IS NULL OR opened_at <= event_time)
  AND (closed_at IS NULL OR closed_at > event_time)
"""
