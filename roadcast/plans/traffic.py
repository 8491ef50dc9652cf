"""Jobs over the raw message topic: readings, buckets and congestion summaries.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from roadcast.operators import buckets as B
from roadcast.operators import readings as R
from roadcast.sources import tables


def readings(spark: SparkSession, tables_dir: str, ts_filter: Column | None = None) -> DataFrame:
    """Parsed distinct records with their error code (``parse_readings``).

    ``ts_filter`` restricts the raw records before parsing, so it reaches the scan.
    """
    messages = tables.read_messages(spark, tables_dir)
    if ts_filter is not None:
        messages = messages.where(ts_filter)
    return R.parse_readings(messages)


def clean(spark: SparkSession, tables_dir: str, ts_filter: Column | None = None) -> DataFrame:
    """Clean readings: records that parsed without error."""
    return R.clean_readings(readings(spark, tables_dir, ts_filter))


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record with monitor id, integer speed and one error code or null."""
    return readings(spark, tables_dir)


def bucket_speeds(spark: SparkSession, tables_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Speed sum and vehicle count per monitor per minute from clean readings."""
    return B.bucket_speeds(clean(spark, tables_dir), bucket_seconds)


def bucket_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute buckets with average speed, speed class and verdict."""
    return B.with_congestion(bucket_speeds(spark, tables_dir, 60))


def hourly_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour buckets with average speed, speed class and verdict."""
    return B.with_congestion(bucket_speeds(spark, tables_dir, 3600))


def events_hourly_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly congestion over the generic ``events`` table read as speed readings."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    events = tables.read_table(spark, tables_dir, tables.EVENTS).select("ts", "user_id", "value")
    return B.with_congestion(B.bucket_speeds(R.events_as_readings(events, tz), 3600))


def rolling_five_minute_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and average speed per monitor over 5-minute windows sliding by a minute."""
    return B.rolling_speed(bucket_speeds(spark, tables_dir, 60), 5).select(
        "monitor_id", "window_start", "speed_sum", "vehicle_count", "avg_speed"
    )


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings in the canonical wire format."""
    return R.encode_readings(readings(spark, tables_dir))




# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return. Tests compare each job with it.

PARSE_READINGS_SQL = """
WITH rec AS (
  SELECT topic, partition_no, msg_offset, any_value(ts) AS ts, any_value(value) AS value
  FROM traffic_messages GROUP BY topic, partition_no, msg_offset
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS valid FROM rec
), o AS (
  SELECT *, coalesce(json_type(valid) = 'OBJECT', false) AS is_obj FROM j
), k AS (
  SELECT *,
    json_type(CASE WHEN is_obj THEN valid END, '$.monitor_id') AS mt,
    json_extract_string(CASE WHEN is_obj THEN valid END, '$.monitor_id') AS mid,
    json_type(CASE WHEN is_obj THEN valid END, '$.speed') AS st,
    json_extract_string(CASE WHEN is_obj THEN valid END, '$.speed') AS stext
  FROM o
), e AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN mt IS NULL OR mt <> 'VARCHAR' THEN 'missing_monitor_id'
         WHEN st IS NULL OR st = 'NULL' THEN 'missing_speed'
         WHEN st NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT') OR NOT regexp_full_match(stext, '[0-9]+')
              OR TRY_CAST(stext AS HUGEINT) IS NULL OR TRY_CAST(stext AS HUGEINT) > 2147483647 THEN 'bad_speed'
    END AS error
  FROM k
)
SELECT topic, partition_no, msg_offset, ts,
       CASE WHEN is_obj AND mt = 'VARCHAR' THEN mid END AS monitor_id,
       CASE WHEN error IS NULL THEN CAST(stext AS INTEGER) END AS speed,
       error
FROM e
"""

BUCKET_SPEEDS_SQL = f"""
WITH readings AS ({PARSE_READINGS_SQL})
SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
FROM readings WHERE error IS NULL GROUP BY ALL
"""

_CONGESTION_COLUMNS = """
  speed_sum / vehicle_count AS avg_speed,
  CASE WHEN speed_sum / vehicle_count >= 0 THEN least(floor(speed_sum / vehicle_count)::BIGINT // 10, 10)::INTEGER END AS speed_class,
  CASE WHEN least(floor(speed_sum / vehicle_count)::BIGINT // 10, 10) > 3 THEN 'free'
       WHEN speed_sum / vehicle_count >= 0 THEN 'congested' END AS verdict
"""

BUCKET_CONGESTION_SQL = f"""
WITH b AS ({BUCKET_SPEEDS_SQL})
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, {_CONGESTION_COLUMNS} FROM b
"""

HOURLY_CONGESTION_SQL = f"""
WITH readings AS ({PARSE_READINGS_SQL}), b AS (
  SELECT monitor_id, date_trunc('hour', ts) AS bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
  FROM readings WHERE error IS NULL GROUP BY ALL
)
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, {_CONGESTION_COLUMNS} FROM b
"""

EVENTS_HOURLY_CONGESTION_SQL = f"""
WITH r AS (
  SELECT timezone('UTC', ts) AS ts, printf('%04d', user_id % 20 + 1) AS monitor_id, floor(value) AS f
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL AND user_id >= 0
), b AS (
  SELECT monitor_id, date_trunc('hour', ts) AS bucket_ts, sum(f::BIGINT)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
  FROM r WHERE f BETWEEN -2147483648 AND 2147483647 GROUP BY ALL
)
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, {_CONGESTION_COLUMNS} FROM b
"""

ROLLING_FIVE_MINUTE_SPEED_SQL = f"""
WITH b AS ({BUCKET_SPEEDS_SQL}), w AS (
  SELECT monitor_id, bucket_ts - k * INTERVAL 1 minute AS window_start, speed_sum, vehicle_count
  FROM b, range(0, 5) t(k)
)
SELECT monitor_id, window_start, sum(speed_sum)::BIGINT AS speed_sum, sum(vehicle_count)::BIGINT AS vehicle_count,
       sum(speed_sum) / sum(vehicle_count) AS avg_speed
FROM w GROUP BY ALL
"""

ENCODE_READINGS_SQL = f"""
WITH readings AS ({PARSE_READINGS_SQL})
SELECT topic, partition_no, msg_offset, ts,
       '{{"monitor_id":' || to_json(monitor_id) || ',"speed":"' || printf('%03d', speed) || '"}}' AS value
FROM readings WHERE error IS NULL
"""
