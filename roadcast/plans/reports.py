"""Reporting jobs over readings and buckets: profiles, quality audits and congestion views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timecols import floor_ts, ts_literal, utc_date
from roadcast.operators import episodes as EP
from roadcast.operators import profiles as PR
from roadcast.operators import quality as QA
from roadcast.plans.traffic import bucket_congestion, clean, readings
from roadcast.sources import tables

PERCENTILES = {"p50": 0.5, "p85": 0.85}


def monitor_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and day: vehicles, mean speed, active and congested minutes."""
    return PR.daily_profile(bucket_congestion(spark, tables_dir))


def peak_hour_by_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and day: the busiest hour and its share of the day's traffic."""
    return PR.peak_hours(clean(spark, tables_dir))


def time_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and hour of day, pooled over all days: vehicles, days seen, mean speed."""
    return PR.time_of_day_profile(clean(spark, tables_dir))


def monitor_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of monitor ids on the topic with first/last clean reading and counts."""
    return PR.first_last_seen(readings(spark, tables_dir))


def speed_class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor: distribution of individual readings over the speed classes."""
    return PR.reading_class_histogram(clean(spark, tables_dir))


def speed_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 85th percentile speed per monitor and day."""
    rows = clean(spark, tables_dir).select("monitor_id", utc_date("ts").alias("day"), "speed")
    return PR.nearest_rank_percentiles(rows, ["monitor_id", "day"], PERCENTILES).select(
        "monitor_id", "day", "n_readings", "p50", "p85"
    )


def monitor_speed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and UTC week (Monday start): readings, exact median speed, and the change
    against the monitor's previous week with readings, to spot drifting radars."""
    from pyspark.sql import Window

    day = utc_date("ts")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    rows = clean(spark, tables_dir).select("monitor_id", week.alias("week_start"), "speed")
    med = PR.nearest_rank_percentiles(rows, ["monitor_id", "week_start"], {"p50": 0.5})
    w = Window.partitionBy("monitor_id").orderBy("week_start")
    return med.select(
        "monitor_id",
        "week_start",
        "n_readings",
        "p50",
        F.lag("week_start").over(w).alias("prev_week_start"),
        F.lag("p50").over(w).alias("prev_p50"),
    ).withColumn("p50_change", F.col("p50") - F.col("prev_p50"))


def approx_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based hourly median and 85th percentile speed per monitor."""
    rows = clean(spark, tables_dir).select("monitor_id", floor_ts("ts", 3600).alias("hour_ts"), "speed")
    return PR.approx_percentiles(rows, ["monitor_id", "hour_ts"], PERCENTILES).select(
        "monitor_id", "hour_ts", "n_readings", "p50", "p85"
    )


def approx_active_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct monitors with clean readings per hour.

    Counting per (hour, monitor) first and then per hour is exact and stays cheap:
    the intermediate table has one row per monitor and hour.
    """
    per_monitor = clean(spark, tables_dir).groupBy(floor_ts("ts", 3600).alias("hour_ts"), "monitor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_monitor.groupBy("hour_ts").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("approx_monitors")
    )


def approx_busiest_monitors(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per day, monitors carrying at least ``share`` of the day's clean readings.

    Counts per (day, monitor) are exact map-side aggregates; the day total comes from
    the same small table, so no reading is visited twice.
    """
    from pyspark.sql import Window

    per_monitor = clean(spark, tables_dir).groupBy(utc_date("ts").alias("day"), "monitor_id").agg(
        F.count(F.lit(1)).alias("approx_readings")
    )
    day_total = F.sum("approx_readings").over(Window.partitionBy("day"))
    return (
        per_monitor.withColumn("day_readings", day_total)
        .where(F.col("approx_readings") >= F.lit(share) * F.col("day_readings"))
        .select("day", "monitor_id", "approx_readings", "day_readings")
    )


def message_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad distinct records per partition, UTC hour and error code."""
    return QA.error_summary(readings(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable producer retries: distinct records with equal ts and value text."""
    return QA.duplicate_messages(tables.read_messages(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Records more than a minute behind the newest earlier record of their partition."""
    return QA.late_records(tables.read_messages(spark, tables_dir), threshold_seconds)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each partition."""
    return QA.offset_gaps(tables.read_messages(spark, tables_dir))


def monitor_activity_gaps(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str = "2026-03-02 00:00",
    end: dt.datetime | str = "2026-03-05 00:00",
    min_gap_minutes: float = 30.0,
) -> DataFrame:
    """Silences longer than ``min_gap_minutes`` between a monitor's consecutive clean readings."""
    window = (F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end))
    return QA.activity_gaps(clean(spark, tables_dir, window), start, end, min_gap_minutes)


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive congested minutes per monitor."""
    return EP.congestion_episodes(bucket_congestion(spark, tables_dir))


def network_congestion_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide count of reporting and congested monitors per minute."""
    return EP.network_timeline(bucket_congestion(spark, tables_dir))


def top_congested_monitors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` monitors with the most congested minutes."""
    return EP.top_congested(monitor_daily_profile(spark, tables_dir), k)


def speed_class_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-to-minute speed class transition counts per monitor."""
    return EP.class_transitions(bucket_congestion(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return. Tests compare each job with it.


def _readings_sql() -> str:
    from roadcast.plans.traffic import PARSE_READINGS_SQL

    return PARSE_READINGS_SQL


def _congestion_sql() -> str:
    from roadcast.plans.traffic import BUCKET_CONGESTION_SQL

    return BUCKET_CONGESTION_SQL


_CLEAN = f"clean AS (SELECT * FROM ({_readings_sql()}) WHERE error IS NULL)"
_DAY = "CAST(timezone('UTC', {0}) AS DATE)"

MONITOR_DAILY_PROFILE_SQL = f"""
WITH c AS ({_congestion_sql()})
SELECT monitor_id, {_DAY.format('bucket_ts')} AS day, sum(vehicle_count)::BIGINT AS vehicles,
       sum(speed_sum) / sum(vehicle_count) AS mean_speed, count(*)::BIGINT AS active_minutes,
       count(*) FILTER (WHERE verdict = 'congested')::BIGINT AS congested_minutes
FROM c GROUP BY ALL
"""

PEAK_HOUR_BY_MONITOR_SQL = f"""
WITH {_CLEAN},
h AS (SELECT monitor_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n FROM clean GROUP BY ALL),
d AS (SELECT *, {_DAY.format('hour_ts')} AS day,
             row_number() OVER (PARTITION BY monitor_id, {_DAY.format('hour_ts')} ORDER BY n DESC, hour_ts) AS rn,
             sum(n) OVER (PARTITION BY monitor_id, {_DAY.format('hour_ts')}) AS day_vehicles FROM h)
SELECT monitor_id, day, hour_ts AS peak_hour_ts, n::BIGINT AS peak_vehicles, day_vehicles::BIGINT AS day_vehicles,
       n / day_vehicles AS peak_share
FROM d WHERE rn = 1
"""

TIME_OF_DAY_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT monitor_id, hour(timezone('UTC', ts))::INTEGER AS hour_of_day, count(*)::BIGINT AS vehicles,
       count(DISTINCT {_DAY.format('ts')})::BIGINT AS n_days, sum(speed) / count(*) AS mean_speed
FROM clean GROUP BY ALL
"""

MONITOR_FIRST_LAST_SEEN_SQL = f"""
WITH r AS ({_readings_sql()})
SELECT monitor_id, min(ts) FILTER (WHERE error IS NULL) AS first_ts, max(ts) FILTER (WHERE error IS NULL) AS last_ts,
       count(*) FILTER (WHERE error IS NULL)::BIGINT AS n_readings, count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS n_bad
FROM r WHERE monitor_id IS NOT NULL GROUP BY monitor_id
"""

SPEED_CLASS_HISTOGRAM_SQL = f"""
WITH {_CLEAN},
c AS (SELECT monitor_id, least(speed // 10, 10)::INTEGER AS speed_class, count(*)::BIGINT AS n_readings FROM clean GROUP BY ALL)
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY monitor_id) AS share FROM c
"""

SPEED_PERCENTILES_EXACT_SQL = f"""
WITH {_CLEAN},
r AS (SELECT monitor_id, {_DAY.format('ts')} AS day, speed,
             row_number() OVER (PARTITION BY monitor_id, {_DAY.format('ts')} ORDER BY speed) AS k,
             count(*) OVER (PARTITION BY monitor_id, {_DAY.format('ts')}) AS n FROM clean)
SELECT monitor_id, day, max(n)::BIGINT AS n_readings,
       min(speed) FILTER (WHERE k = ceil(0.5 * n)) AS p50, min(speed) FILTER (WHERE k = ceil(0.85 * n)) AS p85
FROM r GROUP BY monitor_id, day
"""

MESSAGE_ERROR_SUMMARY_SQL = f"""
WITH r AS ({_readings_sql()})
SELECT partition_no, date_trunc('hour', ts) AS hour_ts, error, count(*)::BIGINT AS n_records
FROM r WHERE error IS NOT NULL GROUP BY ALL
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT topic, partition_no, msg_offset, ts, value FROM traffic_messages WHERE value IS NOT NULL)
SELECT ts, value, count(*)::BIGINT AS n_records,
       arg_min(partition_no, (partition_no, msg_offset)) AS first_partition_no,
       arg_min(msg_offset, (partition_no, msg_offset)) AS first_msg_offset
FROM rec GROUP BY ts, value HAVING count(*) >= 2
"""

LATE_READINGS_SQL = """
WITH rec AS (SELECT DISTINCT topic, partition_no, msg_offset, ts FROM traffic_messages),
h AS (SELECT *, max(ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ts FROM rec)
SELECT topic, partition_no, msg_offset, ts, high_water_ts,
       (epoch_us(high_water_ts) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM h WHERE (epoch_us(high_water_ts) - epoch_us(ts)) / 1e6 > 60
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition_no, msg_offset FROM traffic_messages),
l AS (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS prev FROM o)
SELECT topic, partition_no, prev + 1 AS gap_start, msg_offset - 1 AS gap_end, msg_offset - prev - 1 AS n_missing
FROM l WHERE msg_offset - prev > 1
"""

MONITOR_ACTIVITY_GAPS_SQL = f"""
WITH {_CLEAN},
t AS (SELECT DISTINCT monitor_id, ts FROM clean
      WHERE ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'),
l AS (SELECT *, lag(ts) OVER (PARTITION BY monitor_id ORDER BY ts) AS prev FROM t)
SELECT monitor_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 6e7 AS gap_minutes
FROM l WHERE (epoch_us(ts) - epoch_us(prev)) / 6e7 > 30
"""

CONGESTION_EPISODES_SQL = f"""
WITH c AS ({_congestion_sql()}),
g AS (SELECT *, epoch(bucket_ts)::BIGINT // 60 AS m FROM c WHERE verdict = 'congested'),
r AS (SELECT *, m - row_number() OVER (PARTITION BY monitor_id ORDER BY m) AS run FROM g)
SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) + INTERVAL 1 minute AS end_ts, count(*)::BIGINT AS minutes,
       sum(vehicle_count)::BIGINT AS vehicles, sum(speed_sum) / sum(vehicle_count) AS avg_speed
FROM r GROUP BY monitor_id, run
"""

NETWORK_CONGESTION_TIMELINE_SQL = f"""
WITH c AS ({_congestion_sql()})
SELECT bucket_ts, count(*)::BIGINT AS monitors_reporting, count(*) FILTER (WHERE verdict = 'congested')::BIGINT AS monitors_congested,
       count(*) FILTER (WHERE verdict = 'congested') / count(*) AS congested_share, sum(vehicle_count)::BIGINT AS vehicles
FROM c GROUP BY bucket_ts
"""

TOP_CONGESTED_MONITORS_SQL = f"""
WITH d AS ({MONITOR_DAILY_PROFILE_SQL}),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY congested_minutes DESC, monitor_id) AS rank,
             monitor_id, congested_minutes FROM d WHERE congested_minutes > 0)
SELECT day, rank::INTEGER AS rank, monitor_id, congested_minutes FROM r WHERE rank <= 10
"""

SPEED_CLASS_TRANSITIONS_SQL = f"""
WITH c AS ({_congestion_sql()})
SELECT a.monitor_id, a.speed_class AS from_class, b.speed_class AS to_class, count(*)::BIGINT AS n_transitions
FROM c a JOIN c b ON a.monitor_id = b.monitor_id AND b.bucket_ts = a.bucket_ts + INTERVAL 1 minute
GROUP BY ALL
"""

MONITOR_SPEED_DRIFT_SQL = f"""
WITH {_CLEAN},
r AS (SELECT monitor_id, date_trunc('week', {_DAY.format('ts')}) AS week_start, speed,
             row_number() OVER (PARTITION BY monitor_id, date_trunc('week', {_DAY.format('ts')}) ORDER BY speed) AS k,
             count(*) OVER (PARTITION BY monitor_id, date_trunc('week', {_DAY.format('ts')})) AS n FROM clean),
m AS (SELECT monitor_id, CAST(week_start AS DATE) AS week_start, max(n)::BIGINT AS n_readings,
             min(speed) FILTER (WHERE k = ceil(0.5 * n)) AS p50 FROM r GROUP BY ALL)
SELECT monitor_id, week_start, n_readings, p50,
       lag(week_start) OVER (PARTITION BY monitor_id ORDER BY week_start) AS prev_week_start,
       lag(p50) OVER (PARTITION BY monitor_id ORDER BY week_start) AS prev_p50,
       p50 - lag(p50) OVER (PARTITION BY monitor_id ORDER BY week_start) AS p50_change
FROM m
"""
