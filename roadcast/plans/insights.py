"""Jobs that look across monitors and days: whole jams, unusual slowdowns, neighbour lists, wrong clocks.

Each job takes ``(spark, tables_dir)``. Those that read the bucket store build it first, unless
``store_path`` names a stored one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timecols import floor_ts
from roadcast.operators import jams, neighbours, slowdowns
from roadcast.operators.clocks import repair_times
from roadcast.plans import store as ST
from roadcast.plans import traffic
from roadcast.sources.workspace import fresh_path


def spreading_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jams followed across related monitors: start, end, monitors, buckets, vehicles and peak extent."""
    return jams.spreading_jams(traffic.bucket_congestion(spark, tables_dir), ST.edges(spark, tables_dir))


def repair_clock_faults(
    spark: SparkSession,
    tables_dir: str,
    reach: int = 50,
    max_error: dt.timedelta = dt.timedelta(days=1),
    report_path: str | None = None,
) -> DataFrame:
    """Minute buckets with the times of wrong clocks replaced by those of neighbouring records.

    Every repaired record is written to ``report_path`` (a new folder of the work folder by
    default) with its old and new time.
    """
    path = fresh_path(spark, "repaired-readings")
    repair_times(traffic.readings(spark, tables_dir), reach, max_error).write.parquet(path)
    repaired = spark.read.parquet(path)
    faults = repaired.where(F.col("sent_ts").isNotNull())
    faults = faults.select("topic", "partition_no", "msg_offset", "monitor_id", "sent_ts", F.col("ts").alias("repaired_ts"))
    faults.write.mode("overwrite").parquet(report_path or fresh_path(spark, "clock-faults"))
    return repaired.where(F.col("error").isNull()).groupBy("monitor_id", floor_ts("ts", 60).alias("bucket_ts")).agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"),
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count("sent_ts").alias("n_repaired"),
    )


def unusual_slowdowns(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Stretches in which a monitor's traffic runs at less than half its usual speed for that hour."""
    return slowdowns.unusual_slowdowns(ST.stored_buckets(spark, tables_dir, store_path))


def suggest_neighbour_lists(
    spark: SparkSession, tables_dir: str, store_path: str | None = None, relations_path: str | None = None
) -> DataFrame:
    """The monitors whose earlier speed best tracks each target's speed.

    The proposed lists are also written to ``relations_path`` (a new folder of the work folder by
    default) in the form of the neighbour configuration.
    """
    targets = ST.relations_table(spark, tables_dir).select("target_id").distinct()
    path = fresh_path(spark, "suggested-neighbours")
    neighbours.suggest_neighbours(ST.stored_buckets(spark, tables_dir, store_path), targets).write.parquet(path)
    suggested = spark.read.parquet(path)
    neighbours.as_relations(suggested).write.mode("overwrite").parquet(relations_path or fresh_path(spark, "suggested-relations"))
    return suggested


# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return. Tests compare each job with it.

REPAIRED_RECORDS_SQL = f"""
WITH r AS ({traffic.PARSE_READINGS_SQL}), w AS (
  SELECT *, list(ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset
                           ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING EXCLUDE CURRENT ROW) AS near
  FROM r
), e AS (
  SELECT *, list_sort(near)[(len(near) + 1) // 2] AS expected FROM w
), f AS (
  SELECT *, coalesce(abs(epoch_us(ts) - epoch_us(expected)) > 86400000000, false) AS faulty FROM e
)
SELECT *, CASE WHEN faulty THEN expected ELSE ts END AS repaired_ts FROM f
"""

REPAIR_CLOCK_FAULTS_SQL = f"""
SELECT monitor_id, date_trunc('minute', repaired_ts) AS bucket_ts,
       sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count, count(*) FILTER (faulty)::BIGINT AS n_repaired
FROM ({REPAIRED_RECORDS_SQL}) WHERE error IS NULL GROUP BY ALL
"""

UNUSUAL_SLOWDOWNS_SQL = f"""
WITH m AS (
  SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, day, hour(timezone('UTC', bucket_ts)) AS h
  FROM ({ST.MERGE_BUCKET_HISTORY_SQL})
), d AS (
  SELECT monitor_id, day, h, sum(speed_sum) AS s, sum(vehicle_count) AS v FROM m GROUP BY ALL
), u AS (
  SELECT m.monitor_id, m.day, m.h, sum(p.s)::DOUBLE / sum(p.v)::DOUBLE AS usual
  FROM d m JOIN d p ON m.monitor_id = p.monitor_id AND m.h = p.h AND p.day BETWEEN m.day - 7 AND m.day - 1 GROUP BY ALL
), slow AS (
  SELECT m.*, u.usual, epoch_us(bucket_ts) // 60000000 AS k FROM m JOIN u USING (monitor_id, day, h)
  WHERE m.speed_sum::DOUBLE / m.vehicle_count < u.usual / 2
), runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY monitor_id ORDER BY k) AS run FROM slow
)
SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) + INTERVAL 1 MINUTE AS end_ts, count(*)::BIGINT AS minutes,
       sum(vehicle_count)::BIGINT AS vehicles, sum(speed_sum)::DOUBLE / sum(vehicle_count)::DOUBLE AS avg_speed,
       arg_min(usual, k) AS usual_speed
FROM runs GROUP BY monitor_id, run HAVING count(*) >= 3
"""

SUGGEST_NEIGHBOUR_LISTS_SQL = f"""
WITH m AS (
  SELECT monitor_id, epoch_us(bucket_ts) // 60000000 AS k, speed_sum::DOUBLE / vehicle_count AS avg
  FROM ({ST.MERGE_BUCKET_HISTORY_SQL})
), t AS (
  SELECT target_id, k, avg, count(*) OVER (PARTITION BY target_id) AS n_rows
  FROM (SELECT DISTINCT target_id FROM monitor_relations) JOIN m ON monitor_id = target_id
), c AS (
  SELECT t.target_id, m.monitor_id, lag::INTEGER AS lag, count(*)::BIGINT AS n_pairs, any_value(n_rows) AS n_rows,
         CASE WHEN min(t.avg) < max(t.avg) AND min(m.avg) < max(m.avg) THEN round(corr(t.avg, m.avg), 6) END AS correlation
  FROM t, range(1, 4) l(lag) JOIN m ON m.k = t.k - lag AND m.monitor_id <> t.target_id GROUP BY ALL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, monitor_id ORDER BY correlation DESC, lag) AS r
  FROM c WHERE correlation IS NOT NULL AND n_pairs >= 30 AND n_pairs / n_rows >= 0.1
), p AS (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY correlation DESC, monitor_id)::INTEGER AS place FROM b WHERE r = 1
)
SELECT target_id, place, monitor_id, lag, n_pairs, correlation FROM p WHERE place <= 4
"""
