"""Per-monitor time buckets of vehicle speeds and their congestion summary.

A bucket stores the mergeable pair (speed_sum, vehicle_count), never the average,
so partial aggregates combine map-side and streaming updates replace values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import average_speed, speed_class, verdict
from roadcast.functions.timecols import add_minutes, floor_ts
from roadcast.operators.readings import RECORD_KEY


def bucket_speeds(readings: DataFrame, bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Sum speeds and count vehicles per monitor and epoch-aligned bucket.

    ``readings`` holds clean readings (``ts``, ``monitor_id``, ``speed``). The key
    includes the bucket, so a busy monitor spreads over many reducers.
    """
    return readings.groupBy(
        "monitor_id", floor_ts("ts", bucket_seconds).alias("bucket_ts")
    ).agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"),
        F.count(F.lit(1)).alias("vehicle_count"),
    )


def record_buckets(parsed: DataFrame, bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """The same buckets from parsed messages in which a record may come more than once; it counts once.

    Copies of a record carry the same time and text, so they meet in their bucket: one shuffle,
    by bucket, serves both to drop them and to sum up. Bad messages have no speed and are left
    out after that, since Spark would parse every text twice for a filter in front of it.
    """
    rows = parsed.select("monitor_id", floor_ts("ts", bucket_seconds).alias("bucket_ts"), *RECORD_KEY, "speed")
    once = rows.repartition("monitor_id", "bucket_ts").groupBy("monitor_id", "bucket_ts", *RECORD_KEY).agg(F.max("speed").alias("speed"))
    return once.where(F.col("speed").isNotNull()).groupBy("monitor_id", "bucket_ts").agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"),
        F.count(F.lit(1)).alias("vehicle_count"),
    )


def drop_empty_buckets(buckets: DataFrame) -> DataFrame:
    """Buckets that saw at least one vehicle."""
    return buckets.where(F.col("vehicle_count") > 0)


def with_congestion(
    buckets: DataFrame,
    class_width: int = config.CLASS_WIDTH,
    max_class: int = config.MAX_CLASS,
    free_above: int = config.FREE_ABOVE_CLASS,
) -> DataFrame:
    """Add ``avg_speed``, ``speed_class`` and ``verdict`` to buckets."""
    avg = average_speed()
    cls = speed_class(avg, class_width, max_class)
    return buckets.select(
        "*",
        avg.alias("avg_speed"),
        cls.alias("speed_class"),
    ).withColumn("verdict", verdict(F.col("speed_class"), free_above))


def rolling_speed(minute_buckets: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Windows of ``window_minutes`` sliding by one minute, from one-minute buckets.

    Each minute bucket feeds the ``window_minutes`` windows that contain it. Working
    from buckets instead of raw readings keeps the expansion as small as the
    bucket table.
    """
    offsets = F.sequence(F.lit(0), F.lit(window_minutes - 1))
    expanded = minute_buckets.select(
        "monitor_id", "bucket_ts", "speed_sum", "vehicle_count", F.explode(offsets).alias("k")
    ).withColumn("window_start", add_minutes("bucket_ts", -F.col("k")))
    return (
        expanded.groupBy("monitor_id", "window_start")
        .agg(F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"))
        .withColumn("avg_speed", average_speed())
    )
