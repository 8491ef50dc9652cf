"""Congestion over time: episodes, transitions and the city-wide timeline.

Windows here are partitioned by monitor over minute buckets, so a partition holds
at most one row per minute of history, whatever the message volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.timecols import add_minutes, minute_index, minute_ts


def congestion_episodes(congestion: DataFrame) -> DataFrame:
    """Maximal runs of consecutive congested minutes per monitor.

    Gaps and islands: among congested buckets, minute index minus row number is
    constant along a run of consecutive minutes and changes at every break.
    """
    cong = congestion.where(F.col("verdict") == "congested").select(
        "monitor_id", "bucket_ts", "speed_sum", "vehicle_count", minute_index("bucket_ts").alias("m")
    )
    run = F.col("m") - F.row_number().over(Window.partitionBy("monitor_id").orderBy("m"))
    return (
        cong.withColumn("run", run)
        .groupBy("monitor_id", "run")
        .agg(
            F.min("m").alias("first_m"),
            F.max("m").alias("last_m"),
            F.count(F.lit(1)).alias("minutes"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("speed_sum").alias("speed_sum"),
        )
        .select(
            "monitor_id",
            minute_ts(F.col("first_m")).alias("start_ts"),
            minute_ts(F.col("last_m") + 1).alias("end_ts"),
            "minutes",
            "vehicles",
            (F.col("speed_sum").cast("double") / F.col("vehicles").cast("double")).alias("avg_speed"),
        )
    )


def class_transitions(congestion: DataFrame) -> DataFrame:
    """Counts of (class at minute m, class at m + 1) per monitor, for consecutive buckets.

    Each bucket is sent to its own minute and, as a predecessor, to the next one;
    grouping by (monitor, minute) pairs them with groups of at most two rows.
    """
    me = congestion.select("monitor_id", "bucket_ts", F.lit(None).cast("int").alias("from_class"), F.col("speed_class").alias("to_class"))
    nxt = congestion.select(
        "monitor_id", add_minutes("bucket_ts", 1).alias("bucket_ts"), F.col("speed_class").alias("from_class"), F.lit(None).cast("int").alias("to_class")
    )
    pairs = me.unionByName(nxt).groupBy("monitor_id", "bucket_ts").agg(
        F.max("from_class").alias("from_class"),
        F.max("to_class").alias("to_class"),
        F.count("from_class").alias("has_from"),
        F.count("to_class").alias("has_to"),
    )
    return (
        pairs.where((F.col("has_from") > 0) & (F.col("has_to") > 0))
        .groupBy("monitor_id", "from_class", "to_class")
        .agg(F.count(F.lit(1)).alias("n_transitions"))
    )


def network_timeline(congestion: DataFrame) -> DataFrame:
    """Per minute: monitors reporting, monitors congested, their share and vehicles seen."""
    return congestion.groupBy("bucket_ts").agg(
        F.count(F.lit(1)).alias("monitors_reporting"),
        F.sum((F.col("verdict") == "congested").cast("long")).alias("monitors_congested"),
        F.sum("vehicle_count").alias("vehicles"),
    ).select(
        "bucket_ts",
        "monitors_reporting",
        "monitors_congested",
        (F.col("monitors_congested").cast("double") / F.col("monitors_reporting").cast("double")).alias("congested_share"),
        "vehicles",
    )


def top_congested(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` monitors with the most congested minutes (ties by monitor id)."""
    w = Window.partitionBy("day").orderBy(F.col("congested_minutes").desc(), F.col("monitor_id").asc())
    return (
        daily.where(F.col("congested_minutes") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "monitor_id", "congested_minutes")
    )
