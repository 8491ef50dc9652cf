"""Slowdowns that the time of day doesn't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.speed import average_speed
from roadcast.functions.timecols import minute_index, minute_ts

MINUTES_PER_DAY = 1440


def usual_speeds(store: DataFrame, history_days: int = 7) -> DataFrame:
    """Per monitor, day and hour of day: the mean speed in that hour over the ``history_days`` days before.

    Minutes are summed up by day first, so the moving window runs over one row per day.
    Columns: monitor_id, day (days since 1970), hour, usual_speed; null without earlier rows.
    """
    m = minute_index("bucket_ts")
    daily = store.groupBy("monitor_id", F.floor(m / MINUTES_PER_DAY).alias("day"), F.floor(F.pmod(m, F.lit(MINUTES_PER_DAY)) / 60).alias("hour")).agg(
        F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count")
    )
    before = Window.partitionBy("monitor_id", "hour").orderBy("day").rangeBetween(-history_days, -1)
    usual = F.sum("speed_sum").over(before).cast("double") / F.sum("vehicle_count").over(before).cast("double")
    return daily.select("monitor_id", "day", "hour", usual.alias("usual_speed"))


def unusual_slowdowns(store: DataFrame, history_days: int = 7, min_minutes: int = 3, share: float = 0.5) -> DataFrame:
    """Runs of at least ``min_minutes`` consecutive minutes below ``share`` of a monitor's usual speed."""
    m = minute_index("bucket_ts")
    rows = store.select(
        "monitor_id", m.alias("m"), "speed_sum", "vehicle_count", F.floor(m / MINUTES_PER_DAY).alias("day"), F.floor(F.pmod(m, F.lit(MINUTES_PER_DAY)) / 60).alias("hour")
    )
    rows = rows.join(usual_speeds(store, history_days), ["monitor_id", "day", "hour"]).where(average_speed() < F.col("usual_speed") * share)
    run = F.col("m") - F.row_number().over(Window.partitionBy("monitor_id").orderBy("m"))
    runs = rows.withColumn("run", run).groupBy("monitor_id", "run").agg(
        F.min("m").alias("first"),
        F.count(F.lit(1)).alias("minutes"),
        F.sum("vehicle_count").alias("vehicles"),
        F.sum("speed_sum").alias("speed_sum"),
        F.min_by("usual_speed", "m").alias("usual_speed"),
    )
    return runs.where(F.col("minutes") >= min_minutes).select(
        "monitor_id",
        minute_ts(F.col("first")).alias("start_ts"),
        minute_ts(F.col("first") + F.col("minutes")).alias("end_ts"),
        "minutes",
        "vehicles",
        (F.col("speed_sum").cast("double") / F.col("vehicles").cast("double")).alias("avg_speed"),
        "usual_speed",
    )
