"""Per-monitor traffic profiles and speed distributions.

Every report aggregates map-side first (per monitor and time unit) so a busy
monitor never becomes one oversized group; percentiles are computed from speed
histograms, whose size is bounded by the number of distinct speeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.timecols import floor_ts, utc_date, utc_hour_of_day


def daily_profile(congestion: DataFrame) -> DataFrame:
    """Per monitor and UTC day: vehicles, mean speed, active and congested minutes."""
    return congestion.groupBy("monitor_id", utc_date("bucket_ts").alias("day")).agg(
        F.sum("vehicle_count").alias("vehicles"),
        (F.sum("speed_sum").cast("double") / F.sum("vehicle_count").cast("double")).alias("mean_speed"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.sum((F.col("verdict") == "congested").cast("long")).alias("congested_minutes"),
    )


def peak_hours(clean: DataFrame) -> DataFrame:
    """Per monitor and UTC day: the busiest hour (earliest on ties) and its share of the day."""
    hourly = clean.groupBy("monitor_id", floor_ts("ts", 3600).alias("hour_ts")).agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.unix_micros("hour_ts")).alias("neg"))).alias("best")
    return (
        hourly.groupBy("monitor_id", utc_date("hour_ts").alias("day"))
        .agg(best, F.sum("n").alias("day_vehicles"))
        .select(
            "monitor_id",
            "day",
            F.timestamp_micros(-F.col("best.neg")).alias("peak_hour_ts"),
            F.col("best.n").alias("peak_vehicles"),
            "day_vehicles",
            (F.col("best.n").cast("double") / F.col("day_vehicles").cast("double")).alias("peak_share"),
        )
    )


def time_of_day_profile(clean: DataFrame) -> DataFrame:
    """Per monitor and UTC hour of day, pooled over days: vehicles, days seen and mean speed."""
    per_day = clean.groupBy("monitor_id", utc_hour_of_day("ts").alias("hour_of_day"), utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("speed").cast("long")).alias("s")
    )
    return per_day.groupBy("monitor_id", "hour_of_day").agg(
        F.sum("n").alias("vehicles"),
        F.count(F.lit(1)).alias("n_days"),
        (F.sum("s").cast("double") / F.sum("n").cast("double")).alias("mean_speed"),
    )


def first_last_seen(readings: DataFrame) -> DataFrame:
    """Per monitor id named by a record: first and last clean reading, clean and bad counts."""
    ok = F.col("error").isNull()
    return (
        readings.where(F.col("monitor_id").isNotNull())
        .groupBy("monitor_id")
        .agg(
            F.min(F.when(ok, F.col("ts"))).alias("first_ts"),
            F.max(F.when(ok, F.col("ts"))).alias("last_ts"),
            F.sum(ok.cast("long")).alias("n_readings"),
            F.sum((~ok).cast("long")).alias("n_bad"),
        )
    )


def reading_class_histogram(clean: DataFrame) -> DataFrame:
    """Per monitor: count and share of individual readings in each speed class."""
    cls = F.least(F.floor(F.col("speed") / F.lit(config.CLASS_WIDTH)), F.lit(config.MAX_CLASS)).cast("int")
    counts = clean.groupBy("monitor_id", cls.alias("speed_class")).agg(F.count(F.lit(1)).alias("n_readings"))
    total = F.sum("n_readings").over(Window.partitionBy("monitor_id"))
    return counts.withColumn("share", F.col("n_readings").cast("double") / total.cast("double"))


def nearest_rank_percentiles(rows: DataFrame, keys: list[str], fractions: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of ``speed`` per group of ``keys``.

    The p-th percentile is the speed at 1-based rank ``ceil(p * n)``. Readings are
    first counted per (group, speed), so the window that accumulates ranks sees one
    row per distinct speed instead of one per reading.
    """
    hist = rows.groupBy(*keys, "speed").agg(F.count(F.lit(1)).alias("c"))
    cum_w = Window.partitionBy(*keys).orderBy("speed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("cum", F.sum("c").over(cum_w)).withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    aggs = [F.max("n").alias("n_readings")]
    for name, p in fractions.items():
        rank = F.ceil(F.col("n") * F.lit(p))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("speed"))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def approx_percentiles(rows: DataFrame, keys: list[str], fractions: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles of ``speed`` per group (rank error about n / accuracy).

    ``percentile_approx`` merges fixed-size quantile sketches map-side, so memory per
    group stays bounded however many readings a group holds.
    """
    names = list(fractions)
    probs = F.array(*[F.lit(fractions[n]) for n in names])
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_readings"), F.percentile_approx("speed", probs, accuracy).alias("_q")
    )
    return agg.select(*keys, "n_readings", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])
