"""The old per-minute hash store: import, quarantine, merge with stream buckets, export.

The old store kept one hash per day and monitor (key ``yyyyMMdd_<monitor_id>``),
one field per minute (``HHmm``) and the value ``<speed_sum>_<vehicle_count>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timecols import utc_date, utc_minute_of_day

# Reasons a dump row cannot be read as a bucket, in the order they are checked.
BAD_KEY = "bad_key"
BAD_FIELD = "bad_field"
BAD_VALUE = "bad_value"

# Where a store row's values come from.
SOURCE_LEGACY = "legacy"
SOURCE_STREAM = "stream"


def _parsed_kv(kv: DataFrame) -> DataFrame:
    key_ok = F.col("key").rlike(r"(?s)^[0-9]{8}_.+$")
    day = F.try_to_date(F.substring("key", 1, 8), "yyyyMMdd")
    hh = F.substring("field", 1, 2).try_cast("int")
    mm = F.substring("field", 3, 2).try_cast("int")
    field_ok = F.col("field").rlike(r"^[0-9]{4}\z") & (hh <= 23) & (mm <= 59)
    value_ok = F.col("value").rlike(r"^[0-9]+_[0-9]+\z")
    speed_sum = F.split("value", "_").getItem(0).try_cast("long")
    vehicle_count = F.split("value", "_").getItem(1).try_cast("long")
    reason: Column = (
        F.when(~key_ok | day.isNull(), F.lit(BAD_KEY))
        .when(~field_ok | hh.isNull() | mm.isNull(), F.lit(BAD_FIELD))
        .when(~value_ok | speed_sum.isNull() | vehicle_count.isNull(), F.lit(BAD_VALUE))
    )
    bucket_ts = F.timestamp_seconds(
        F.unix_date(day).cast("long") * 86400 + hh.cast("long") * 3600 + mm.cast("long") * 60
    )
    return kv.select(
        "*",
        reason.alias("reason"),
        F.substring("key", 10, 1 << 30).alias("monitor_id"),
        bucket_ts.alias("bucket_ts"),
        speed_sum.alias("speed_sum"),
        vehicle_count.alias("vehicle_count"),
    )


def legacy_rejects(kv: DataFrame) -> DataFrame:
    """Dump rows that cannot be read as a bucket, with the first failing reason."""
    return (
        _parsed_kv(kv)
        .where(F.col("reason").isNotNull())
        .groupBy("key", "field", "value", "dumped_at", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("key", "field", "value", "dumped_at", "reason", "n_rows")
    )


def _latest_per_bucket(kv: DataFrame) -> DataFrame:
    """Latest snapshot per (monitor_id, bucket_ts); ties go to the larger count, then sum."""
    best = F.max(F.struct("dumped_at", "vehicle_count", "speed_sum")).alias("best")
    return (
        _parsed_kv(kv)
        .where(F.col("reason").isNull())
        .groupBy("monitor_id", "bucket_ts")
        .agg(best)
        .select(
            "monitor_id",
            "bucket_ts",
            F.col("best.speed_sum").alias("speed_sum"),
            F.col("best.vehicle_count").alias("vehicle_count"),
            F.col("best.dumped_at").alias("dumped_at"),
        )
    )


def import_legacy_buckets(kv: DataFrame) -> DataFrame:
    """Typed minute buckets from the dump: latest snapshot per bucket, empty buckets dropped."""
    return (
        _latest_per_bucket(kv)
        .where(F.col("vehicle_count") > 0)
        .select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count")
    )


def legacy_empty_buckets(kv: DataFrame) -> DataFrame:
    """Buckets whose kept snapshot is ``0_0``-like (no vehicles); the import drops them."""
    return _latest_per_bucket(kv).where(F.col("vehicle_count") == 0)


def merge_bucket_history(legacy: DataFrame, stream: DataFrame) -> DataFrame:
    """Union of legacy and stream buckets; the stream row wins whole where both exist.

    One shuffle on (monitor_id, bucket_ts): each side is unique per key, and the
    winner is the row with the greater rank (stream over legacy), picked with
    partial aggregation.
    """
    tagged = legacy.select(
        "monitor_id", "bucket_ts", "speed_sum", "vehicle_count", F.lit(0).alias("rank")
    ).unionByName(
        stream.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", F.lit(1).alias("rank"))
    )
    # max_by over primitive columns keeps this a hash aggregate (a struct max would sort).
    return (
        tagged.groupBy("monitor_id", "bucket_ts")
        .agg(
            F.max("rank").alias("rank"),
            F.max_by("speed_sum", "rank").alias("speed_sum"),
            F.max_by("vehicle_count", "rank").alias("vehicle_count"),
        )
        .select(
            "monitor_id",
            "bucket_ts",
            utc_date("bucket_ts").alias("day"),
            "speed_sum",
            "vehicle_count",
            F.when(F.col("rank") == 1, F.lit(SOURCE_STREAM)).otherwise(F.lit(SOURCE_LEGACY)).alias("source"),
        )
        .where(F.col("vehicle_count") > 0)
    )


def to_kv_layout(store: DataFrame) -> DataFrame:
    """The bucket store in the old key/field/value layout."""
    minute = utc_minute_of_day("bucket_ts")
    return store.select(
        F.concat(F.date_format(utc_date("bucket_ts"), "yyyyMMdd"), F.lit("_"), F.col("monitor_id")).alias("key"),
        F.format_string("%02d%02d", F.floor(minute / 60).cast("int"), F.pmod(minute, F.lit(60))).alias("field"),
        F.concat_ws("_", F.col("speed_sum").cast("string"), F.col("vehicle_count").cast("string")).alias("value"),
    )
