"""The bucket store: minute buckets in Parquet, partitioned by UTC day.

Writes use dynamic partition overwrite, so a merge rewrites only the days it
touches and leaves every other day's files alone. Merging the same input twice
gives the same table, because values are replaced per key and never added.

A store written with ``hourly=True`` is partitioned by day and then UTC hour. Streaming
ingest uses it: a micro-batch then rewrites only the hours it touched instead of the
whole current day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timecols import utc_date, utc_hour_of_day
from roadcast.sources.sinks import path_exists
from roadcast.sources.workspace import staging_folder

STORE_SCHEMA = (
    "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint, source string, day date"
)
STORE_COLUMNS = ["monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "source", "day"]


def _partitions(hourly: bool) -> list[str]:
    return ["day", "hour"] if hourly else ["day"]


def write_days(store_rows: DataFrame, path: str, balance: bool = True, hourly: bool = False) -> None:
    """Replace the partitions present in ``store_rows``; other days (hours) stay as they are.

    With ``balance``, range partitioning on (partition, monitor_id) balances the write
    tasks and keeps each task's output to a few contiguous files per partition, however
    busy a day is. Rows read back from a store laid out that way need no second shuffle.
    """
    rows = store_rows.select(*STORE_COLUMNS)
    if hourly:
        rows = rows.withColumn("hour", utc_hour_of_day("bucket_ts"))
    parts = _partitions(hourly)
    if balance:
        rows = rows.repartitionByRange(*parts, "monitor_id")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, hourly: bool = False, keep_partitions: bool = False) -> DataFrame:
    """Read the store; ``day`` (and ``hour``) come back from the partition folders."""
    schema = STORE_SCHEMA + (", hour int" if hourly else "")
    cols = ["monitor_id", "bucket_ts", "day", "speed_sum", "vehicle_count", "source"]
    if hourly and keep_partitions:
        cols.append("hour")
    return spark.read.schema(schema).parquet(path).select(*cols)


def merge_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (monitor_id, bucket_ts) keep one row: stream beats legacy, then new beats old.

    Both inputs carry ``source``. One shuffle on the key with a map-side max.
    """
    rank = F.when(F.col("source") == "stream", 2).otherwise(0)
    tagged = old.select(*STORE_COLUMNS[:4], rank.alias("rank")).unionByName(
        new.select(*STORE_COLUMNS[:4], (rank + 1).alias("rank"))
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
            F.when(F.col("rank") >= 2, F.lit("stream")).otherwise(F.lit("legacy")).alias("source"),
        )
        .where(F.col("vehicle_count") > 0)
    )


def upsert_buckets(
    spark: SparkSession, buckets: DataFrame, path: str, source: str = "stream", hourly: bool = False
) -> None:
    """Merge new buckets into the store, replacing values per (monitor_id, bucket_ts).

    Stream buckets replace any row of their key; legacy buckets replace legacy rows
    but never a stream row. Only the touched days (or hours) are read back and
    rewritten; the semi-join on partition columns lets Spark prune the rest. The
    merged partitions are staged in a fresh folder first, because a Parquet table
    cannot be overwritten while the same job reads it.
    """
    new = buckets.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", F.lit(source).alias("source"))
    if not path_exists(spark, path):
        write_days(merge_rows(new.limit(0), new), path, hourly=hourly)
        return
    parts = _partitions(hourly)
    touched = new.select(utc_date("bucket_ts").alias("day"), utc_hour_of_day("bucket_ts").alias("hour"))
    touched = touched.select(*parts).distinct()
    old = read_store(spark, path, hourly, keep_partitions=True).join(touched, parts, "left_semi")
    with staging_folder(spark, "bucket-store-staging") as staging:
        write_days(merge_rows(old, new), staging, hourly=hourly)
        write_days(read_store(spark, staging, hourly), path, balance=False, hourly=hourly)


def scan_store(
    spark: SparkSession, path: str, monitors: DataFrame, start_micros: int, end_micros: int, hourly: bool = False
) -> DataFrame:
    """Store rows of the given monitors (``monitor_id``, optional ``pos``) in ``[start, end)``.

    The day range prunes partitions before any file is opened; the time bounds are
    pushed into the Parquet scan; the monitor list is a size-checked broadcast.
    """
    from roadcast.sources.sizing import bounded_broadcast

    lo = F.timestamp_micros(F.lit(start_micros))
    hi = F.timestamp_micros(F.lit(end_micros))
    rows = read_store(spark, path, hourly).where(
        (F.col("day") >= utc_date(lo)) & (F.col("day") <= utc_date(hi)) & (F.col("bucket_ts") >= lo) & (F.col("bucket_ts") < hi)
    )
    return rows.join(bounded_broadcast(monitors), "monitor_id", "inner")
