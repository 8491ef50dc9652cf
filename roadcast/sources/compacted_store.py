"""Long-term bucket table: minutes at first, merged into hours and days as they age.

A table lies under ``root``. Days that change are first written whole to a folder of their own
under ``pending``, then put in place of the old ones. Until that is done, readers take these days
from there, and the next run puts them in place; so a stop at any point loses and doubles nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import average_speed, speed_class
from roadcast.functions.timecols import floor_ts, utc_date
from roadcast.sources.sinks import path_exists

COLUMNS = ["monitor_id", "bucket_ts", "bucket_minutes", "speed_sum", "vehicle_count", "active_minutes", "congested_minutes"]
SCHEMA = "monitor_id string, bucket_ts timestamp, bucket_minutes int, speed_sum bigint, vehicle_count bigint, active_minutes bigint, congested_minutes bigint, day date"
TOTALS = ["speed_sum", "vehicle_count", "active_minutes"]


def as_minutes(store: DataFrame) -> DataFrame:
    """Rows of the bucket store in the form of this table."""
    congested = F.coalesce(speed_class(average_speed()) <= config.FREE_ABOVE_CLASS, F.lit(False)).cast("long")
    return store.select(
        "monitor_id", "bucket_ts", F.lit(1).alias("bucket_minutes"), "speed_sum", "vehicle_count", F.lit(1).cast("long").alias("active_minutes"), congested.alias("congested_minutes"), utc_date("bucket_ts").alias("day")
    )


def merge_buckets(rows: DataFrame, minutes: Column) -> DataFrame:
    """Sum the buckets of each monitor into those of ``minutes`` (1, 60 or 1440, by ``day``)."""
    start = F.when(minutes == 1440, floor_ts("bucket_ts", 86_400)).when(minutes == 60, floor_ts("bucket_ts", 3_600)).otherwise(F.col("bucket_ts"))
    return rows.groupBy("monitor_id", start.alias("bucket_ts"), minutes.alias("bucket_minutes"), "day").agg(*(F.sum(c).alias(c) for c in COLUMNS[3:]))


class CompactedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table, self.pending, self.applied = spark, f"{root}/table", f"{root}/pending", f"{root}/applied"
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(path)

    def _unapplied(self) -> list[str]:
        """Folders with changes written whole but not known to be in place."""
        if not path_exists(self.spark, self.pending):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(self.pending))]
        whole = (n for n in names if path_exists(self.spark, f"{self.pending}/{n}/_SUCCESS"))
        return sorted(f"{self.pending}/{n}" for n in whole if not path_exists(self.spark, f"{self.applied}/{n}"))

    def read(self) -> DataFrame:
        """The table, with ``day``."""
        rows = self._load(self.table) if path_exists(self.spark, self.table) else self.spark.createDataFrame([], SCHEMA)
        for path in self._unapplied():
            changed = self._load(path)
            rows = rows.join(F.broadcast(changed.select("day").distinct()), "day", "left_anti").unionByName(changed)
        return rows.select(*COLUMNS, "day")

    def _apply(self, path: str) -> None:
        rows = self._load(path).hint("rebalance", "day")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.table)
        self._files.create(self._path(f"{self.applied}/{path.rsplit('/', 1)[1]}")).close()

    def compact(self, as_of: dt.datetime, minute_days: int, hour_days: int, store: DataFrame | None = None) -> int:
        """Bring each day to the length of its age at ``as_of``, a midnight; returns how many days were written.

        Days from ``as_of - minute_days`` on stay minutes, those from ``as_of - hour_days`` on become
        hours, older ones days. Days of ``store`` that are new, or whose totals have changed since
        they were taken, are taken from it. Other days are left alone. One run at a time.
        """
        for path in self._unapplied():
            self._apply(path)
        today = F.lit(as_of.date())
        wanted = F.when(F.col("day") >= F.date_sub(today, minute_days), 1).when(F.col("day") >= F.date_sub(today, hour_days), 60).otherwise(1440)
        rows = self.read()
        days = rows.groupBy("day").agg(F.min("bucket_minutes").alias("length"), *(F.sum(c).alias(c) for c in TOTALS))
        old = days.where(F.col("length") < wanted).select("day")
        if store is not None:
            fresh = as_minutes(store)
            taken = days.select("day", *(F.col(c).alias(f"old_{c}") for c in TOTALS))
            now = fresh.groupBy("day").agg(*(F.sum(c).alias(c) for c in TOTALS)).join(taken, "day", "left")
            new = now.where(" or ".join(f"not {c} <=> old_{c}" for c in TOTALS)).select("day").checkpoint()
            rows = rows.join(F.broadcast(new), "day", "left_anti").unionByName(fresh.join(F.broadcast(new), "day", "left_semi"))
            old = old.union(new).distinct()
        old = old.checkpoint()  # one row a day
        n_days = old.count()
        if n_days:
            path = f"{self.pending}/{uuid.uuid4().hex}"
            changed = merge_buckets(rows.join(F.broadcast(old), "day", "left_semi"), wanted)
            changed.hint("rebalance", "day").write.partitionBy("day").parquet(path)
            self._apply(path)
            self._files.delete(self._path(path), True)
        return n_days
