"""Data-quality reports over the raw topic: errors, retries, late records, offset gaps, silences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timecols import floor_ts, ts_literal
from roadcast.operators.ordered import previous_value, running_max_before
from roadcast.operators.readings import RECORD_KEY, distinct_records

OFFSET_BLOCK = 1 << 16


def error_summary(readings: DataFrame) -> DataFrame:
    """Bad distinct records per partition, UTC hour and error code."""
    return (
        readings.where(F.col("error").isNotNull())
        .groupBy("partition_no", floor_ts("ts", 3600).alias("hour_ts"), "error")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more distinct records with the same ts and the same value text."""
    recs = distinct_records(messages.where(F.col("value").isNotNull()))
    return (
        recs.groupBy("ts", "value")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min(F.struct("partition_no", "msg_offset")).alias("first"))
        .where(F.col("n_records") >= 2)
        .select(
            "ts",
            "value",
            "n_records",
            F.col("first.partition_no").alias("first_partition_no"),
            F.col("first.msg_offset").alias("first_msg_offset"),
        )
    )


def late_records(messages: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Records more than ``threshold_seconds`` behind the newest earlier record of their partition."""
    recs = distinct_records(messages.select(*RECORD_KEY, "ts"))
    block = F.floor(F.col("msg_offset") / F.lit(OFFSET_BLOCK))
    marked = running_max_before(recs, ["topic", "partition_no"], "msg_offset", "ts", block, "high_water_ts")
    lateness = (F.unix_micros("high_water_ts") - F.unix_micros("ts")).cast("double") / 1e6
    return (
        marked.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
        .select(*RECORD_KEY, "ts", "high_water_ts", "lateness_seconds")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between the first and last offset of each partition."""
    offs = messages.select("topic", "partition_no", "msg_offset").distinct()
    block = F.floor(F.col("msg_offset") / F.lit(OFFSET_BLOCK))
    marked = previous_value(offs, ["topic", "partition_no"], "msg_offset", block, "prev_offset")
    return marked.where(F.col("msg_offset") - F.col("prev_offset") > 1).select(
        "topic",
        "partition_no",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("msg_offset") - 1).alias("gap_end"),
        (F.col("msg_offset") - F.col("prev_offset") - 1).alias("n_missing"),
    )


def activity_gaps(
    clean: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    min_gap_minutes: float = 30.0,
) -> DataFrame:
    """Silences longer than ``min_gap_minutes`` between consecutive clean readings of a monitor."""
    times = (
        clean.where((F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end)))
        .select("monitor_id", "ts")
        .distinct()
    )
    marked = previous_value(times, ["monitor_id"], "ts", floor_ts("ts", 3600), "prev_ts")
    minutes = (F.unix_micros("ts") - F.unix_micros("prev_ts")).cast("double") / 6e7
    return (
        marked.withColumn("gap_minutes", minutes)
        .where(F.col("gap_minutes") > F.lit(float(min_gap_minutes)))
        .select("monitor_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_minutes")
    )
