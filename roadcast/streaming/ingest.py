"""Streaming jobs: archive the raw topic, keep the bucket store up to date, emit final buckets.

Every job runs with a checkpoint folder, so a stopped job resumes where it left off,
and writes through idempotent sinks, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators.readings import RECORD_KEY
from roadcast.sources import bucket_store
from roadcast.sources.sinks import insert_new, offset_block, read_keyed
from roadcast.streaming.buckets import parse_stream, stream_bucket_speeds
from roadcast.streaming.live import LiveTables, add_readings, hour_part

MESSAGE_TABLE_SCHEMA = (
    "topic string, msg_offset bigint, ts timestamp, value string, partition_no int, offset_block bigint"
)
QUARANTINE_SCHEMA = (
    "topic string, msg_offset bigint, ts timestamp, monitor_id string, error string, partition_no int, offset_block bigint"
)


def _start(writer, trigger_once: bool, trigger: str):
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=trigger)
    return writer.start()


def _run(writer, trigger_once: bool, trigger: str):
    query = _start(writer, trigger_once, trigger)
    if trigger_once:
        query.awaitTermination()
    return query


def archive_messages(
    spark: SparkSession,
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger: str = "5 seconds",
):
    """Keep one row per broker record in a table partitioned by partition and offset range."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.withColumn("offset_block", offset_block())
        insert_new(spark, rows, table_path, RECORD_KEY, ["partition_no", "offset_block"], MESSAGE_TABLE_SCHEMA)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, trigger)


def read_archive(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed(spark, table_path, MESSAGE_TABLE_SCHEMA).select("topic", "partition_no", "msg_offset", "ts", "value")


def ingest_buckets(
    spark: SparkSession,
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger: str = "5 seconds",
    hourly: bool = True,
    live_path: str | None = None,
):
    """A streaming query over the topic that keeps the bucket store and the quarantine of bad records.

    Every micro-batch adds its new records' sums to a table of changes (``live_path``, beside the
    store by default) and puts the buckets that it touched into the store with their new totals.
    It reads sums, never earlier readings again. No record is too late, and a clock that runs
    days ahead affects only its own buckets; a replayed batch changes nothing. The store is
    partitioned by day and hour, so a batch rewrites only the hours it touched. Bad records go
    to a keyed quarantine table with their error code.
    """
    tables = LiveTables(spark, live_path or f"{store_path.rstrip('/')}-live")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            return
        bad = batch.where(F.col("error").isNotNull()).select(*RECORD_KEY, "ts", "monitor_id", "error")
        if not bad.isEmpty():
            bad = bad.withColumn("offset_block", offset_block())
            insert_new(spark, bad, quarantine_path, RECORD_KEY, ["partition_no", "offset_block"], QUARANTINE_SCHEMA)
        changed = add_readings(tables, batch, batch_id)
        if not changed.isEmpty():
            parts = changed.select(hour_part("bucket_ts").alias("part"))
            totals = tables.buckets.read(parts).drop("part").join(changed, ["monitor_id", "bucket_ts"], "left_semi")
            bucket_store.upsert_buckets(spark, totals, store_path, source="stream", hourly=hourly)
        batch.unpersist()

    writer = parse_stream(messages).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, trigger)


def final_buckets(
    spark: SparkSession,
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    watermark: str = "10 minutes",
    available_now: bool = True,
    trigger: str = "5 seconds",
):
    """Append mode: each bucket is written once, after the watermark passes its end.

    Readings that arrive behind the watermark are dropped. The Parquet file sink with a
    checkpoint is exactly-once.
    """
    buckets = stream_bucket_speeds(messages, watermark)
    writer = (
        buckets.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, trigger)
