"""Publishing canonical messages to a topic or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.sources.sinks import insert_new, offset_block, read_keyed

PUBLISHED_SCHEMA = (
    "source_topic string, source_msg_offset bigint, ts timestamp, value string, "
    "source_partition_no int, offset_block bigint"
)
SOURCE_KEY = ["source_topic", "source_partition_no", "source_msg_offset"]


def publish_messages(
    spark: SparkSession, encoded: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Publish encoded readings (topic, partition_no, msg_offset, ts, value) without a key.

    A folder target keeps exactly one message per source record: rows already
    published are skipped, so rerunning a publish adds nothing. ``fmt="kafka"`` sends
    the values to the topic named in ``options``; Kafka itself deduplicates nothing,
    so reruns there rely on the caller's offsets.
    """
    rows = encoded.select(
        F.col("topic").alias("source_topic"),
        F.col("partition_no").alias("source_partition_no"),
        F.col("msg_offset").alias("source_msg_offset"),
        "ts",
        "value",
    )
    if fmt == "kafka":
        rows.select("value").write.format("kafka").options(**(options or {})).option("topic", target).save()
        return
    rows = rows.withColumn("offset_block", offset_block("source_msg_offset"))
    insert_new(spark, rows, target, SOURCE_KEY, ["source_partition_no", "offset_block"], PUBLISHED_SCHEMA)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed(spark, target, PUBLISHED_SCHEMA).select(
        "source_topic", "source_partition_no", "source_msg_offset", "ts", "value"
    )
