"""Readers for the input tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Readers only
declare the read; Catalyst prunes columns and pushes filters into the scan, so a
job that selects two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "traffic_messages"
LEGACY_HASH = "legacy_speed_hash"
RELATIONS = "monitor_relations"
REQUESTS = "prediction_requests"
REGISTRY = "model_registry"
WEIGHTS = "model_weights"
NESTED_DOCS = "nested_json_docs"
EVENTS = "events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw broker records: topic, partition_no, msg_offset, ts, value."""
    return read_table(spark, tables_dir, MESSAGES).select("topic", "partition_no", "msg_offset", "ts", "value")
