"""Raw broker records to typed speed readings, and back to the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.messages import encode_message, parse_messages

RECORD_KEY = ["topic", "partition_no", "msg_offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record (topic, partition_no, msg_offset).

    Records with the same key are copies from overlapping exports, so any copy
    stands for the record. ``ts`` joins the deduplication key (copies share it), which
    lets filters on time pass below the shuffle down to the Parquet scan, while
    filters on parsed columns (such as ``error``) stay above it and never drag the
    JSON parse into the scan filter. ``dropDuplicates`` aggregates map-side first, so
    a hot group of copies shrinks to one row per map task before the shuffle.
    """
    return messages.dropDuplicates([*RECORD_KEY, "ts"])


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse every distinct record into ``monitor_id``, ``speed`` and an ``error`` code.

    The parse is a narrow projection; deduplication runs after it so the shuffle
    carries small typed columns rather than the raw message text.
    """
    parsed = parse_messages(messages.select("topic", "partition_no", "msg_offset", "ts", "value")).drop("value")
    return distinct_records(parsed)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings without a parse error."""
    return readings.where(F.col("error").isNull())


def encode_readings(readings: DataFrame) -> DataFrame:
    """Clean readings re-encoded in the canonical wire format, one row per record."""
    return clean_readings(readings).select(
        "topic",
        "partition_no",
        "msg_offset",
        "ts",
        encode_message(F.col("monitor_id"), F.col("speed")).alias("value"),
    )


def events_as_readings(events: DataFrame, session_time_zone: str) -> DataFrame:
    """Read the generic ``events`` table as speed readings.

    ``ts`` (a wall-clock time without zone) is read as UTC; ``monitor_id`` is
    ``user_id mod 20 + 1`` zero padded to 4 digits; ``speed`` is ``value`` rounded
    down. Rows with a null field, a negative ``user_id`` or a speed outside int are
    skipped.
    """
    ts = F.convert_timezone(F.lit("UTC"), F.lit(session_time_zone), F.col("ts").cast("timestamp_ntz")).cast("timestamp")
    floored = F.floor(F.col("value"))
    speed = F.when(
        (floored >= F.lit(-2147483648)) & (floored <= F.lit(2147483647)), floored.cast("int")
    )
    return (
        events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull())
        .where((F.col("user_id") >= 0) & ~F.isnan("value"))
        .select(
            ts.alias("ts"),
            F.format_string("%04d", F.pmod(F.col("user_id"), F.lit(20)) + 1).alias("monitor_id"),
            speed.alias("speed"),
        )
        .where(F.col("speed").isNotNull())
    )
