"""Forecast requests: parse request times and expand target-less requests to every target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timecols import floor_ts, parse_utc_text
from roadcast.sources.sizing import bounded_broadcast

BAD_TIME = "bad_time"
REQUEST_PATTERN = "yyyy-MM-dd HH:mm:ss"
TARGETS_PER_BLOCK = 1_000


def parse_prediction_requests(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Parse ``requested_at`` and expand requests with a null target to every accepted target.

    A time parses when, trimmed of spaces, it is exactly ``yyyy-MM-dd HH:mm:ss`` with
    a real date and time (UTC); otherwise ``error`` is ``bad_time``. A request naming
    a target keeps it as written. A target-less request with a good time yields one
    row per accepted target; with a bad time, one row with a null target.
    Columns: request_id, target_id, request_ts, request_minute, error.
    """
    text = F.trim(F.col("requested_at"))
    parsed = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        parse_utc_text(text, REQUEST_PATTERN),
    )
    reqs = requests.select(
        "request_id",
        F.col("target_id").alias("given_target"),
        parsed.alias("request_ts"),
    )
    # Requests for every target meet the targets block by block.
    targets = edges.select("target_id").distinct()
    blocks = 1 + targets.count() // TARGETS_PER_BLOCK
    targets = targets.withColumn("block", F.pmod(F.xxhash64("target_id"), F.lit(blocks)))
    is_open = F.col("given_target").isNull() & F.col("request_ts").isNotNull()
    every = reqs.where(is_open).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    every = every.join(bounded_broadcast(targets), "block").select("request_id", "target_id", "request_ts")
    expanded = reqs.where(~is_open).select("request_id", F.col("given_target").alias("target_id"), "request_ts").union(every)
    return expanded.select(
        "request_id",
        "target_id",
        "request_ts",
        floor_ts("request_ts", 60).alias("request_minute"),
        F.when(F.col("request_ts").isNull(), F.lit(BAD_TIME)).alias("error"),
    )
