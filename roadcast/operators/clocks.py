"""Readings from monitors with wrong clocks, set right by their neighbours in the topic.

A partition keeps records in the order in which they arrived, so the median time of the records
around one tells when it was sent. Records are numbered through without a sort of the whole
partition, cut into blocks that overlap by the median's reach, and each block is worked on alone.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets that are numbered together, and records of a block without its overlaps.
NUMBERED, BLOCK = 100_000, 20_000

PARTITION = ["topic", "partition_no"]


def numbered_records(records: DataFrame) -> DataFrame:
    """Add ``place``: each record's number in the offset order of its partition, from 0."""
    records = records.withColumn("range", F.floor(F.col("msg_offset") / NUMBERED))
    counts = records.groupBy(*PARTITION, "range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(*PARTITION).orderBy("range")) - F.col("n")
    inner = F.row_number().over(Window.partitionBy(*PARTITION, "range").orderBy("msg_offset"))
    placed = records.withColumn("inner", inner).join(counts.select(*PARTITION, "range", before.alias("before")), [*PARTITION, "range"])
    return placed.withColumn("place", F.col("before") + F.col("inner") - 1).drop("range", "inner", "before")


def expected_times(times: np.ndarray, reach: int) -> np.ndarray:
    """For each time the median of up to ``reach`` ones before and after it, the lower one of two; -1 if there is none."""
    n, width = len(times), 2 * reach + 1
    expected = np.full(n, -1, np.int64)
    if n >= width:
        # With the time itself among 2 * reach + 1, the middle of the others is next to the overall middle.
        windows = np.partition(np.lib.stride_tricks.sliding_window_view(times, width), (reach - 1, reach), axis=1)
        low, middle = windows[:, reach - 1], windows[:, reach]
        expected[reach : n - reach] = np.where(times[reach : n - reach] <= low, middle, low)
    for k in [*range(min(reach, n)), *range(max(reach, n - reach), n)] if n >= width else range(n):
        others = np.sort(np.concatenate((times[max(0, k - reach) : k], times[k + 1 : k + reach + 1])))
        if len(others):
            expected[k] = others[(len(others) - 1) // 2]
    return expected


def repair_times(records: DataFrame, reach: int = 50, max_error: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """``records`` with faulty times replaced, and ``sent_ts``: the old time of each record whose time was.

    ``records`` holds distinct records with ``topic``, ``partition_no``, ``msg_offset`` and ``ts``.
    A time is faulty when it differs by more than ``max_error`` from the median time of the up to
    ``reach`` records before and after it. A record alone in its partition keeps its time.
    """
    limit = int(max_error.total_seconds() * 1_000_000)
    columns = records.columns
    placed = numbered_records(records).withColumn("micros", F.unix_micros("ts"))
    block, inner = F.floor(F.col("place") / BLOCK), F.col("place") % BLOCK
    # Records near an end of a block also go to the block beyond, for the medians there.
    homes = F.array_compact(F.array(block, F.when((inner < reach) & (block > 0), block - 1), F.when(inner >= BLOCK - reach, block + 1)))
    dealt = placed.select("*", F.explode(homes).alias("block"))

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        times = np.asarray(rows["micros"])
        expected = expected_times(times, reach)
        faulty = (expected >= 0) & (np.abs(times - expected) > limit) & (np.asarray(rows["place"]) // BLOCK == np.asarray(rows["block"]))
        found = rows.select([*PARTITION, "msg_offset"]).append_column("expected", pa.array(expected))
        return found.filter(pa.array(faulty))

    kinds = dict(records.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in (*PARTITION, "msg_offset")) + ", expected long"
    faults = dealt.select(*PARTITION, "msg_offset", "place", "micros", "block").groupBy(*PARTITION, "block").applyInArrow(find, schema)
    joined = records.join(faults, [*PARTITION, "msg_offset"], "left")
    joined = joined.withColumn("sent_ts", F.when(F.col("expected").isNotNull(), F.col("ts")))
    return joined.withColumn("ts", F.coalesce(F.timestamp_micros("expected"), "ts")).select(*columns, "sent_ts")
