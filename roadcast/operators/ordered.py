"""Sequence scans over long ordered series without one task per series.

A Kafka partition or a busy monitor can hold a large share of all rows, so a window
partitioned by it alone would put that share into a single task. These helpers cut
each series into blocks of the ordering key, scan inside each block with a window
partitioned by (series, block), and carry the boundary value from the previous
non-empty block through a small per-block summary. The result equals the plain
window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: list[str], order_col: str, block: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``order_col`` value of the same series below this row's.

    ``df`` must hold distinct (keys, order_col) rows; ``block`` must be monotone in
    ``order_col`` within a series (for example the hour of a time or a range of offsets).
    """
    with_block = df.withColumn("_block", block)
    inner = Window.partitionBy(*keys, "_block").orderBy(order_col)
    local_prev = F.lag(order_col).over(inner)
    summary = with_block.groupBy(*keys, "_block").agg(F.max(order_col).alias("_block_max"))
    carried = summary.select(
        *keys,
        "_block",
        F.lag("_block_max").over(Window.partitionBy(*keys).orderBy("_block")).alias("_carry"),
    )
    return (
        with_block.withColumn("_local_prev", local_prev)
        .join(carried, [*keys, "_block"], "left")
        .withColumn(out, F.coalesce("_local_prev", "_carry"))
        .drop("_block", "_local_prev", "_carry")
    )


def running_max_before(df: DataFrame, keys: list[str], order_col: str, value_col: str, block: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows of the series with a smaller ``order_col``.

    ``order_col`` must be unique within a series; ``block`` monotone in it.
    """
    with_block = df.withColumn("_block", block)
    inner = (
        Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = with_block.groupBy(*keys, "_block").agg(F.max(value_col).alias("_block_max"))
    carried = summary.select(
        *keys,
        "_block",
        F.max("_block_max")
        .over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        with_block.withColumn("_local", F.max(value_col).over(inner))
        .join(carried, [*keys, "_block"], "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_block", "_local", "_carry")
    )
