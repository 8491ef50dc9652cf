"""Whole traffic jams: congested minutes that touch in time and place, joined across monitors.

The unit of the search is a monitor's run of consecutive congested minutes, not the minute, so
a jam of days is a handful of rows. Runs are linked where they touch on related monitors, and
the links' connected components are the jams. Nothing gathers a jam in one task: its figures
are sums and extremes that Spark aggregates in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timecols import minute_index, minute_ts
from roadcast.operators.components import connected_components
from roadcast.operators.episodes import congestion_episodes
from roadcast.sources.sizing import bounded_broadcast
from roadcast.sources.workspace import fresh_path

#: Runs meet in blocks of so many minutes, so that only runs near in time are compared.
BLOCK_MINUTES = 60


def related_monitors(edges: DataFrame) -> DataFrame:
    """Pairs (monitor_id, other) of different monitors, both ways, of which one lists the other."""
    pairs = edges.where("target_id != monitor_id").select("monitor_id", F.col("target_id").alias("other"))
    return pairs.union(pairs.select("other", "monitor_id")).distinct()


def _touching(runs: DataFrame, related: DataFrame) -> DataFrame:
    """Links (a, b) between runs of related monitors whose minutes differ by at most one somewhere."""

    def blocks(first, last):
        return F.explode(F.sequence(F.floor(first / BLOCK_MINUTES), F.floor(last / BLOCK_MINUTES))).alias("block")

    # Only one side reaches out by a minute; that is enough for the two to share a block.
    near = runs.select("id", "monitor_id", "first", "last", blocks(F.col("first") - 1, F.col("last") + 1))
    near = near.join(bounded_broadcast(related), "monitor_id").drop("monitor_id").withColumnRenamed("other", "monitor_id")
    there = runs.select(F.col("id").alias("b"), "monitor_id", F.col("first").alias("from"), F.col("last").alias("to"), blocks(F.col("first"), F.col("last")))
    met = near.join(there, ["monitor_id", "block"]).where("first <= to + 1 and from <= last + 1 and id > b")
    return met.select(F.col("id").alias("a"), "b")


def spreading_jams(congestion: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per jam: a maximal set of congested buckets connected by touching.

    ``congestion`` holds minute buckets with a verdict, ``edges`` the accepted neighbour lists.
    Buckets touch when their minutes differ by at most one and their monitors are the same or
    related; every congested bucket belongs to exactly one jam.
    """
    spark = congestion.sparkSession
    runs = congestion_episodes(congestion).select(
        F.monotonically_increasing_id().alias("id"),
        "monitor_id",
        minute_index("start_ts").alias("first"),
        (minute_index("end_ts") - 1).alias("last"),
        "minutes",
        "vehicles",
    )
    path = fresh_path(spark, "congested-runs")
    runs.write.parquet(path)  # fixes the ids
    runs = spark.read.parquet(path)
    roots = connected_components(_touching(runs, related_monitors(edges)))
    runs = runs.join(roots, runs["id"] == roots["node"], "left").withColumn("jam", F.coalesce("root", "id"))
    minutes = runs.select("jam", F.explode(F.sequence("first", "last")).alias("minute"))
    peaks = minutes.groupBy("jam", "minute").agg(F.count(F.lit(1)).alias("monitors")).groupBy("jam").agg(F.max("monitors").alias("peak_monitors"))
    monitors = runs.groupBy("jam", "monitor_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("minutes").alias("minutes"), F.sum("vehicles").alias("vehicles")
    )
    jams = monitors.groupBy("jam").agg(
        F.min(F.struct("first", "monitor_id")).alias("start"),
        F.max("last").alias("last"),
        F.count(F.lit(1)).alias("n_monitors"),
        F.sum("minutes").alias("n_buckets"),
        F.sum("vehicles").alias("vehicles"),
    )
    return jams.join(peaks, "jam").select(
        minute_ts(F.col("start.first")).alias("start_ts"),
        F.col("start.monitor_id").alias("start_monitor"),
        minute_ts(F.col("last") + 1).alias("end_ts"),
        "n_monitors",
        "n_buckets",
        "vehicles",
        "peak_monitors",
    )
