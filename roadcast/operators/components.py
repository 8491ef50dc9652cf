"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A small table of links is read by few tasks, which saves most of a pass.
LINKS_PER_TASK = 500_000


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(node, root): the smallest of a node and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it can reach.

    ``links`` holds pairs ``a``, ``b`` of 64-bit ids in any order, repeats and self-links
    allowed; a pair with a null is ignored. Returns ``node`` and ``root``, one row for each
    node that has a link to another one; an empty table gives an empty result.

    Each pass ties the larger neighbours of every node, then the smaller ones, to the
    smallest of them, so that chains shrink to stars in a logarithmic number of passes. A
    hub's neighbours meet only in a pre-aggregated minimum and in a join, whose hot keys
    Spark can split. Every pass is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    links = links.coalesce(1 + links.count() // LINKS_PER_TASK)
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.distinct()
        low = _smallest_neighbour(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = small.union(low.select("a", "root")).where("a > b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        links = links.coalesce(1 + state[0] // LINKS_PER_TASK)
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
