"""Neighbour configuration: validate each target's current list and explode it into edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rejection reasons of a target's current configuration, in the order they are checked.
AMBIGUOUS = "ambiguous"
NULL_LIST = "null_list"
EMPTY_LIST = "empty_list"
NULL_ELEMENT = "null_element"
REPEATED_MONITOR = "repeated_monitor"
TARGET_MISSING = "target_missing"


def current_configurations(relations: DataFrame) -> DataFrame:
    """Per target: its latest ``updated_at``, the rows at that time, and a verdict.

    Columns: target_id, updated_at, n_rows, neighbours (one of the current lists),
    reason (null when the list is usable).
    """
    latest = relations.groupBy("target_id").agg(F.max("updated_at").alias("updated_at"))
    current = relations.join(latest, ["target_id", "updated_at"], "inner")
    per_target = current.groupBy("target_id", "updated_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.coalesce(F.to_json("neighbours"), F.lit("null"))).alias("n_lists"),
        F.first("neighbours", ignorenulls=False).alias("neighbours"),
    )
    lst = F.col("neighbours")
    reason = (
        F.when(F.col("n_lists") > 1, F.lit(AMBIGUOUS))
        .when(lst.isNull(), F.lit(NULL_LIST))
        .when(F.size(lst) == 0, F.lit(EMPTY_LIST))
        .when(F.exists(lst, lambda x: x.isNull()), F.lit(NULL_ELEMENT))
        .when(F.size(F.array_distinct(lst)) < F.size(lst), F.lit(REPEATED_MONITOR))
        .when(~F.array_contains(lst, F.col("target_id")), F.lit(TARGET_MISSING))
    )
    return per_target.select("target_id", "updated_at", "n_rows", "neighbours", reason.alias("reason"))


def relation_edges(relations: DataFrame) -> DataFrame:
    """One row per (accepted target, listed monitor): target_id, monitor_id, pos, n_neighbours."""
    accepted = current_configurations(relations).where(F.col("reason").isNull())
    return accepted.select(
        "target_id",
        F.posexplode("neighbours").alias("pos", "monitor_id"),
        F.size("neighbours").alias("n_neighbours"),
    ).select("target_id", "monitor_id", F.col("pos").cast("int").alias("pos"), "n_neighbours")


def rejected_relations(relations: DataFrame) -> DataFrame:
    """Targets whose current configuration is unusable, with the first reason."""
    return (
        current_configurations(relations)
        .where(F.col("reason").isNotNull())
        .select("target_id", "updated_at", "reason", "n_rows")
    )
