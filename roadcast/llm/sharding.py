"""Shards of near-equal bytes by way of fixed virtual slots.

A record's id decides its slot for good. Only the small map from slots to shards changes: it
is stored under a version, and rebalancing edits it, moving as few slots as even shards need.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8

MAP_SCHEMA = "version int, slot int, shard int, bytes long, rows long, first_row long"


def rebalance(sizes: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """``shard_of`` edited so that the shards' sizes come near to each other.

    Shards above the mean give up their largest slots, as do shards that no longer exist; the
    emptiest shards take them, the largest slot first.
    """
    mean, loads, moved, kept = sum(sizes.values()) / shards, [0] * shards, [], {}
    for slot in sorted(shard_of, key=lambda s: (sizes.get(s, 0), s)):  # small slots stay first
        shard, size = shard_of[slot], sizes.get(slot, 0)
        if shard < shards and loads[shard] + size <= mean:
            loads[shard] += size
            kept[slot] = shard
        else:
            moved.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapify(heap)
    for slot in reversed(moved):
        load, shard = heap[0]
        kept[slot] = shard
        heapreplace(heap, (load + sizes.get(slot, 0), shard))
    return kept


def slot_of(doc_id: str = "doc_id", slots: int = SLOTS):
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def edit_slot_map(spark: SparkSession, slot_sizes: DataFrame, path: str, shards: int, slots: int = SLOTS) -> int:
    """Write the next version of the slot map under ``path`` and return its number.

    ``slot_sizes`` (slot, bytes, rows) has a row a slot at most. Without an earlier map, slots
    start dealt round-robin.
    """
    found = {r["slot"]: (r["bytes"], r["rows"]) for r in slot_sizes.collect()}
    version, shard_of = 0, {slot: slot % shards for slot in range(slots)}
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
        held = spark.read.schema(MAP_SCHEMA).parquet(path)
        version = held.agg(F.max("version")).first()[0] or 0
        shard_of |= {r["slot"]: r["shard"] for r in held.where(F.col("version") == version).collect()}
    shard_of = rebalance({slot: size for slot, (size, _) in found.items()}, shard_of, shards)
    rows, filled = [], [0] * shards
    for slot in range(slots):
        size, count = found.get(slot, (0, 0))
        rows.append((version + 1, slot, shard_of[slot], size, count, filled[shard_of[slot]]))
        filled[shard_of[slot]] += count
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version + 1


def assign_shards(docs: DataFrame, map_path: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """The shard of every document and its place in it, after an edit of the slot map at ``map_path``.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``size`` (the text's UTF-8 bytes,
    none for a null, and ``RECORD_BYTES``), ``text_crc32``, ``virtual_slot``, ``shard``, ``place``
    (gapless from 0 in every shard) and ``map_version``. Rows with equal or null ids share a slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(slots=slots).alias("virtual_slot"),
    )
    sizes = rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    version = edit_slot_map(spark, sizes, map_path, shards, slots)
    # One row a slot, so the map always fits into memory.
    slot_map = spark.read.schema(MAP_SCHEMA).parquet(map_path).where(F.col("version") == version)
    slot_map = slot_map.select(F.col("slot").alias("virtual_slot"), "shard", "first_row", F.col("version").alias("map_version"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("in_slot", F.row_number().over(in_slot) - 1).join(F.broadcast(slot_map), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first_row") + F.col("in_slot")).alias("place"), "map_version")
