"""K-means over blocks of near vectors, whose boxes tell which centroids matter to a block.

Vectors are put in the order of a Hilbert curve over their main directions and cut into blocks
of neighbours. Every block carries its zone map: the smallest and largest value of each
component, and the sum of its vectors. In each round a block first compares centroids by its
box alone. One that is farther than another from every point of the box can't be nearest to
any vector of the block, so the vectors are compared with the few that remain. A block with one
candidate left joins it as a whole, by its sum.

All values are whole numbers, so that results don't depend on the order of additions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.hilbert import hilbert_keys
from roadcast.sources.workspace import fresh_path

SCALE = 256
#: Whole-number components are held within this bound, so that distances fit in 64 bits.
MOST = 1 << 26
#: Up to this size, products of components add up exactly in doubles.
EXACT = 1 << 22
BLOCK_ROWS = 256
#: The curve runs over so many main directions, each cut into 2 ** BITS steps.
AXES, BITS = 8, 8
#: The main directions are fitted to so many vectors; they shape the blocks, never the result.
FITTED = 2_000

_BLOCKS = "low binary, high binary, total binary, ids array<bigint>, vectors binary"


def whole_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has ``size`` finite components, and these as whole numbers."""
    rows = np.flatnonzero(np.asarray(vectors.value_lengths().fill_null(-1)) == size)
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)  # nulls have become NaN
    return rows[finite], np.clip(np.floor(values[finite] * SCALE), -MOST, MOST).astype(np.int64)


class Curve:
    """Places of vectors on a Hilbert curve over the main directions of a sample."""

    def __init__(self, sample: np.ndarray):
        self.centre = sample.mean(axis=0)
        spread, directions = np.linalg.eigh(np.cov(sample.T.astype(np.float64), bias=True).reshape(sample.shape[1], -1))
        self.directions = directions[:, ::-1][:, :AXES]
        self.step = np.sqrt(np.maximum(spread[::-1][:AXES], 1e-9)) * 6 / (1 << BITS)  # three deviations to each side

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        places = (vectors - self.centre) @ self.directions / self.step + (1 << BITS - 1)
        return hilbert_keys(np.clip(places, 0, (1 << BITS) - 1).astype(np.uint64), BITS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point between ``low`` and ``high``.

    The centroid nearest to the box's middle stands against each other one. How much farther
    the other is changes evenly across the box, so it is least in a corner.
    """
    middle = 2.0 * centroids - (low + high)
    best = int(np.argmin((middle * middle).sum(axis=1)))
    lengths, towards = (centroids * centroids).sum(axis=1), centroids - centroids[best]
    lead = lengths - lengths[best] - 2 * np.where(towards > 0, high * towards, low * towards).sum(axis=1)
    return np.flatnonzero(lead <= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and squared distance, ties to the smaller number."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT:
        points, centres = vectors.astype(np.float64), centroids.astype(np.float64)
        distances = (centres * centres).sum(axis=1) - 2 * (points @ centres.T)
        distances += (points * points).sum(axis=1)[:, None]
    else:
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    found = np.argmin(distances, axis=1)
    return found, distances[np.arange(len(found)), found].astype(np.int64)


def _packed(vectors: np.ndarray) -> bytes:
    return vectors.astype(np.int32).tobytes()


def _unpacked(value: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int32).reshape(-1, size).astype(np.int64)


def _ordered_blocks(vectors: DataFrame, size: int, sample: np.ndarray) -> DataFrame:
    """All usable vectors in blocks of neighbours on the curve, with their zone maps."""
    curve = Curve(sample)

    def places(batches):
        for batch in batches:
            rows, values = whole_vectors(batch.column(1), size)
            keys = pa.array(curve.keys(values).view(np.int64) if len(rows) else np.empty(0, np.int64))
            packed = pa.array([_packed(v) for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, batch.column(0).take(pa.array(rows)), packed], ["place", "id", "vector"])

    def blocks(batches):
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32).reshape(-1, size).astype(np.int64)
            parts = [slice(k, k + BLOCK_ROWS) for k in range(0, len(data), BLOCK_ROWS)]
            columns = [[_packed(data[p].min(axis=0)) for p in parts], [_packed(data[p].max(axis=0)) for p in parts]]
            columns.append([data[p].sum(axis=0).tobytes() for p in parts])
            ids = batch.column(0).to_pylist()
            arrays = [pa.array(c, pa.binary()) for c in columns] + [pa.array([ids[p] for p in parts], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([_packed(data[p]) for p in parts], pa.binary())], ["low", "high", "total", "ids", "vectors"])

    # Equal vectors share a place; their ids spread them over tasks.
    placed = vectors.mapInArrow(places, "place long, id long, vector binary").withColumn("turn", F.xxhash64("id"))
    return placed.repartitionByRange("place", "turn").sortWithinPartitions("place", "turn", "id").select("id", "vector").mapInArrow(blocks, _BLOCKS)


def _first_vectors(vectors: DataFrame, size: int, count: int, seed: str) -> np.ndarray:
    """The usable vectors with the smallest sha256 of ``seed`` and their id, in that order."""
    usable = vectors.where(F.col("id").isNotNull() & (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    named = usable.withColumn("name", F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256))
    # Hashes are spread evenly, so some four times as many as wanted lie below this bound.
    bound = min(0xFFFFFFFF, (4 * count << 32) // max(1, usable.count()))
    rows = named.where(F.substring("name", 1, 8) <= f"{bound:08x}").orderBy("name", "vector").limit(count).select("vector").toArrow()
    return whole_vectors(rows["vector"].combine_chunks(), size)[1] if rows.num_rows else np.empty((0, size), np.int64)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of the vectors nearest to it, rounded down."""
    k, size = centroids.shape

    def rows(batches):
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            low, high, total, ids, vectors = (batch.column(c) for c in range(5))
            for b in range(batch.num_rows):
                near = candidates(_unpacked(low[b], size)[0], _unpacked(high[b], size)[0], centroids)
                if len(near) == 1:
                    sums[near[0]] += np.frombuffer(total[b].as_buffer(), np.int64)
                    counts[near[0]] += len(ids[b])
                    continue
                values = _unpacked(vectors[b], size)
                found = near[nearest(values, centroids[near])[0]]
                for cluster in np.unique(found):
                    sums[cluster] += values[found == cluster].sum(axis=0)
                counts += np.bincount(found, minlength=k)
        held = np.flatnonzero(counts)
        at = np.repeat(held, size), np.tile(np.arange(size), len(held))
        columns = [at[0], at[1], sums[at], counts[at[0]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "axis", "total", "count"])

    found = blocks.mapInArrow(rows, "cluster long, axis long, total long, count long").groupBy("cluster", "axis")
    moved = centroids.copy()
    for r in found.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("count").alias("count")).collect():
        moved[r["cluster"], r["axis"]] = int(r["total"]) // r["count"]
    return moved


def _assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def rows(batches):
        size = centroids.shape[1]
        for batch in batches:
            for b in range(batch.num_rows):
                near = candidates(*(_unpacked(batch.column(c)[b], size)[0] for c in (0, 1)), centroids)
                found, distance = nearest(_unpacked(batch.column(4)[b], size), centroids[near])
                yield pa.RecordBatch.from_arrays([batch.column(3)[b].values, pa.array(near[found].astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return blocks.mapInArrow(rows, "id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: str = "2:", id_column: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """K-means clusters of ``vectors``: (``vec_id``, ``cluster``, ``distance``) rows, and the centroids.

    Vectors take part if they have ``size`` components, none null or non-finite; each component
    x counts as ``floor(256 * x)``, held within +-2**26. The centroids start as the vectors with
    the smallest sha256 of ``seed`` and id (a row without an id is no start), fewer if there are
    fewer. Each round assigns every vector to the nearest centroid by squared distance, ties
    to the smaller number, and moves every centroid that has vectors to their mean, rounded
    down. The vectors are then assigned once more. Other columns are ignored, repeated rows
    count each, and an empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    sample = _first_vectors(vectors, size, max(clusters, FITTED), seed)
    centroids = sample[:clusters]
    if not len(centroids):
        return spark.createDataFrame([], f"{id_column} long, cluster int, distance long"), centroids
    path = fresh_path(spark, "vector-blocks")
    _ordered_blocks(vectors, size, sample).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)
    return _assigned(blocks, centroids).withColumnRenamed("id", id_column), centroids


def cluster_report(spark: SparkSession, assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with its clusters' summed distances, the sum of all, and each centroid's sha256."""
    path = fresh_path(spark, "cluster-rows")
    assigned.write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), name) for k, name in enumerate(names)]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(*assigned.columns, *facts.columns[1:])
