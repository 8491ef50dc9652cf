"""Exact search for the vectors with the highest inner products.

Queries are read in blocks. The candidates' tasks multiply a block with one tile of vectors
after the other, and keep each query's best so far. The tasks' short lists are then merged in
a tree, first by groups of tasks and then by query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.sources.workspace import fresh_path

#: Queries in a block: with 1,000 components, 64 MB.
BLOCK_ROWS = 8_192
#: Candidates in a tile.
TILE_ROWS = 2_048
SCALE = 1024


def _matrix(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the rows and whole-number components of the vectors that can be scored."""
    sizes = np.asarray(vectors.value_lengths().fill_null(-1))
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        whole = np.isfinite(values).all(axis=1)  # nulls have become NaN
        if whole.any():
            found[size] = rows[whole], np.floor(values[whole] * SCALE)
    return found


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores and their ids, ties to the smaller id."""
    if scores.shape[1] > k:
        # What lies above the k-th score is in; of its equals, the smallest ids fill up.
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        level = np.where(scores > cut, -np.inf, np.where(scores == cut, ids.astype(np.float64), np.inf))
        chosen = np.argpartition(level, k - 1, axis=1)[:, :k]
        return np.take_along_axis(scores, chosen, axis=1), np.take_along_axis(ids, chosen, axis=1)
    return scores, ids


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the highest score.

    Components count as ``floor(1024 * x)`` and the score is the whole-number inner product.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id, and
    rows with the query's own id take no part. Vectors that are null or empty or hold a null or
    a non-finite component are left out, and only vectors of one length are compared. Of
    queries with one id, one is asked. Ids must lie within 2^53.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null")
    queries = queries.select(F.col(id_column).cast("long").alias("query_id"), F.col(vector).alias("vector")).where("query_id is not null")
    queries = queries.dropDuplicates(["query_id"])
    blocks = max(1, -(-queries.count() // (BLOCK_ROWS * 3 // 4)))  # hashing fills blocks unevenly
    path = fresh_path(spark, "best-of-tasks")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = np.asarray(rows["query_id"])
        held = _matrix(rows["vector"].combine_chunks()) if len(ids) else {}
        shared = spark.sparkContext.broadcast({size: (ids[at], values) for size, (at, values) in held.items()})
        vectors.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value, k), "query_id long, vec_id long, score long, task int").write.mode("append").parquet(path)
    found = spark.read.parquet(path)
    order = [F.col("score").desc(), F.col("vec_id")]
    for keys in (["query_id", "task"], ["query_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def _search(batches, blocks: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    from pyspark import TaskContext

    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        names = np.asarray(batch.column(0))
        for size, (rows, values) in _matrix(batch.column(1)).items():
            if size not in blocks:
                continue
            query_ids, queries = blocks[size]
            for start in range(0, len(rows), TILE_ROWS):
                ids = names[rows[start : start + TILE_ROWS]]
                scores = queries @ values[start : start + TILE_ROWS].T
                scores[query_ids[:, None] == ids[None, :]] = -np.inf
                tile = _best(scores, np.broadcast_to(ids, scores.shape), k)
                if size in best:
                    tile = _best(*(np.concatenate(pair, axis=1) for pair in zip(best[size], tile, strict=True)), k)
                best[size] = tile
    group = TaskContext.get().partitionId() // 32
    for size, (scores, ids) in best.items():
        there = np.isfinite(scores)
        query = np.broadcast_to(blocks[size][0][:, None], scores.shape)[there]
        columns = query, ids[there], scores[there].astype(np.int64), np.full(len(query), group, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score", "task"])
