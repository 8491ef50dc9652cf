"""Removes passages that an earlier document holds already, by compacting a De Bruijn graph.

Every window of ``span`` consecutive words is an edge of the graph, from its first ``span - 1``
words to its last. Edges that follow each other in a text and share their smallest seed (the
least hash of ``SEED`` words within the window) travel as one piece of a path, and equal edges
always meet under equal seeds:

* A seed whose pieces are all alike lies on a path without branches. It stays compacted: one
  row a piece is all that is counted, joined and removed.
* Where pieces under one seed differ, the path branches, and only there pieces are opened into
  edges. One document for each distinct piece is enough, since the other copies repeat it whole.

Every piece and edge is kept with the coordinates of its first source. Pieces are compared by
128 bits of hashes, so chance matches don't matter at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.shingles import combine, mix, word_chunks
from roadcast.sources.workspace import fresh_path

SPAN = 50
#: Words of a seed at most. A piece holds some (span - seed) / 2 edges.
SEED = 20

_COVER = "array<struct<start:int,edges:int,source_doc:bigint,source_start:int>>"


def _smallest_seeds(words: np.ndarray, span: int) -> np.ndarray:
    """For every window of ``span`` words the least hash of the seeds in it."""
    seed = min(SEED, span)
    low, width, wanted = combine(words, seed), 1, span - seed + 1
    while 2 * width <= wanted:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = wanted - width
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def path_pieces(words: np.ndarray, cuts: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """The edges of some texts in pieces: text, first word, edge count, seed, hash of each piece."""
    if len(words) < span:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    at = np.flatnonzero(text[: len(words) - span + 1] == text[span - 1 :])  # windows within one text
    edges, seeds = combine(words, span)[at], _smallest_seeds(words, span)[at]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (seeds[1:] != seeds[:-1])))[: len(at)])
    count = np.diff(np.append(first, len(at)))
    place = (np.arange(len(at)) - np.repeat(first, count)).astype(np.uint64)
    weighted = edges * (mix(place + np.uint64(1)) | np.uint64(1))
    total = np.add.reduceat(weighted, first) if len(first) else weighted
    return text[at[first]], at[first] - cuts[text[at[first]]], count, seeds[first], mix(total + count.astype(np.uint64))


def _pieces(docs: DataFrame, span: int) -> DataFrame:
    def rows(batches):
        for batch in batches:
            row = 0
            for words, cuts in word_chunks(batch.column(2), fold=False):
                text, start, count, seed, piece = path_pieces(words, cuts, span)
                owner = pa.array(text + row)
                row += len(cuts) - 1
                columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
                columns += [pa.array(seed.view(np.int64)), pa.array(piece.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "start", "edges", "seed", "piece"])

    return docs.where("doc is not null").mapInArrow(rows, "doc long, text_key long, start int, edges int, seed long, piece long")


def _opened(docs: DataFrame, pieces: DataFrame, span: int) -> DataFrame:
    """One row for every edge of ``pieces``, hashed again from the texts at their coordinates."""
    wanted = pieces.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "edges", "seed")).alias("pieces"))
    held = docs.join(wanted, ["doc", "text_key"]).select("doc", "text_key", "text", "pieces")

    def rows(batches):
        for batch in batches:
            row = 0
            lists = batch.column(3)
            for words, cuts in word_chunks(batch.column(2), fold=False):
                own = lists.slice(row, len(cuts) - 1)
                sizes, flat = np.asarray(own.value_lengths()), own.flatten()
                start, count, seed = (np.asarray(flat.field(k)) for k in range(3))
                text = np.repeat(np.arange(len(sizes)), sizes)
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + place
                text = np.repeat(text, count)
                edge = combine(words, span)[at + cuts[text]]
                owner = pa.array(text + row)
                row += len(cuts) - 1
                columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(at.astype(np.int32))]
                columns += [pa.array(np.repeat(seed, count)), pa.array(edge.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "start", "seed", "edge"])

    return held.mapInArrow(rows, "doc long, text_key long, start int, seed long, edge long")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _repeats(docs: DataFrame, span: int) -> DataFrame:
    """(doc, text_key, start, edges, source_doc, source_start): edges that a smaller document holds."""
    pieces = _stored(_pieces(docs, span), "path-pieces")
    source = [F.min("doc").alias("source_doc"), F.min_by("start", "doc").alias("source_start"), F.max("doc").alias("last")]
    distinct = pieces.groupBy("seed", "piece").agg(*source)
    distinct = _stored(distinct, "distinct-pieces")
    branching = distinct.groupBy("seed").agg(F.count("*").alias("ways")).where("ways > 1").select("seed", F.lit(True).alias("open"))
    paths = distinct.join(branching, "seed", "left").where("last > source_doc or open")
    met = pieces.join(paths.drop("last"), ["seed", "piece"]).where("doc > source_doc or open")
    met = _stored(met, "repeated-pieces")

    edges = _stored(_opened(docs, met.where("doc = source_doc"), span), "opened-edges")
    # Stored, so that both sides of the join are dealt anew and Spark can split a common edge.
    repeated = _stored(edges.groupBy("seed", "edge").agg(*source).where("last > source_doc").drop("last"), "repeated-edges")
    single = edges.join(repeated, ["seed", "edge"]).where("doc > source_doc").withColumn("edges", F.lit(1))
    columns = ["doc", "text_key", "start", "edges", "source_doc", "source_start"]
    return met.where("doc > source_doc").select(columns).union(single.select(columns))


def remove_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Every document without the words of passages that a document with a smaller id holds too.

    A passage is ``span`` consecutive words or more; words are runs of characters other than
    space and tab to carriage return, compared as they are. Repeats are found in the whole
    input before anything is removed, and a document's own repeats stay. ``docs`` needs
    ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row for each row:
    ``doc_id``; ``text``, the words kept, joined by one space; ``n_words``, those before; and
    ``removed``, an array of stretches of removed words: ``start``, ``end`` (exclusive), and
    ``source_doc`` and ``source_start``, where the words at the stretch's start stand in the
    document with the smallest id. A null or empty text has no words. A row without an id
    keeps all its words and is nobody's source; rows with one id don't remove each other's.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.col("text").cast("string").alias("text"))
    cover = _repeats(docs, span).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "edges", "source_doc", "source_start")).cast(_COVER).alias("cover"))

    def rows(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            kept, sizes, removed = [], [], []
            for text, cover in zip(texts, batch.column(2), strict=True):
                words = text.split() if text else []
                sizes.append(len(words))
                gone = _stretches(cover.values, span) if cover.is_valid else []
                for start, end, *_ in reversed(gone):
                    del words[start:end]
                kept.append(b" ".join(words))
                removed.append([dict(zip(("start", "end", "source_doc", "source_start"), stretch, strict=True)) for stretch in gone])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())]))
            arrays = [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "n_words", "removed"])

    joined = docs.join(cover, ["doc", "text_key"], "left").select("doc", "text", "cover")
    return joined.mapInArrow(rows, "doc_id long, text string, n_words long, removed array<struct<start:int,end:int,source_doc:bigint,source_start:int>>")


def _stretches(cover: pa.StructArray, span: int) -> list[list[int]]:
    """Disjoint stretches of words under the covered edges, each with the source of its start."""
    start, edges, source_doc, source_start = (np.asarray(cover.field(k)).astype(np.int64) for k in range(4))
    order = np.argsort(start, kind="stable")
    start, end = start[order], (start + edges + span - 1)[order]
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
    last = np.append(first[1:], len(start)) - 1
    return np.stack([start[first], reach[last], source_doc[order][first], source_start[order][first]], axis=1).tolist()
