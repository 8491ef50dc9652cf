"""Ranked search with a frequent-pattern tree of documents and branch and bound.

A document is seen as the terms that it shares with the items searched for, in the order of
their frequency, most frequent first. Documents then share their first terms, and sorted by them
they form a tree: documents below a node stand side by side. Each node knows the most
occurrences of every term below it and the least length factor, hence the highest score that
any document below it can reach. Items go down the tree depth first, and each leaves a branch
that can't improve its ten best.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.sources.workspace import fresh_path

#: Documents of a tree, and of a branch that is scored without being divided further.
TREE_DOCS, LEAF_DOCS = 8_192, 32
#: Items and bytes of their texts that are searched for in one pass over the documents.
ITEMS_PER_PASS, BYTES_PER_PASS = 2_000, 4_000_000

_DELIMITERS = bytes(c for c in range(128) if not chr(c).isalnum())
_TABLE = bytes.maketrans(_DELIMITERS + bytes(range(65, 91)), b" " * len(_DELIMITERS) + bytes(range(97, 123)))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters above ASCII, A-Z as a-z."""
    return text.translate(_TABLE).split() if text else []


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc, n, terms, counts): all terms' number, and the known terms with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches):
        known = shared.value
        for batch in batches:
            sizes, lengths, found, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                words = terms(text)
                held = Counter(map(known.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.extend(held.keys())
                counts.extend(held.values())
                lengths.append(len(found))
            offsets = pa.array(lengths, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "counts"])

    return docs.mapInArrow(rows, "doc long, n long, terms array<int>, counts array<int>")


class Items:
    """Items as lists of term numbers, numbered by frequency, with the terms' weights."""

    def __init__(self, lists: list[list[int]], frequency: np.ndarray, documents: int):
        order = np.argsort(-frequency, kind="stable")
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency[order].tolist()], np.int64)
        self.sizes = np.array([len(x) for x in lists])
        self.flat = self.place[np.concatenate(lists)] if lists else np.empty(0, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def scores(self, alive: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each row of term ``values`` the sum over the terms of every item of ``alive``."""
        sizes = self.sizes[alive]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[alive] - begin, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(values[:, self.flat[at]], begin, axis=1)


def term_scores(weights: np.ndarray, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What terms add to a score. It grows with ``counts`` and falls with ``m``."""
    return weights * ((1_000_000_000 * counts) // np.maximum(1000 * counts + 8 * m, 1))


class DocumentTree:
    """Some documents sorted by their term lists, searched from the root down."""

    def __init__(self, items: Items, docs: np.ndarray, m: np.ndarray, offsets: np.ndarray, places: np.ndarray, counts: np.ndarray):
        row = np.repeat(np.arange(len(docs)), np.diff(offsets))
        inner = np.lexsort((places, row))
        places, counts = places[inner], counts[inner]
        keys = places.astype(">u4").tobytes()
        bounds = (4 * offsets).tolist()
        paths = [keys[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        order = sorted(range(len(docs)), key=lambda k: (paths[k], docs[k]))
        self.paths = [paths[k] for k in order]
        order = np.array(order)
        sizes = np.diff(offsets)[order]
        at = np.repeat(offsets[:-1][order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        self.items, self.docs, self.m = items, docs[order], m[order]
        self.offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.places, self.counts = places[at], counts[at]

    def branches(self, low: int, high: int) -> list[tuple[int, int]]:
        """The documents from ``low`` to ``high`` by the first term in which they differ; small branches go together."""
        first, last = self.paths[low], self.paths[high - 1]
        depth = 0
        while first[depth : depth + 4] == last[depth : depth + 4] and depth < len(first):
            depth += 4
        parts, start = [], low
        for k in range(low + 1, high + 1):
            if k == high or self.paths[k][depth : depth + 4] != self.paths[k - 1][depth : depth + 4]:
                if parts and k - parts[-1][0] <= LEAF_DOCS:
                    parts[-1] = (parts[-1][0], k)
                else:
                    parts.append((start, k))
                start = k
        if len(parts) > 1:
            return parts
        middle = (low + high) // 2  # documents with one and the same path
        return [(low, middle), (middle, high)]

    def bound(self, low: int, high: int) -> np.ndarray:
        """The most that each term can add to the score of a document from ``low`` to ``high``."""
        part = slice(self.offsets[low], self.offsets[high])
        most = np.zeros(len(self.items.weights), np.int64)
        np.maximum.at(most, self.places[part], self.counts[part])
        return term_scores(self.items.weights, most, self.m[low:high].min())

    def search(self, best: Best) -> None:
        """Offer every document that can be among the best of an item."""
        stack = [(0, len(self.docs), np.arange(len(self.items.sizes)))] if len(self.docs) else []
        while stack:
            low, high, alive = stack.pop()
            reach = self.items.scores(alive, self.bound(low, high)[None, :])[0]
            alive = alive[(reach > 0) & (reach >= best.least(alive))]
            if not len(alive):
                continue
            if high - low > LEAF_DOCS:
                stack.extend((a, b, alive) for a, b in self.branches(low, high))
                continue
            values = np.zeros((high - low, len(self.items.weights)), np.int64)
            part = slice(self.offsets[low], self.offsets[high])
            row = np.repeat(np.arange(high - low), np.diff(self.offsets[low : high + 1]))
            places, counts = self.places[part], self.counts[part]
            values[row, places] = term_scores(self.items.weights[places], counts, self.m[low:high][row])
            best.offer(alive, self.items.scores(alive, values).T, self.docs[low:high])


class Best:
    """The ``k`` best documents of every item so far: high scores first, then small ids."""

    def __init__(self, items: int, k: int):
        self.scores, self.docs = np.zeros((items, k), np.int64), np.full((items, k), np.iinfo(np.int64).max)

    def least(self, items: np.ndarray) -> np.ndarray:
        return self.scores[items, -1]

    def offer(self, items: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        better = (scores >= self.least(items)[:, None]).any(axis=1)
        items, scores = items[better], scores[better]
        scores = np.concatenate((self.scores[items], scores), axis=1)
        docs = np.concatenate((self.docs[items], np.broadcast_to(docs, (len(items), len(docs)))), axis=1)
        order = np.lexsort((docs, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[items], self.docs[items] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(docs, order, axis=1)


def _search(vectors: DataFrame, items: Items, documents: int, length: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every item."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def rows(batches):
        from pyspark import TaskContext

        best = Best(len(shared.value.sizes), k)
        for batch in batches:
            n, (places, counts) = batch.column(1).to_pylist(), (batch.column(c) for c in (2, 3))
            m = np.array([10 + 90 * x * documents // length for x in n])
            offsets = np.concatenate(([0], np.cumsum(np.asarray(places.value_lengths()))))
            entries = shared.value.place[np.asarray(places.flatten())], np.asarray(counts.flatten()).astype(np.int64)
            for start in range(0, batch.num_rows, TREE_DOCS):
                end = min(start + TREE_DOCS, batch.num_rows)
                part = slice(offsets[start], offsets[end])
                docs = np.asarray(batch.column(0))[start:end]
                DocumentTree(shared.value, docs, m[start:end], offsets[start : end + 1] - offsets[start], *(e[part] for e in entries)).search(best)
        item, rank = np.nonzero(best.scores)
        group = np.full(len(item), TaskContext.get().partitionId() // 64, np.int32)
        columns = [item, best.docs[item, rank], best.scores[item, rank], group]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score", "task"])

    return vectors.mapInArrow(rows, "item long, doc_id long, score long, task int")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For every row of ``items`` the ``k`` documents that match it best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``, ids being
    integers. Terms are runs of letters, digits and characters above ASCII; A-Z count as a-z. With
    N documents that hold a term, L terms in all, n terms in a document and df documents
    that hold a term, the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, the document has the length
    factor m = 10 + 90nN div L, and each of the item's terms, once, adds its weight times
    1,000,000,000tf div (1000tf + 8m). Documents with a score above 0 are ranked from 1, equal
    scores by id. Null and empty texts hold no term and match nothing. Documents without an id
    take no part. Equal rows of ``items`` count as one; rows with one id and different texts are
    searched for apart, and all return that id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")).where("doc is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    passes = max(1, -(-2 * size[0] // ITEMS_PER_PASS), -(-2 * (size[1] or 0) // BYTES_PER_PASS))
    path = fresh_path(spark, "best-of-tasks")
    for number in range(passes):
        wanted = [(r["item_id"], terms((r["text"] or "").encode())) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()]
        wanted = [(item, set(words)) for item, words in wanted if words]
        vocabulary = {term: at for at, term in enumerate(sorted(set().union(*(words for _, words in wanted))))}
        stored = fresh_path(spark, "term-vectors")
        _vectors(docs, vocabulary).write.parquet(stored)
        vectors = spark.read.parquet(stored)
        documents, length = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        frequency = np.zeros(len(vocabulary), np.int64)
        for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[r["term"]] = r["count"]
        lists = [sorted(vocabulary[w] for w in words) for _, words in wanted]
        found = _search(vectors.where("size(terms) > 0"), Items(lists, frequency, documents), documents, length or 1, k)
        names = spark.createDataFrame([(at, item) for at, (item, _) in enumerate(wanted)], "item long, item_id long")
        found.join(F.broadcast(names), "item").withColumn("pass", F.lit(number)).write.mode("append").parquet(path)
    best = spark.read.parquet(path)
    order = [F.col("score").desc(), F.col("doc_id")]
    for keys in (["pass", "item", "task"], ["pass", "item"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
