"""Finds benchmark items inside documents, however long these are.

Items are grouped by size. For each group a document is seen as overlapping windows a bit
longer than the group's items, so that a passage fills a good part of some window and their
MinHash signatures agree in places. Items found that way are verified by their exact shingle
containment: the share of an item's five-word shingles that the document holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.shingles import distinct, mix, shingle_lists, shingle_sets

#: Hash functions of a signature. A passage that holds 0.8 of an item agrees with a window in
#: a function with a probability of 0.25 or more, so one in 10,000 such passages is missed at
#: worst, and none in a million that hold the item whole.
FUNCTIONS = 32
#: Shingles whose minima are taken together; windows are made of whole grains.
GRAIN = 8
#: Largest to smallest item size of a group.
RATIO = 1.5
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 50_000

_MULTIPLIERS = (mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_FILTER_BITS = 22


def _products(values: np.ndarray) -> np.ndarray:
    """Every hash function's values: one row a function."""
    return (values >> np.uint64(32)).astype(np.uint32)[None, :] * _MULTIPLIERS[:, None]


class ItemIndex:
    """Signatures of a set of items by size group, and the items' shingle sets."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = [(i, s) for i, s in items if len(s)]
        groups: dict[int, list[int]] = {}
        for k, (_, values) in enumerate(self.items):
            groups.setdefault(int(np.log(len(values)) / np.log(RATIO)), []).append(k)
        self.groups = []
        for members in groups.values():
            largest = max(len(self.items[k][1]) for k in members)
            step = max(1, largest // 2 // GRAIN)
            span = -(-largest // GRAIN) + step if largest >= GRAIN else 0  # 0: windows of one shingle
            keys = np.stack([self._keys(_products(self.items[k][1]).min(axis=1)) for k in members])
            order = np.argsort(keys, axis=None)
            near = np.zeros(1 << _FILTER_BITS, dtype=bool)
            near[keys.ravel() >> np.uint64(64 - _FILTER_BITS)] = True
            self.groups.append((span, step, near, keys.ravel()[order], np.repeat(members, FUNCTIONS)[order]))

    @staticmethod
    def _keys(minima: np.ndarray) -> np.ndarray:
        """One key for each minimum and the function that it belongs to (the first axis)."""
        function = np.arange(FUNCTIONS, dtype=np.uint64).reshape(-1, *[1] * (minima.ndim - 1))
        return (minima.astype(np.uint64) + (function << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items whose signature agrees with that of a window of ``shingles`` (in text order)."""
        grains = -(-len(shingles) // GRAIN)
        padded = np.full(grains * GRAIN, shingles[-1])
        padded[: len(shingles)] = shingles
        low = (padded.reshape(grains, GRAIN) >> np.uint64(32)).astype(np.uint32)
        minima = low[:, 0] * _MULTIPLIERS[:, None]
        for k in range(1, GRAIN):
            np.minimum(minima, low[:, k] * _MULTIPLIERS[:, None], out=minima)
        found: set[int] = set()
        for span, step, near, keys, members in self.groups:
            if not span:
                windows = _products(shingles)
            elif grains > span:
                count = -(-(grains - span) // step) + 1
                starts = np.minimum(np.arange(count) * step, grains - span)
                windows = minima[:, starts]
                for k in range(1, span):
                    np.minimum(windows, minima[:, starts + k], out=windows)
            else:
                windows = minima.min(axis=1, keepdims=True)
            wanted = self._keys(windows)
            wanted = wanted[near[wanted >> np.uint64(64 - _FILTER_BITS)]]
            if len(wanted):
                a, b = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
                for x, y in set(zip(a[a < b].tolist(), b[a < b].tolist(), strict=True)):
                    found.update(members[x:y].tolist())
        return found

    def held(self, shingles: np.ndarray, least: float) -> list[tuple[int, float]]:
        """(item, containment) of the items of which ``shingles`` hold at least the share ``least``."""
        if not len(shingles) or not self.items:
            return []
        out, values = [], None
        for k in self.candidates(shingles):
            values = distinct(shingles) if values is None else values
            item, own = self.items[k]
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            share = float((values[at] == own).sum()) / len(own)
            if share >= least:
                out.append((item, share))
        return sorted(out)


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.8, matches: str = "matches") -> DataFrame:
    """``docs`` with the benchmark items that each text holds.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` (integer) and ``text``. The new column
    is an array of ``item_id`` and ``containment``, by item, with those of at least ``least``;
    it replaces a column of that name. Null and empty texts on either side match nothing. An
    item of fewer than five words is one shingle and is found only where it is a whole text.
    Items are read in groups of ``ITEMS_PER_PASS`` at most, each with a pass over ``docs``.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    passes = max(1, -(-items.count() // (ITEMS_PER_PASS // 2)))  # hashing deals them out nearly evenly
    kind = "array<struct<item_id:bigint,containment:double>>"
    docs = docs.withColumn(matches, F.array().cast(kind))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().toArrow().combine_chunks()
        texts = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(list(zip(part["item_id"].to_pylist(), shingle_sets(texts), strict=True))))
        docs = _add_matches(docs, index, least, matches)
    return docs


def _add_matches(docs: DataFrame, index, least: float, matches: str) -> DataFrame:
    columns = docs.columns
    text, at = columns.index("text"), columns.index(matches)

    def rows(batches):
        for batch in batches:
            found = []
            before = batch.column(at).to_pylist()
            texts = batch.column(text)
            for old, shingles in zip(before, shingle_lists(texts), strict=True):
                new = [{"item_id": i, "containment": share} for i, share in index.value.held(shingles, least)]
                found.append(sorted(old + new, key=lambda m: m["item_id"]) if old else new)
            arrays = list(batch.columns)
            arrays[at] = pa.array(found, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return docs.mapInArrow(rows, docs.schema)
