"""Ranked search against plain scoring of all documents. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadcast.llm import document_tree, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], k: int = 10) -> list[tuple[int, int, int, int]]:
    held = {i: Counter(terms(t)) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    total, df = sum(sum(c.values()) for c in held.values()), Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 100 - 90 + (90 * sum(c.values()) * len(held)) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def made_up(seed: int) -> tuple[list[tuple[int, str | None]], list[tuple[int, str | None]]]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("aBcÉ9東") for _ in range(rng.randint(1, 4))) for _ in range(150)]

    def text(n: int) -> str:
        return "".join(words[min(149, int(rng.expovariate(0.03)))] + rng.choice([" ", ", ", " ", "_", "\n", "\x00"]) for _ in range(n))

    docs: list[str | None] = [text(rng.choice([0, 1, 5, 30, 200])) for _ in range(700)] + [None, "", "?!", "zz zz zz"]
    docs += [docs[5]] * 90
    rng.shuffle(docs)
    items: list[str | None] = [text(rng.randint(1, 40)) for _ in range(25)] + [None, "", "unknown", "zz ZZ"]
    return list(enumerate(docs, start=-9)), list(enumerate(items))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_scoring_all_documents(spark, monkeypatch, seed):
    monkeypatch.setattr(document_tree, "LEAF_DOCS", 4)
    monkeypatch.setattr(document_tree, "TREE_DOCS", 150)
    docs, items = made_up(seed)
    got = document_tree.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(1)),
    )
    assert sorted(map(tuple, got.collect())) == brute(docs, items)


def test_query_and_items_in_several_passes(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(document_tree, "ITEMS_PER_PASS", 20)
    docs, items = made_up(3)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(map(tuple, queries.benchmark_neighbours(spark, str(tmp_path)).collect())) == brute(docs, items)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (1, "b " * 300_000)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (7, "b"), (7, "b"), (7, "a")], "item_id long, text string")
    got = sorted(((r.item_id, r.rank, r.doc_id) for r in document_tree.best_documents(docs, items).collect()), key=repr)
    assert got == sorted([(None, 1, 3), (None, 2, 3), (7, 1, 1), (7, 1, 3), (7, 2, 3)], key=repr)
    assert document_tree.best_documents(docs.where("false"), items).count() == 0
    assert document_tree.best_documents(docs, items.where("false")).count() == 0
