"""Removal of repeated passages against a plain comparison of all windows. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.llm import queries
from roadcast.llm.repeated_passages import remove_repeats
from tests.llm.brute import WORD

SCHEMA = "doc_id long, text string"


def brute(rows: list[tuple[int, str | None]], span: int) -> dict[int, tuple[int, int, str]]:
    """doc_id to word count, removed words and kept text."""
    first: dict[tuple, int] = {}
    texts = {i: WORD.findall(t or "") for i, t in rows}
    for i, words in texts.items():
        for k in range(len(words) - span + 1):
            key = tuple(words[k : k + span])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - span + 1):
            if first[tuple(words[k : k + span])] < i:
                gone.update(range(k, k + span))
        out[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def made_up(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)

    def words(n: int) -> list[str]:
        return ["".join(rng.choice("abÀ東") for _ in range(rng.randint(1, 4))) for _ in range(n)]

    passages = [words(rng.randint(20, 140)) for _ in range(8)]
    texts: list[str | None] = [None, "", " \t\n", "x", " ".join(["a"] * 500), " ".join(["a"] * 300), " ".join(["a", "b"] * 120)]
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else words(rng.randint(0, 80)) for _ in range(rng.randint(1, 5))]
        whole = [w for part in parts for w in part]
        if whole and rng.random() < 0.3:
            whole[rng.randrange(len(whole))] = "X"
        texts.append(rng.choice([" ", "\n", "  \t"]).join(whole))
    texts += [texts[20]] * 12
    rng.shuffle(texts)
    return [(3 * k - 40, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "span"), [(1, 50), (2, 50), (3, 7), (4, 21)])
def test_equals_comparing_all_windows(spark, seed, span):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("start", F.lit("x")).repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs, span).collect()}
    expected, words = brute(rows, span), {i: WORD.findall(t or "") for i, t in rows}
    assert {i: (r.n_words, sum(s.end - s.start for s in r.removed), r.text) for i, r in got.items()} == expected
    for i, r in got.items():
        for s in r.removed:
            assert s.source_doc < i and words[s.source_doc][s.source_start :][:span] == words[i][s.start :][:span]


def test_odd_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (None, text), (5, text), (5, text), (5, None), (9, text), (9, text), (9, "0 " + text)]
    got = sorted(((r.doc_id or 0, r.n_words, r.text) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == sorted([(0, 60, text)] * 2 + [(5, 60, text)] * 2 + [(5, 0, "")] + [(9, 60, "")] * 2 + [(9, 61, "0")])


def test_a_very_long_text(spark):
    long = " ".join(np.random.default_rng(1).integers(0, 1000, 400_000).astype(str))
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame([(1, long), (2, "new " + long)], SCHEMA)).collect()}
    assert got[1].text == long and got[2].text == "new"
    assert [tuple(s) for s in got[2].removed] == [(1, 400_001, 1, 0)]


def test_query_digests(spark, tmp_path):
    rows = made_up(5)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in brute(rows, 50).items()}
