from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadcast.llm import decontamination
from tests.llm.brute import shingles


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(n)]


def test_finds_every_passage_that_a_comparison_of_all_pairs_finds(spark, monkeypatch):
    rng = random.Random(8)
    items = [(k, " ".join(made_up_words(rng, rng.choice([3, 5, 7, 12, 20, 33, 47, 80])))) for k in range(60)]
    docs = []
    for k in range(300):
        words = made_up_words(rng, rng.choice([0, 4, 20, 300, 6000 if k % 50 == 0 else 100]))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(items)[1].split()
            if rng.random() < 0.5 and len(passage) > 12:  # edited, on either side of the threshold
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append((k, " ".join(words).upper() if k % 7 == 0 else "\n".join(words)))
    items += [(70, None), (71, ""), (None, "a b c d e"), (5, items[5][1])]
    docs += [(300, None), (301, items[0][1]), (301, items[0][1])]
    expected = []
    for i, text in docs:
        held = shingles(text)
        for item, passage in set(items):
            own = shingles(passage)
            if item is not None and own and len(own & held) >= 0.8 * len(own):
                expected.append((i, item, len(own & held) / len(own)))
    tables = spark.createDataFrame(docs, "doc_id long, text string").withColumn("matches", F.lit("old")), spark.createDataFrame(items, "item_id long, text string")
    for most in (50_000, 40):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", most)
        got = decontamination.benchmark_matches(*tables)
        assert got.count() == len(docs)
        rows = got.select("doc_id", F.inline("matches")).collect()
        assert sorted(map(tuple, rows)) == sorted(expected)
    assert len(expected) > 150


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.matches for r in decontamination.benchmark_matches(docs, items).collect()] == [[]]
    assert decontamination.benchmark_matches(docs.where("false"), items).count() == 0
