from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from roadcast.llm import ngram_join
from tests.llm.brute import components

SCHEMA = "doc_id long, text string"


def made_up_rows(seed: int) -> list[tuple[int, str | None]]:
    """Texts invented for the test: short and long ones, copies, edited copies and a common passage."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 3)))

    passage = [word() for _ in range(40)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "a b c d", "a b c d e", "A b c d e f"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 6, 9, 12, 14, 18, 22, 60, 200]))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy + (["tail"] if rng.random() < 0.3 else [])))
    for _ in range(30):
        texts.append(" ".join([word() for _ in range(30)] + passage))
    near = [word() for _ in range(120)]
    for _ in range(40):
        copy = list(near)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append("\n".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def check(spark, rows):
    got = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows)
    assert len(got) == len(rows)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    check(spark, made_up_rows(1))


def test_groups_with_crowds_in_parts_and_a_fixed_boundary(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LONG_LIST", 4)
    monkeypatch.setattr(ngram_join, "MEMBERS", 7)
    monkeypatch.setattr(ngram_join, "light_boundary", lambda *_: 10)
    check(spark, made_up_rows(2))


def test_boundary_follows_cost():
    limit = ngram_join.Threshold()
    assert ngram_join.light_boundary({}, limit) == 0
    assert ngram_join.light_boundary({3: (10, 0), 9: (10, 900), 14: (1000, 1)}, limit) == 9
    assert limit.shared(5, 5) == 5 and limit.shared(10, 10) == 9 and limit.prefix(10) == 3


def test_odd_tables(spark):
    empty = ngram_join.similar_documents(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and empty.columns == ["doc_id", "n_shingles", "component_id"]
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (7, None), (None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("set_id", F.lit("x")).withColumn("token", F.lit(1))
    got = sorted((tuple(r) for r in ngram_join.similar_documents(docs).collect()), key=repr)
    assert got == sorted([(None, 1, 4), (4, 1, 4), (4, 1, 4), (7, 0, 7), (None, 0, None)], key=repr)


def test_texts_stay_in_place_when_few_sets_are_compared(spark):
    # Texts made up for the test.
    texts = spark.createDataFrame([(k, f"a b c d e f g h i j k l m n o {'p' if k else 'q'}") for k in range(3)], "set_id long, text string")
    pairs = spark.createDataFrame([(2, 1), (1, 0)], "a long, b long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = ngram_join._compare_pairs(pairs, texts, ngram_join.Threshold())
        plan = linked._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in linked.collect()} == {(2, 1), (1, 0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(set_id" not in plan


def test_a_few_common_phrases_do_not_chain_long_texts_up_to_a_crowd(spark, monkeypatch):
    crowded = []
    compare = ngram_join._compare_crowds
    monkeypatch.setattr(ngram_join, "_compare_crowds", lambda crowds, *rest: crowded.append(crowds.count()) or compare(crowds, *rest))
    # Lists made up for the test: each set of 100 shingles is in two long ones, one of them with the next sets.
    entries = [(k // 60 + shift, k, 100, 61 + shift) for k in range(240) for shift in (0, 1)]
    entries = spark.createDataFrame(entries, "token long, set_id long, n_shingles long, length long")
    links = ngram_join._list_links(entries, spark.createDataFrame([], "text string"), ngram_join.Threshold())
    assert links.collect() == [] and crowded == [0]


def test_pairs_that_also_met_in_spared_lists_are_compared(spark):
    # Texts made up for the test: two linked ones, whose sets meet in two short lists and one long list.
    words = [f"w{k}" for k in range(64)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"])]
    ids = [ngram_join.set_id(x) for x in ngram_join.shingle_sets(pa.array(texts))]
    others = [(1, k, 60, 60) for k in range(58)]
    entries = [(token, name, 60, length) for name in ids for token, length in ((1, 60), (2, 2), (3, 2))]
    entries = spark.createDataFrame(entries + others, "token long, set_id long, n_shingles long, length long")
    links = ngram_join._list_links(entries, spark.createDataFrame([(t,) for t in texts], "text string"), ngram_join.Threshold())
    assert {frozenset(r) for r in links.collect()} == {frozenset(ids)}
