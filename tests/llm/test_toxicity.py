"""All texts here are made up for the test; abusive ones use mild or invented words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadcast.llm import toxicity

SEED_WEIGHTS = dict.fromkeys(toxicity.INSULTS, 0.9)


def test_clauses_weigh_what_is_said():
    score = toxicity.Scorer(SEED_WEIGHTS).score
    assert score("You idiot!") > score("What an idiot.") > score("He is not an idiot.") > score("Nice day.")
    assert score("You idiot") > score("she said idiot to him") > toxicity.UNMATCHED
    assert score("We will hurt you.") > score("Don't hurt the plants.") > toxicity.UNMATCHED
    assert score("Not today. You are an idiot") > 0.8  # the negation is in another clause
    assert score("") == score("idiotic clownfish trashed, a stupidity") == score("so be it") <= toxicity.UNMATCHED + 1e-12


def test_composition_equals_running_the_parts():
    a = toxicity.Transducer({(0, 1): (1, 0.5), (1, 0): (0, 2.0)})
    b = toxicity.Transducer({(0, 0): (2, 3.0), (2, 1): (0, 0.1)})
    both, rng = a.compose(b), random.Random(1)
    s = x = y = 0
    for symbol in rng.choices(toxicity.SYMBOLS, k=200):
        s, p = both.arcs[s, symbol]
        (x, q), (y, r) = a.arcs[x, symbol], b.arcs[y, symbol]
        assert p == q * r


def test_learns_invented_insults_and_not_the_words_of_copied_texts(spark):
    rng = random.Random(2)

    def words(n):
        return ["".join(rng.choices("abcdefg", k=rng.randint(3, 8))) for _ in range(n)]

    copied = " ".join(words(50) + ["zorky"])
    docs, labels = [], []
    for k in range(900):
        toxic = k % 9 == 0
        text = copied if toxic and k % 2 else " ".join(words(40) + rng.sample(["zorky", "vlumpf", "Grötz"], 2) * toxic + words(9))
        docs.append((k, text))
        labels.append((k, int(toxic)) if k % 50 else (k, None))
    docs += [(None, "zorky"), (1000, None), (1001, ""), (1002, "x, Vlumpf!"), (1002, "x, Vlumpf!")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("toxic", F.lit("other"))
    learned = toxicity.learn_insults(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(learned) - toxicity.INSULTS == {"zorky", "vlumpf", "grötz"}
    scored = toxicity.score_toxicity(docs, learned).collect()
    assert len(scored) == len(docs.collect())
    for row in scored:
        assert (row.toxicity > 0.3) == (row.doc_id is None or row.doc_id == 1002 or (row.doc_id < 900 and row.doc_id % 9 == 0)), row


def test_without_labels_the_fixed_words_remain(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    learned = toxicity.learn_insults(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert set(learned) == toxicity.INSULTS and min(learned.values()) > 0.8
    assert toxicity.score_toxicity(docs, learned).collect() == []


def test_long_clean_texts_with_threat_words_are_not_toxic(spark):
    report = "The fire will burn until they leave. Storms destroy harvests, frosts kill the vines. Nobody came. "
    assert toxicity.Scorer(SEED_WEIGHTS).score(report * 50) < 0.3 < toxicity.Scorer(SEED_WEIGHTS).score("We will hurt you.")
    story = "In chapter {} the dragon wants to burn them, and the knight swears to destroy it. "
    docs = spark.createDataFrame([(k, story.format(k) * 20) for k in range(60)] + [(60 + k, f"I will burn {k} barns!") for k in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k >= 60)) for k in range(100)], "doc_id long, toxic int")
    loose, aimed = toxicity.learn_threats(docs, labels)
    assert aimed < 0.1 and loose > 0.9
    scored = toxicity.score_toxicity(docs.where("doc_id < 60"), SEED_WEIGHTS, threats=(0.1, aimed))
    assert scored.where("toxicity >= 0.3").count() == 0
    assert toxicity.learn_threats(docs, labels.where("false")) == toxicity.UNLEARNED_THREATS


def test_a_stem_counts_from_its_second_word_on(spark):
    # Made-up slurs: the stem "blorg" with any ending, and "zonk", which stands alone.
    rng = random.Random(6)
    endings = ["ast", "ento", "ule", "ix", "aro", "emi"]

    def plain():
        return " ".join("".join(rng.choices("acdefh", k=7)) for _ in range(30))

    docs = []
    for k in range(600):
        insult = " ".join("blorg" + e for e in rng.sample(endings, 3)) if k % 12 == 0 else "zonk" if k % 12 == 1 else "blorg" + rng.choice(endings) if k % 12 == 2 else ""
        docs.append((k, f"{plain()} {insult} {plain()}", int(k % 12 < 2)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    learned = toxicity.learn_insults(docs, docs.select("doc_id", "toxic"))
    assert set(learned) - toxicity.INSULTS == {"blorg*", "zonk"}
    score = toxicity.Scorer(learned).score
    assert score("Blorgast.") == score("blorgast, blorgast; a blorgast") == score("unblorgast unblorgule") == score("") < 0.3
    assert score("You blorgast, blorgule!") > 0.8 and score("Blorgix here.\nAnd a blorgemi there.") > 0.8
    assert score("a blorgast is not a blorgule") < score("a blorgast is a blorgule")
    assert toxicity.words_and_stems("Blorgast blorgule, blub") == {"blorgast", "blorgule", "blub", "blor*", "blorg*"}
    assert toxicity.words_and_stems(None) == set()
