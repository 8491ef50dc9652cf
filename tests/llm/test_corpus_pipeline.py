"""The pipeline over a small made-up corpus. The credential in it is invented."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_reject_what_they_should_and_keep_the_rest(spark):
    rng = random.Random(9)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) for _ in range(n))

    item, copied = text(30), text(80)
    docs = [(k, text(60), "en", "s", 7) for k in range(40)]
    docs += [(50, text(20) + " you idiot", "en", "s", 7), (51, copied, "en", "s", 7), (52, copied + " end", "en", "s", 7), (52, copied + " end", "en", "s", 7)]
    docs += [(53, text(9) + " " + item + " " + text(9), "en", "s", 7), (54, "password=abcdefghijklmnop ok", "en", "s", 7)]
    docs += [(None, "no id", None, None, None), (55, None, "en", "s", None), (56, "", "en", "s", 0), (3, docs[3][1], "en", "s", 7)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id: r for r in rows}
    assert set(kept) == {*range(40), 51, 54, None, 55, 56} and len(rows) == len(kept)
    assert kept[54].n_chars == len("[secret] ok") and kept[55].n_tokens == 0 < kept[1].n_tokens
