from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from roadcast.llm import bpe
from roadcast.llm.transducer import Lexicon, compile_lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Texts made up for the test, with white space, scripts and special strings in odd places.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\n\nb \n c\t d\r\n",
    "it's we'll THEY'RE 'd x'tis",
    "price: 1,234.50€ ½ ² Ⅷ",
    "naïve Straße 東京 हिन्दी 👩‍👩‍👧 é́",
    "<|endoftext|>",
    "a <|endoftext|>b<|endoftext|> <|endof",
    " x  y　\u0085z\x1c q",
    "\U00010d4a\U00010d40 \U0001e5f1 \u088f \ua7dc",
    "x" * 3000 + " " + "ab" * 900 + "!" * 700,
    "the same words the same words the same words",
]


def test_encodes_and_decodes_like_the_library(spark):
    library, rng = Library.from_file(PATH), random.Random(4)
    alphabet = "ab cd  efé\n\t'sstre19%<|>  東"
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected, repr(texts[row.doc_id])
        assert row.text == library.decode(expected, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_empty_table_and_broken_ids(spark):
    assert bpe.encode(spark.createDataFrame([], "text string, n long"), PATH).collect() == []
    rows = spark.createDataFrame([(None,), ([],), ([262, None, -5, 99999999],), ([161],)], "ids array<int>")
    assert [r.text for r in bpe.decode(rows, PATH).collect()] == ["", "", " the", "�"]


def test_lexicon_holds_exactly_its_words():
    rng = random.Random(5)
    words = {bytes(rng.choices(b"abcd", k=rng.randint(1, 9))): np.arange(rng.randint(0, 4), dtype=np.int32).tobytes() for _ in range(3000)}
    lexicon = Lexicon(compile_lexicon(words))
    for word, ids in words.items():
        assert lexicon.get(word) == ids
    others = [bytes(rng.choices(b"abcde", k=rng.randint(0, 11))) for _ in range(3000)]
    assert all(lexicon.get(w) == words.get(w) for w in others)
    assert Lexicon(compile_lexicon({})).get(b"a") is None


def test_long_pieces_merge_like_short_ones():
    tokenizer, rng = bpe.Tokenizer(PATH), random.Random(6)
    for _ in range(200):
        piece = bytes(rng.choices(b"aabtheing ", k=rng.randint(1, 80)))
        assert tokenizer._merge_long([tokenizer.first[b] for b in piece]) == tokenizer.merge(piece)


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises((ValueError, KeyError, TypeError)):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
