"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer file.

The most frequent words of the corpus are encoded once and compiled into a lexicon that all
tasks map into memory; other words are merged exactly. Both give the ids of the tokenizer's
own merge rules, so the lexicon only saves time.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections import Counter
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.frequent import most_frequent
from roadcast.llm.transducer import LONGEST_WORD, Lexicon, compile_lexicon

#: Words in the lexicon, at most.
LEXICON_WORDS = 200_000
#: Words whose ids a task keeps at hand, and counts before it passes them on.
WORDS_AT_HAND = 400_000

#: Letters and numbers of Unicode 16, which the tokenizers know and older Python tables lack.
LETTERS_16 = (
    "\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
    "\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0"
)
NUMBERS_16 = (
    "\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    "\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa"
)
#: Unicode's White_Space characters.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _members(major: str) -> str:
    """The characters of a major category, as ranges for a regular expression."""
    held = np.array([unicodedata.category(chr(c))[0] == major for c in range(sys.maxunicode + 1)], dtype=np.int8)
    edges = np.diff(held, prepend=0, append=0)
    ranges = zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True)
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in ranges)


def split_pattern() -> str:
    """The tokenizer's pattern for pieces: contractions, then runs of letters, numbers, others or white space."""
    letters, numbers = _members("L") + LETTERS_16, _members("N") + NUMBERS_16
    return (
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def _byte_of_character() -> dict[str, int]:
    """The printable characters by which tokenizer files write bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizer:
    """Merge rules, pieces and special strings of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"]:
            raise ValueError(f"{path}: only byte-level BPE without normalizer and prefix space is supported")
        byte_of, vocabulary = _byte_of_character(), model["vocab"]
        self.pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in vocabulary.items()}
        self.first = [vocabulary[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {vocabulary[a] << 32 | vocabulary[b]: (rank << 32 | vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.first_pairs = [self.merges.get(a << 32 | b, sys.maxsize) for a in self.first for b in self.first]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in content["added_tokens"]):
            raise ValueError(f"{path}: special strings that take in their surroundings aren't supported")
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.pattern = split_pattern()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: the lowest-ranked pair of neighbours is joined until none is left."""
        first, first_pairs, get, none = self.first, self.first_pairs, self.merges.get, sys.maxsize
        ids = [first[b] for b in piece]
        if len(ids) > 400:
            return self._merge_long(ids)
        pairs = [first_pairs[a << 8 | b] for a, b in zip(piece, piece[1:], strict=False)]
        while pairs:
            best = min(pairs)
            if best == none:
                break
            k = pairs.index(best)
            merged = ids[k] = best & 0xFFFFFFFF
            del ids[k + 1], pairs[k]
            if k:
                pairs[k - 1] = get(ids[k - 1] << 32 | merged, none)
            if k < len(pairs):
                pairs[k] = get(merged << 32 | ids[k + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """As ``merge``, with a heap and links between neighbours, for pieces of any length."""
        get, end = self.merges.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(m, k, k + 1) for k in range(end - 1) if (m := get(ids[k] << 32 | ids[k + 1])) is not None]
        heapify(heap)
        while heap:
            merged, k, right = heappop(heap)
            if ids[k] < 0 or after[k] != right or right == end or get(ids[k] << 32 | ids[right]) != merged:
                continue
            ids[k], ids[right] = merged & 0xFFFFFFFF, -1
            after[k] = after[right]
            if after[k] < end:
                before[after[k]] = k
            for a in (before[k], k):
                if a >= 0 and after[a] < end and (m := get(ids[a] << 32 | ids[after[a]])) is not None:
                    heappush(heap, (m, a, after[a]))
        return [i for i in ids if i >= 0]


class Encoder(dict):
    """Packed ids of words at hand. A word is what follows a plain space up to the next one, with that space.

    A space stands alone or before other white space only where a word is empty or has white
    space at an end. Such a word has no ids of its own: the piece at that place reaches
    beyond it, and the text is split as a whole.

    An encoder is sent to tasks without its words; a worker process keeps them from task to
    task. When there are too many, those not used again since the last such time are dropped.
    """

    def __init__(self, tokenizer: Tokenizer, lexicon: bytes | None):
        super().__init__()
        self.tokenizer, self.packed = tokenizer, lexicon
        self.lexicon = Lexicon(lexicon) if lexicon else None
        self.older: dict[str, bytes] = {}
        self.split = re.compile(tokenizer.pattern).findall
        self.marks = {mark: self.pieces(mark) for mark in ",."}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(tokenizer.special, key=len, reverse=True))) + ")")

    def __reduce__(self):
        return Encoder, (self.tokenizer, self.packed)

    def pieces(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            ids += self.tokenizer.merge(piece.encode())
        return array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        ids = self.older.get(word)
        if ids is None and word[-1] in ",." and word[:-1].isalpha():  # the mark is a piece of its own
            ids = self[word[:-1]] + self.marks[word[-1]]
        if ids is None and self.lexicon:
            ids = self.lexicon.get(word.encode())
        if ids is None and word.isalpha() and word.isascii():  # one piece
            ids = array("i", self.tokenizer.merge(b" " + word.encode())).tobytes()
        elif ids is None:
            ids = self.pieces(" " + word)
        if len(self) >= WORDS_AT_HAND // 2:
            self.older = dict(self)
            self.clear()
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def plain(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            packed = list(map(self.__getitem__, words))
            if None not in packed:
                return self.pieces(first) + b"".join(packed)
        return self.pieces(text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 4-byte integers; special strings in it have ids of their own."""
        special = self.tokenizer.special
        if not any(s in text for s in special):
            return self.plain(text)
        parts = self.apart.split(text)
        return b"".join(np.int32(special[p]).tobytes() if p in special else self.plain(p) for p in parts)


def _count_words(batches):
    counts: Counter = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(filter(None, (text.as_py() or "").split(" ")[1:]))
            if len(counts) > WORDS_AT_HAND:
                yield rows()
                counts.clear()
    yield rows()


def build_lexicon(texts: DataFrame, tokenizer: Tokenizer, words: int = LEXICON_WORDS) -> bytes:
    """Packed lexicon of the most frequent words of a one-column table of texts, counted over all of them."""
    counts = texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.where((F.col("n") > 1) & (F.octet_length("word") < LONGEST_WORD)).checkpoint()
    encoder = Encoder(tokenizer, None)
    frequent = most_frequent(counts, "n", words).select("word").toArrow()["word"].to_pylist()
    return compile_lexicon({w.encode(): ids for w in frequent if (ids := encoder[w]) is not None})


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in place of column ``text``.

    The ids equal those of the ``tokenizers`` library without special tokens added; special
    strings that a text holds become their ids. A null or empty text has an empty list. All
    other columns stay; one named ``ids`` is replaced.
    """
    tokenizer = Tokenizer(tokenizer_path)
    lexicon = build_lexicon(docs.select(F.col(text).cast("string")), tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer, lexicon))
    kept = [c for c in docs.columns if c not in (text, ids)]

    def rows(batches):
        encoder = shared.value
        for batch in batches:
            packed = [encoder.encode(t.as_py() or "") for t in batch.column(0)]
            ends = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists], [*kept, ids])

    chosen = docs.select(F.col(text).cast("string"), *(F.col(f"`{c}`") for c in kept))
    schema = chosen.select(*(f"`{c}`" for c in kept), F.lit(None).cast("array<int>").alias(ids)).schema
    return chosen.mapInArrow(rows, schema)


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with column ``text``: the text of the ids, special tokens included.

    Bytes that aren't UTF-8, as a cut list of ids may leave, become replacement characters;
    unknown ids are left out. A null list gives an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path).pieces)
    kept = [c for c in encoded.columns if c != text]
    at = kept.index(ids)

    def rows(batches):
        table = shared.value
        pieces = [table.get(i, b"") for i in range(max(table) + 2)]  # the last one, at -1, is empty
        for batch in batches:
            lists = batch.column(at).fill_null([]) if batch.column(at).null_count else batch.column(at)
            flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            flat = np.where((flat < 0) | (flat >= len(pieces)), -1, flat)
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths()))).tolist()
            texts = [b"".join(map(pieces.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, text])

    chosen = encoded.select(*(f"`{c}`" for c in kept))
    return chosen.mapInArrow(rows, chosen.withColumn(text, F.lit("")).schema)
