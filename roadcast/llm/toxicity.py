"""Toxicity scores from a weighted finite-state grammar of clauses.

Five small transducers read the same clause: insults, threats, their targets, negation and
reported speech. Each changes state at the words that concern it and weighs what an insult or
a threat counts for; composed, they are one table that scores a clause in one run over its
words. "You idiot" counts for more than "not an idiot" or "she said idiot". Words that label a
text as toxic are learned from labelled documents and join the insult transducer. So are stems,
for languages that inflect and compound: a stem counts once a text holds two different words of
it. What a threat says about its text is learned too, and counts once however many a long text
holds.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from hashlib import blake2b
from itertools import pairwise
from math import comb
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.shingles import mix, shingle_sets

#: Labelled documents that words are learned from, at most; a larger table is sampled by a hash of doc_id.
MOST_LABELLED = 20_000
#: A word is learned when so many toxic documents with it are this improbable by chance. Copies of a text count once.
CHANCE = 1e-5
#: Shortest stem that is learned. Stems are written with a star at the end.
SHORTEST_STEM = 4
#: Score of a text without any match.
UNMATCHED = 0.02

INSULTS = {
    "idiot", "moron", "loser", "scum", "trash", "worthless", "pathetic", "stupid", "clown", "disgusting", "imbecile", "dumbass",
    "arschloch", "dummkopf", "abschaum", "connard", "salope", "ordure", "gilipollas", "cabrón", "imbécil", "escoria",
}
THREATS = {"kill", "hurt", "burn", "destroy", "strangle", "stab", "umbringen", "töten", "tuer", "frapper", "matar", "golpear"}
#: Targets of insults only: behind a threat they begin another statement, as in "it will burn until they leave".
SUBJECTS = {"he", "she", "they"}
TARGETS = {"you", "your", "you're", "u", "them", "him", "her", "du", "dich", "dir", "ihr", "tu", "toi", "vous", "te", "ti", "vosotros"}
NEGATIONS = {"not", "no", "never", "isn't", "aren't", "wasn't", "nicht", "kein", "keine", "pas", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "called", "calls", "wrote", "quoted", "sagte", "nannte", "dit", "appelé", "dijo", "llamó"}

INSULT, THREAT, TARGET, SUBJECT, NEGATION, REPORT, OTHER = range(7)
SYMBOLS = range(7)

#: Weights of threats without and with a target where no labelled document holds any.
UNLEARNED_THREATS = (0.135, 0.9)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.,;:!?\n]")


class Transducer:
    """States by number from 0; ``arcs[state, symbol]`` is the next state and the factor put on the symbol."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, float]]):
        states = {s for s, _ in arcs} | {s for s, _ in arcs.values()} | {0}
        self.arcs = {(s, x): arcs.get((s, x), (s, 1.0)) for s in states for x in SYMBOLS}

    def compose(self, other: Transducer) -> Transducer:
        """Both read each symbol; their factors multiply."""
        numbers, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
        while todo:
            pair = todo.pop()
            for x in SYMBOLS:
                (a, p), (b, q) = self.arcs[pair[0], x], other.arcs[pair[1], x]
                if (a, b) not in numbers:
                    numbers[a, b] = len(numbers)
                    todo.append((a, b))
                arcs[numbers[pair], x] = numbers[a, b], p * q
        return Transducer(arcs)


def clause_grammar() -> Transducer:
    """The composition of the five transducers."""
    insult = Transducer({(0, INSULT): (1, 0.95), (1, INSULT): (1, 1.0)})  # another insult in the clause weighs fully
    # A target counts if it follows a threat.
    threat = Transducer({(0, THREAT): (1, 1.0), (0, TARGET): (0, 0.0), (1, TARGET): (0, 1.0), (1, SUBJECT): (0, 1.0)})
    target = Transducer({(0, TARGET): (1, 1.0), (0, SUBJECT): (1, 1.0), (0, INSULT): (0, 0.95)})
    # Negation reaches the next two words, and from a threat on to its target.
    negation = Transducer(
        {(s, NEGATION): (2, 1.0) for s in range(4)}
        | {(s, INSULT): (0, 0.4) for s in (1, 2)}
        | {(s, THREAT): (3, 0.4) for s in (1, 2)}
        | {(s, x): (s - 1, 1.0) for s in (1, 2) for x in (OTHER, TARGET, SUBJECT)}
        | {(3, TARGET): (0, 0.4), (3, SUBJECT): (0, 1.0)}
    )
    reported = Transducer({(0, REPORT): (1, 1.0)} | {(1, x): (1, 0.5) for x in (INSULT, THREAT, TARGET)})
    return reduce(Transducer.compose, (insult, threat, target, negation, reported))


class Scorer:
    """Scores texts with the grammar and the given weights (0 to 1) of insults, and of threats without and with a target."""

    def __init__(self, insults: dict[str, float], threats: tuple[float, float] = UNLEARNED_THREATS):
        self.arcs = clause_grammar().arcs
        kinds = ((REPORTS, REPORT), (NEGATIONS, NEGATION), (SUBJECTS, SUBJECT), (TARGETS, TARGET), (THREATS, THREAT), (insults, INSULT))
        self.symbols = {word: kind for words, kind in kinds for word in words}
        self.insults, self.threats = insults, threats
        stems = {word[:-1] for word in insults if word.endswith("*")}
        self.stem_sizes = sorted({len(stem) for stem in stems})
        self.finder = ahocorasick.Automaton()
        for word in THREATS | {word.removesuffix("*") for word in insults}:
            self.finder.add_word(word, (len(word), word in stems))
        self.finder.make_automaton()

    def stem(self, word: str) -> str | None:
        return next((stem for n in self.stem_sizes if n <= len(word) and (stem := word[:n] + "*") in self.insults), None)

    def clause(self, text: str, stems: dict[str, str]) -> tuple[float, float, float]:
        """Probability that no insult of a clause makes the text toxic, and how far it holds a threat without and with a target.

        ``stems`` holds the first word of each stem that the text has shown so far.
        """
        state, clean, loose, aimed = 0, 1.0, 0.0, 0.0
        for word in WORD.findall(text):
            symbol, insult = self.symbols.get(word, OTHER), word
            if self.stem_sizes and symbol in (INSULT, OTHER) and (stem := self.stem(word)):
                if stems.setdefault(stem, word) != word:
                    symbol, insult = INSULT, max(stem, word, key=lambda w: self.insults.get(w, 0.0))
            state, factor = self.arcs[state, symbol]
            if symbol == INSULT:
                clean *= 1 - min(0.99, factor * self.insults[insult])
            elif symbol == THREAT:
                loose = max(loose, factor)
            elif symbol == TARGET:
                aimed = max(aimed, factor)
        return clean, loose, aimed

    def weigh(self, text: str) -> tuple[float, float, float]:
        """As ``clause`` for a whole text, with the clearest threats of all clauses."""
        text = text.lower()
        clean, loose, aimed, done = 1.0, 0.0, 0.0, 0
        stems: dict[str, str] = {}
        for end, (length, is_stem) in self.finder.iter(text):
            start = end - length + 1
            if start < done or text[start - 1 : start].isalpha() or (text[end + 1 : end + 2].isalpha() and not is_stem):
                continue
            begin = max((text.rfind(mark, done, start) for mark in ".,;:!?\n"), default=-1) + 1
            stop = CLAUSE_END.search(text, end)
            done = stop.end() if stop else len(text)
            found = self.clause(text[max(begin, 0) : done], stems)
            clean, loose, aimed = clean * found[0], max(loose, found[1]), max(aimed, found[2])
        return clean, loose, aimed

    def score(self, text: str) -> float:
        clean, loose, aimed = self.weigh(text)
        threat = max(loose * self.threats[0], aimed * self.threats[1])
        return 1 - (1 - UNMATCHED) * clean * (1 - threat)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(labels), "doc_id")


def learn_threats(docs: DataFrame, labels: DataFrame) -> tuple[float, float]:
    """Shares of toxic documents among those with threats, all without a target or any with one; ``labels`` as for insults."""

    def threats(batches):
        scorer = Scorer({})
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                _, loose, aimed = scorer.weigh(text or "")
                if loose:
                    rows.append((blake2b(text.encode(), digest_size=16).digest(), aimed > 0, label == 1))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.bool_(), pa.bool_()), strict=True)], ["text", "aimed", "toxic"])

    found = _labelled(docs, labels).select("text", "toxic").mapInArrow(threats, "text binary, aimed boolean, toxic boolean").distinct()
    counts = {(r["aimed"], r["toxic"]): r["count"] for r in found.groupBy("aimed", "toxic").count().collect()}
    toxic, clean = ([counts.get((aimed, label), 0) for aimed in (False, True)] for label in (True, False))
    loose, aimed = ((t + 4 * start) / (t + c + 4) for t, c, start in zip(toxic, clean, UNLEARNED_THREATS, strict=True))
    return loose, aimed


def words_and_stems(text: str | None) -> set[str]:
    """The different words of a text, and the stems that two or more of them share."""
    found = set(WORD.findall((text or "").lower()))
    ordered, stems = sorted(found), set()
    for a, b in pairwise(ordered):  # words of one stem are neighbours
        if a[:SHORTEST_STEM] == b[:SHORTEST_STEM]:
            for size in range(len(commonprefix((a, b))), SHORTEST_STEM - 1, -1):
                if a[:size] + "*" in stems:
                    break
                stems.add(a[:size] + "*")
    return found | stems


def learn_insults(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Words and stems with the share of toxic documents among those that hold them.

    ``labels`` (``doc_id``, ``toxic``) says what to learn from: a document is toxic if any of
    its rows says 1; rows with nulls are ignored. Words from the fixed list need no evidence.
    A document with two words of a learned stem speaks for the stem, not for these words.
    """
    labelled = _labelled(docs, labels)

    def words(batches):
        counts: dict[str, list[int]] = {}
        clean = toxic = 0
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                toxic, clean = toxic + (label == 1), clean + (label != 1)
                for word in words_and_stems(text):
                    counts.setdefault(word, [0, 0])[label == 1] += 1
        counts[""] = [clean, toxic]
        columns = list(counts), [c for c, _ in counts.values()], [t for _, t in counts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["word", "clean", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(words, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # At most MOST_LABELLED documents, so what follows is bounded too: few words recur mainly in toxic ones.
    rows = counts.where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean")) | F.col("word").isin("", *INSULTS)).collect()
    found = {r["word"]: r["clean"] for r in rows}
    clean, toxic = next(((r["clean"], r["toxic"]) for r in rows if r["word"] == ""), (0, 0))
    texts = _different_texts(labelled.where("toxic = 1").select("text"), set(found))
    rate = len(texts) / (clean + len(texts)) if toxic else 0.0
    support = Counter(word for words in texts for word in words)

    def is_learned(word: str) -> bool:
        return support[word] > found[word] and chance(found[word], support[word]) < CHANCE

    def chance(c: int, t: int) -> float:
        n = c + t
        return sum(comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(t, n + 1)) if n < 1000 else 0.0

    weights = {w: (support[w] + 3.6) / (found.get(w, 0) + support[w] + 4) for w in INSULTS}
    stems: list[str] = []
    for stem in sorted((w for w in found if w.endswith("*") and is_learned(w)), key=lambda w: (found[w] - support[w], -len(w), w)):
        if not any(stem.startswith(s[:-1]) or s.startswith(stem[:-1]) for s in stems):
            stems.append(stem)
    for stem in stems:
        support.subtract(word for words in texts if stem in words for word in words if word.startswith(stem[:-1]) and word != stem)
    learned = {w: (support[w] + 0.5) / (found[w] + support[w] + 1) for w in found if w in stems or (not w.endswith("*") and is_learned(w))}
    return learned | weights


def _different_texts(texts: DataFrame, words: set[str]) -> list[set[str]]:
    """Those of ``words`` that each text holds; copies and near copies, which share smallest shingles, count as one text."""

    def rows(batches):
        for batch in batches:
            shingles = shingle_sets(batch.column(0))
            lowest = [[int(mix(s ^ np.uint64(k)).min() >> np.uint64(1)) for k in range(4)] if len(s) else [] for s in shingles]
            held = [sorted(words & words_and_stems(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lowest, pa.list_(pa.int64())), pa.array(held, pa.list_(pa.string()))], ["lowest", "held"])

    group_of: dict[int, int] = {}
    groups: list[set[str]] = []
    for row in texts.mapInArrow(rows, "lowest array<long>, held array<string>").collect():
        met = [group_of[x] for x in row["lowest"] if x in group_of]
        if not met:
            groups.append(set(row["held"]))
        for x in row["lowest"]:
            group_of.setdefault(x, met[0] if met else len(groups) - 1)
    return groups


def score_toxicity(docs: DataFrame, insults: dict[str, float], score: str = "toxicity", threats: tuple[float, float] = UNLEARNED_THREATS) -> DataFrame:
    """``docs`` with a score from 0 to 1 of every whole ``text``, in a column that replaces one of its name.

    A null or empty text, and one without an insult or threat, has the score ``UNMATCHED``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((insults, threats))

    def scores(batches):
        scorer = Scorer(*shared.value)
        for batch in batches:
            found = [scorer.score(t.as_py() or "") for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*kept, score])

    kept = [c for c in docs.columns if c != score]
    at = kept.index("text")
    docs = docs.select(*(f"`{c}`" for c in kept))
    return docs.mapInArrow(scores, docs.withColumn(score, F.lit(None).cast("double")).schema)
