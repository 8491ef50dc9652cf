"""Verdicts on urls: rules on hosts and paths, and for the rest a classifier that learns from them.

Host names run words together. They are split by the most probable sequence of words (Viterbi
over word frequencies), and a multinomial naive Bayes classifier scores the words of host and
path. Frequencies and weights stay in tables; every slice of the urls is joined to those it needs.
"""

from __future__ import annotations

import re
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Urls that are split and judged together, at most.
URLS_PER_SLICE = 20_000
#: Longest word that names are split into: no part of a host name between dots is longer.
LONGEST_WORD = 63
SPLIT_AT_HAND = 100_000
PIECE = re.compile(r"[^\W\d_]+|\d+")

Rules = list[tuple[str, str]]
"""Verdict (``allow`` or ``block``) and rule: a host, a slash, and the start of a path."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to a slash, query or fragment, and the path; A-Z in the host become a-z."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Rules) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule that fits a host or its subdomains and the start of the path."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


class Segmenter:
    """Splits run-together words by the frequencies of single ones, out of ``total`` words."""

    def __init__(self, counts: dict[str, int], total: int):
        self.cost = {word: log(total / n) for word, n in counts.items()}
        # An unknown string costs as much as a word of one occurrence, and more with each character.
        self.unknown, self.per_character = log(total), log(27)
        self.at_hand: dict[str, list[str]] = {}

    def split(self, text: str) -> list[str]:
        if text not in self.at_hand:
            if len(self.at_hand) > SPLIT_AT_HAND:
                self.at_hand.clear()
            self.at_hand[text] = self._split(text)
        return self.at_hand[text]

    def _split(self, text: str) -> list[str]:
        best, last = [0.0], [0]
        for end in range(1, len(text) + 1):
            costs = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = text[start:end]
                costs.append((best[start] + self.cost.get(word, self.unknown + self.per_character * len(word)), start))
            cost, start = min(costs)
            best.append(cost)
            last.append(start)
        words, end = [], len(text)
        while end:
            words.append(text[last[end] : end])
            end = last[end]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host's labels, its last label whole, and words of the path; numbers count as one token."""
        *labels, top = host.split(".")
        words = [w for label in labels for part in PIECE.findall(label) for w in self.split(part)]
        found = [f"host:{w}" for w in words] + [f"top:{top}"] * bool(top)
        found += [f"path:{w}" for part in PIECE.findall(path.lower()) for w in self.split(part)]
        return [re.sub(r":\d+$", ":0", t) for t in found]


def _possible_words(batches):
    """(slice, word) of every string that a host or path could be split into, once for each slice of a batch."""
    for batch in batches:
        pieces = {(k, p) for k, host, path in zip(*(c.to_pylist() for c in batch.columns), strict=True) for p in PIECE.findall(f"{host} {path.lower()}")}
        found = {(k, p[a:b]) for k, p in pieces if not p.isdigit() for a in range(len(p)) for b in range(a + 1, min(len(p), a + LONGEST_WORD) + 1)}
        slices, words = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), pa.array(words, pa.string())], ["slice", "word"])


def judge_urls(pages: DataFrame, words: DataFrame, rules: Rules) -> DataFrame:
    """Every row's ``page_id`` with ``host``, ``path``, ``rule``, ``verdict`` and ``tokens``.

    ``pages`` needs ``page_id`` and ``url``; ``words`` (one column of texts) tells how often words
    occur. A rule's verdict stands. Other urls are scored by the tokens of those that rules judge,
    and blocked where ``block`` is likelier; without a rule's verdict to learn from, and for a
    null url or one without ``://``, whose host and path are empty, the prior decides, or ``allow``.
    """
    words = words.toDF("text")  # a column named after an expression can't be found by that name
    counts = words.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = counts.where(F.length("word") <= LONGEST_WORD).groupBy("word").count().checkpoint()
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 1

    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
    columns = [*parts.columns, "tokens"]
    # Numbers begin anew with each partition, so slices are even whatever the urls are.
    parts = parts.withColumn("slice", F.floor(F.monotonically_increasing_id() / URLS_PER_SLICE)).checkpoint()

    def split(urls: pa.Table, known: pa.Table) -> pa.Table:
        segmenter = Segmenter(dict(zip(known["word"].to_pylist(), known["count"].to_pylist(), strict=True)), total)
        tokens = [segmenter.tokens(host, path) for host, path in zip(urls["host"].to_pylist(), urls["path"].to_pylist(), strict=True)]
        return urls.append_column("tokens", pa.array(tokens, pa.list_(pa.string())))

    known = parts.select("slice", "host", "path").mapInArrow(_possible_words, "slice long, word string").distinct().join(counts, "word")
    with_tokens = parts.withColumn("tokens", F.array().cast("array<string>")).schema
    tokens = parts.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(split, with_tokens).checkpoint()

    judged, others = tokens.where("verdict is not null"), tokens.where("verdict is null")
    urls = {r["verdict"]: r["count"] for r in judged.groupBy("verdict").count().collect()}
    by_token = judged.select(F.explode("tokens").alias("token"), "verdict").groupBy("token")
    by_token = by_token.agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block"))).checkpoint()
    allow, block, kinds = (x or 0 for x in by_token.agg(F.sum("allow"), F.sum("block"), F.count("*")).first())
    weight = F.log((F.col("block") + 1) / (block + kinds + 1)) - F.log((F.col("allow") + 1) / (allow + kinds + 1))
    prior = log((urls.get("block", 0) + 1) / (urls.get("allow", 0) + 1)) if urls else -1.0

    def judge(urls: pa.Table, known: pa.Table) -> pa.Table:
        weights = dict(zip(known["token"].to_pylist(), known["weight"].to_pylist(), strict=True))
        found = ["block" if prior + sum(weights.get(t, 0.0) for t in words) > 0 else "allow" for words in urls["tokens"].to_pylist()]
        return urls.set_column(urls.column_names.index("verdict"), "verdict", pa.array(found, pa.string()))

    weights = others.select(F.col("slice").alias("of"), F.explode("tokens").alias("token")).distinct().join(by_token.select("token", weight.alias("weight")), "token")
    others = others.groupBy("slice").cogroup(weights.groupBy("of")).applyInArrow(judge, tokens.schema)
    return judged.union(others).select(columns)
