"""Finds credentials in texts: by known forms, and by how random a string is.

Known forms are password-like assignments, cloud access keys and hex runs. All other long
strings go through a battery of tests for the encoding they seem to be in:
an even use of its alphabet (chi-squared), the number of runs above and below its middle, the
correlation of neighbours, and in one case of letters how likely it is to have no digit. Strings that depart from randomness are sorted out at a
controlled rate of false discoveries, separately by length, since short strings depart less
clearly; those that remain are reported. All of it is made of column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.sources.workspace import fresh_path

#: Forms by kind, in the order that spans of equal start are listed in: pattern, least length, group that the length is of.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    # Matches of these two are whole runs, so the least length can stand in the pattern.
    "access": (r"AKIA[A-Z0-9]{14,}", 18, 0),
    "hex": (r"[0-9a-f]{16,}", 16, 0),
}
KINDS = [*FORMS, "random"]

_RUN = "A-Za-z0-9+/_-"
#: Whole runs of 20 characters or more.
CANDIDATE = rf"(?<![{_RUN}])[{_RUN}]{{20,}}"
#: Encodings by the characters they use, the first that fits a string: pattern and alphabet in order of value.
ENCODINGS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
#: Lengths from which a new class begins.
LENGTHS = [20, 28, 40, 64, 128]
#: Share of random strings among those sorted out as not random.
FALSE_DISCOVERIES = 0.05


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, found) of every match, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(match)).alias("out"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(pairs, first, add)["out"]).otherwise(first["out"])


def _long_enough(matches: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(matches, lambda m: F.length(F.regexp_extract(m["found"], pattern, group)) >= least)


def _numbered(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("k"), m["end"].alias("end")))


def _departure(found: Column) -> Column:
    """Probability that a random string looks as uneven as ``found``, by the test that says so most clearly."""
    alphabet = reduce(lambda rest, e: F.when(found.rlike(e[0]), F.lit(e[1])).otherwise(rest), reversed(ENCODINGS[:-1]), F.lit(ENCODINGS[-1][1]))
    size, n = F.length(alphabet).cast("double"), F.length(found).cast("double")
    characters = F.split(found, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(found, c, F.lit(""))), F.lit(2.0)))
    even = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))

    values = F.transform(characters, lambda c: F.instr(alphabet, c).cast("double") - (size + 1) / 2)
    neighbours = F.arrays_zip(F.slice(values, 1, F.length(found) - 1).alias("a"), F.slice(values, 2, F.length(found) - 1).alias("b"))
    changes = F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + (F.signum(p["a"]) != F.signum(p["b"])).cast("double"))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    variance = (size * size - 1) / 12
    serial = F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + p["a"] * p["b"]) / (variance * F.sqrt(n - 1))

    z = F.greatest(F.abs(even), F.abs(runs), F.abs(serial))
    digits = F.length(F.regexp_replace(alphabet, "[^0-9]", ""))
    # Letters of both cases are random enough for keys of letters alone; in one case they are mostly words.
    no_digit = F.when(found.rlike("[0-9]") | (size > 36), 1.0).otherwise(F.pow(1 - digits / size, n))
    # Both tails of the normal distribution for three of the four tests.
    return F.least(F.lit(1.0), 4 * F.exp(-0.717 * z - 0.416 * z * z), 4 * no_digit)


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with the spans of secrets in ``text``: an array of ``kind``, ``start`` and ``end``.

    Positions are code points, the end exclusive; spans are in order of start, then as in
    ``KINDS``. Spans of a known form always stay; a random string that overlaps one isn't
    listed again. A null or empty text has none. A column with the new one's name is replaced.
    The result is read from a table in the work folder.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.drop(spans).withColumn("_content", content)
    for kind, (pattern, least, group) in FORMS.items():
        found = found.withColumn(f"_{kind}", _matches(F.col("_content"), pattern))
        if group:
            found = found.withColumn(f"_{kind}", _long_enough(F.col(f"_{kind}"), pattern, group, least))
    found = found.withColumn("_random", _matches(F.col("_content"), CANDIDATE)).drop("_content")
    known = F.concat(*(F.col(f"_{kind}") for kind in FORMS))
    found = found.withColumn("_random", F.filter("_random", lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))))
    found = found.withColumn(
        "_random",
        F.transform("_random", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), _departure(m["found"]).alias("p"))),
    )
    for kind in FORMS:
        found = found.withColumn(f"_{kind}", F.transform(f"_{kind}", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    path = fresh_path(docs.sparkSession, "secret-candidates")
    found.write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    limits = _limits(found.select(F.inline("_random")))

    def kept(match: Column) -> Column:
        limit = reduce(lambda rest, k: F.when(match["end"] - match["start"] >= LENGTHS[k], F.lit(limits.get(k, 0.0))).otherwise(rest), range(len(LENGTHS)), F.lit(0.0))
        return match["p"] > limit

    found = found.withColumn("_random", F.filter("_random", kept))
    named = [_numbered(F.col(f"_{kind}"), k) for k, kind in enumerate(KINDS)]
    names = F.array(*map(F.lit, KINDS))
    ordered = F.transform(F.array_sort(F.concat(*named)), lambda m: F.struct(names[m["k"]].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return found.withColumn(spans, ordered).drop(*(f"_{kind}" for kind in KINDS))


def _limits(candidates: DataFrame) -> dict[int, float]:
    """By length class, the probability up to which strings count as not random (Benjamini-Hochberg).

    Probabilities are counted in steps of a twentieth of a power of ten, so the table of counts is small.
    """
    length = F.col("end") - F.col("start")
    group = sum(((length >= n).cast("int") for n in LENGTHS[1:]), F.lit(0))
    steps = candidates.select(group.alias("class"), F.least(F.lit(6000), F.floor(-20 * F.log10(F.greatest("p", F.lit(1e-300))))).alias("step")).groupBy("class", "step").count()
    by_class = Window.partitionBy("class")
    rank = F.sum("count").over(by_class.orderBy(F.col("step").desc()))
    ranked = steps.select("class", F.pow(F.lit(10.0), -F.col("step") / 20).alias("p"), (rank / F.sum("count").over(by_class)).alias("share"))
    rejected = ranked.where(F.col("p") <= FALSE_DISCOVERIES * F.col("share")).groupBy("class").agg(F.max("p").alias("p"))
    return {r["class"]: r["p"] for r in rejected.collect()}


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced; spans that overlap become one mask.

    The text is cut into characters once and joined again from what lies between the spans, so
    the work doesn't grow with spans times text.
    """

    def grow(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = F.concat(merged, F.array(F.struct(span["start"].alias("start"), span["end"].alias("end"))))
        return F.when(span["start"] < last["end"], F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined))).otherwise(apart)

    # A span of nothing before the text and one behind it bound the first and the last gap.
    edge = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
    merged = F.aggregate(spans, edge, grow)

    def put(parts: Column) -> Column:
        characters, merged = parts["characters"], parts["merged"]
        behind = F.concat(F.slice(F.transform(merged, lambda s: s["start"]), 2, F.size(merged)), F.array(F.size(characters)))
        gaps = F.zip_with(merged, behind, lambda s, end: F.array_join(F.slice(characters, s["end"] + 1, end - s["end"]), ""))
        return F.array_join(gaps, mask)

    parts = F.array(F.struct(F.split(text, "").alias("characters"), merged.alias("merged")))
    return F.when(F.size(spans) > 0, F.transform(parts, put)[0]).otherwise(text)
