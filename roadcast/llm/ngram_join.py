"""Similarity join of documents on word shingles, and the groups that it links.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. The join is exact and treats sets by size:

* A small ("light") set lists its subsets of the size that two linked sets must share.
  Sets that meet in such a subset are linked; nothing is left to verify.
* A large ("heavy") set puts its rarest shingles into inverted lists, as many as are needed
  for any linked set to meet it in one of them. Sets that meet in a list are compared.

The size at which one way gives place to the other is where their summed cost over the
measured set sizes is lowest. Sets whose size allows a link across the boundary do both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.frequent import most_frequent
from roadcast.llm.shingles import mix, shingle_sets
from roadcast.operators.components import connected_components
from roadcast.sources.sizing import bounded_broadcast
from roadcast.sources.workspace import fresh_path

#: Shingles of this many occurrences are counted together to find the common ones.
BLOCK = 2_000_000
#: So many of the most common shingles are known to all tasks. The number only shapes the
#: order in which shingles enter the lists, never the result.
KNOWN_COMMON = 500_000
#: Largest set size for which listing subsets is considered.
MOST_LIGHT = 14
#: Cost of comparing two sets, in written keys.
COMPARE_COST = 40
#: The sets of longer lists are compared as a crowd.
LONG_LIST = 50
#: For each so many shingles of a set, one more goes into the lists than a single meeting needs.
#: Linked sets then meet that much more often, and chance meetings drop out uncompared.
SPARE = 25
#: Sets of one group that are sent to a task together.
MEMBERS = 500
#: More than the parts of a crowd with sets of about one size.
PARTS = 1 << 32
#: Sets to compare are named to all tasks up to this number (8 to 40 bytes each); more are joined by a shuffle.
MOST_SENT = 1_000_000


class Threshold:
    """Similarity of ``part`` / ``whole`` in exact integer arithmetic."""

    def __init__(self, part: int = 4, whole: int = 5):
        self.part, self.whole = part, whole

    def linked(self, shared: int, n: int, m: int) -> bool:
        return self.whole * shared >= self.part * (n + m - shared)

    def shared(self, n: int, m: int) -> int:
        """Least number of shared elements of linked sets of sizes ``n`` and ``m``."""
        return -(-self.part * (n + m) // (self.part + self.whole))

    def partners(self, n: int) -> range:
        """Sizes that a set linked to one of size ``n`` can have."""
        return range(-(-self.part * n // self.whole), self.whole * n // self.part + 1)

    def prefix(self, n: int) -> int:
        """Elements of a set of size ``n``, in any common order, of which linked sets share 1 + (smaller size // SPARE)."""
        return min(n, n - -(-self.part * n // self.whole) + 1 + n // SPARE)

    def subsets(self, n: int) -> int:
        return sum(comb(n, self.shared(n, m)) for m in self.partners(n))


def set_id(values: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(values).sum() + np.uint64(len(values))]))[0].astype(np.int64))


@cache
def _choices(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)))


def subset_keys(values: np.ndarray, threshold: Threshold) -> np.ndarray:
    """A key for each way in which another set can share enough elements with this one."""
    n, spread, keys = len(values), mix(values + np.uint64(1)), []
    for m in threshold.partners(n):
        chosen = spread[_choices(n, threshold.shared(n, m))].sum(axis=1)
        key = mix(chosen ^ np.uint64(min(n, m) << 32 | max(n, m)))
        keys.append(key | np.uint64(1) if n == m else key & ~np.uint64(1))  # odd: for two sets of one size
    return np.concatenate(keys)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that repeat in a block of different texts, and what small sets would scan."""

    def rows(block: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(block)
        values.sort()
        values, counts = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
        counts += 1
        small = [x for x in block if 0 < len(x) <= MOST_LIGHT]
        sizes = np.array([len(x) for x in small], dtype=np.int64)
        repeated = np.isin(np.concatenate(small), values) if small else np.empty(0, bool)
        met = np.add.reduceat(repeated.astype(np.int64), np.cumsum(sizes) - sizes) if small else sizes
        held = np.unique(sizes)
        return pa.RecordBatch.from_pydict(
            {
                "size": np.concatenate((np.zeros(len(values), np.int64), held)),
                "shingle": np.concatenate((values.view(np.int64), np.zeros(len(held), np.int64))),
                "sets": np.concatenate((counts, [(sizes == n).sum() for n in held])).astype(np.int64),
                "met": np.concatenate((np.zeros(len(values)), [met[sizes == n].sum() for n in held])).astype(np.int64),
            }
        )

    block: list[np.ndarray] = []
    names: set[int] = set()
    held = 0
    for batch in batches:
        for values in shingle_sets(batch.column(0)):
            name = set_id(values)
            if name not in names and len(values):
                names.add(name)
                block.append(values)
                held += len(values)
            if held >= BLOCK:
                yield rows(block)
                block, names, held = [], set(), 0
    if block:
        yield rows(block)


def light_boundary(sizes: dict[int, tuple[int, int]], threshold: Threshold) -> int:
    """Largest set size for which subsets are listed, at the lowest summed cost.

    ``sizes``: by set size the number of sets and the list entries that they would scan.
    """

    def cost(boundary: int) -> float:
        total = 0.0
        for n, (sets, met) in sizes.items():
            total += sets * threshold.subsets(n) if n <= boundary else sets * threshold.prefix(n) + COMPARE_COST * met
        return total

    return min(range(MOST_LIGHT + 1), key=cost)


def _keys(texts: DataFrame, common, boundary: int, threshold: Threshold) -> DataFrame:
    """(id, set_id, n_shingles, rare shingles, those of them known to have long lists, subset keys).

    Repeated sets in a task list theirs once.
    """
    across = threshold.partners(boundary + 1)[0]

    def rare(values: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        wanted = threshold.prefix(len(values))
        at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
        is_known = known[at] == values if len(known) else np.zeros(len(values), bool)
        first = values[~is_known][:wanted]
        if len(first) == wanted:
            return first
        rest = values[is_known]
        return np.concatenate((first, rest[np.argsort(ranks[at[is_known]], kind="stable")][: wanted - len(first)]))

    def is_long(values: np.ndarray, crowded: np.ndarray) -> np.ndarray:
        return crowded[np.minimum(np.searchsorted(crowded, values), len(crowded) - 1)] == values if len(crowded) else np.zeros(len(values), bool)

    def rows(batches):
        known, ranks = common.value
        crowded = known[ranks > LONG_LIST]
        seen: set[int] = set()
        for batch in batches:
            names, sizes, tokens, common_tokens, subsets = [], [], [], [], []
            for values in shingle_sets(batch.column(1)):
                n, name = len(values), set_id(values)
                new = n > 0 and name not in seen
                if len(seen) > 200_000:
                    seen.clear()
                seen.add(name)
                names.append(name if n else None)
                sizes.append(n)
                chosen = rare(values, known, ranks) if new and n >= across else values[:0]
                long = is_long(chosen, crowded)
                tokens.append(chosen[~long].view(np.int64))
                common_tokens.append(chosen[long].view(np.int64))
                subsets.append(subset_keys(values, threshold).view(np.int64) if new and n <= boundary else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(x, longs) for x in (tokens, common_tokens, subsets))],
                ["id", "set_id", "n_shingles", "tokens", "common_tokens", "subsets"],
            )

    return texts.mapInArrow(rows, "id long, set_id long, n_shingles long, tokens array<long>, common_tokens array<long>, subsets array<long>")


def _subset_links(keys: DataFrame) -> DataFrame:
    """Links of small sets: those that meet in a key, each tied to the smallest id.

    An even key stands for sets of two sizes, and links nothing until it holds both.
    """
    members = keys.select(F.explode("subsets").alias("key"), "set_id", "n_shingles").distinct()
    ends = members.groupBy("key").agg(
        F.min("set_id").alias("b"), F.max("set_id").alias("top"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    )
    ends = ends.where("b < top and (key % 2 != 0 or least < most)")
    return members.join(ends.select("key", "b"), "key").select(F.col("set_id").alias("a"), "b")


def _compare_pairs(pairs: DataFrame, texts: DataFrame, threshold: Threshold) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the threshold.

    Every ``b`` is sent to the tasks that hold its ``a``s, some ``MEMBERS`` of them together.
    """
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    dealt = pairs.join(sizes, "b").select("b", F.pmod(F.xxhash64("a"), "parts").alias("part"), "a")
    wanted = dealt.select("b", "part", F.col("a").alias("set_id"), F.lit(1).alias("turn")).union(
        dealt.select("b", "part", "b", F.lit(0)).distinct()
    )
    # Where few sets are compared, their names go to the texts, so that the other texts stay where they are.
    rows = texts.join(bounded_broadcast(wanted, MOST_SENT), "set_id").select("b", "part", "turn", "set_id", "text")
    rows = rows.repartition("b", "part").sortWithinPartitions("b", "part", "turn")

    def compare(batches):
        centre = np.empty(0, np.uint64)
        for batch in batches:
            b, turn, a = (batch.column(k).to_pylist() for k in (0, 2, 3))
            out = []
            for k, values in enumerate(shingle_sets(batch.column(4))):
                if turn[k] == 0:
                    centre = values
                elif threshold.linked(len(np.intersect1d(centre, values, assume_unique=True)), len(centre), len(values)):
                    out.append((a[k], b[k]))
            yield _links(out)

    return rows.mapInArrow(compare, "a long, b long")


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _compare_crowds(crowds: DataFrame, texts: DataFrame, threshold: Threshold) -> DataFrame:
    """Links between the sets of each crowd (set_id, n_shingles, lists, crowd), as many as connect them.

    A crowd of up to ``MEMBERS`` sets is one group. In a larger one all are compared with its
    centre, the set in most lists: of near copies, the text they stem from. Only those not linked
    to the centre are then compared with the others, in groups of parts whose sizes allow a link.
    """
    centre = F.max_by("set_id", F.struct("lists", "set_id")).alias("centre")
    crowds = crowds.join(crowds.groupBy("crowd").agg(F.count("*").alias("members"), centre), "crowd").checkpoint()
    small = crowds.where(F.col("members") <= MEMBERS).select("crowd", F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"), F.lit(0).alias("turn"), "set_id")

    # A set's partners are in its own band of sizes or next to it; bands are a trifle wider than need be, for rounding.
    band = F.floor(F.log("n_shingles") / (1.000001 * log(threshold.whole / threshold.part)))
    others = crowds.where((F.col("members") > MEMBERS) & (F.col("set_id") != F.col("centre"))).withColumn("band", band)
    central = _compare_pairs(others.select(F.col("set_id").alias("a"), F.col("centre").alias("b")), texts, threshold).checkpoint()
    rest = others.join(central.select(F.col("a").alias("set_id")), "set_id", "left_anti").checkpoint()

    def dealt(sets: DataFrame, own: str, partners: DataFrame, other: str, turn: int) -> DataFrame:
        """Every set with its own part and each part of ``partners`` that it must meet."""

        def parts(of: DataFrame) -> DataFrame:
            return of.groupBy("crowd", "band").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))

        first = F.col("band") * PARTS
        met = parts(partners).withColumn(other, F.explode(F.sequence(first, first + F.col("parts") - 1)))
        met = met.select("crowd", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"), other)
        sets = sets.join(parts(sets), ["crowd", "band"]).withColumn(own, F.pmod(F.xxhash64("set_id"), "parts") + F.col("band") * PARTS)
        return sets.join(met, ["crowd", "band"]).select("crowd", "i", "j", F.lit(turn).alias("turn"), "set_id")

    groups = small.union(dealt(rest, "i", others, "j", 0)).union(dealt(others, "j", rest, "i", 1))
    rows = texts.join(bounded_broadcast(groups, MOST_SENT), "set_id").select("crowd", "i", "j", "turn", "set_id", "text")
    rows = rows.repartition("crowd", "i", "j").sortWithinPartitions("crowd", "i", "j", "turn")

    def compare(batches):
        group, names, sets, first = None, [], [], 0
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            turns, members = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for key, turn, name, values in zip(keys, turns, members, shingle_sets(batch.column(5)), strict=True):
                if key != group:
                    yield _links(connecting_links(names, sets, threshold, first))
                    group, names, sets, first = key, [], [], 0
                names.append(name)
                sets.append(values)
                first += turn == 0
        yield _links(connecting_links(names, sets, threshold, first))

    return central.union(rows.mapInArrow(compare, "a long, b long"))


def connecting_links(names: list[int], sets: list[np.ndarray], threshold: Threshold, first: int | None = None) -> list[tuple[int, int]]:
    """Links that suffice to connect what is linked, when the ``first`` (or all) of ``sets`` are compared with all."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners, label, links = values[order], owners[order], np.arange(len(sets)), []
    for k, own in enumerate(sets[:first]):
        start, end = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        count = end - start
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        linked = np.flatnonzero((threshold.whole * shared >= threshold.part * (sizes + len(own) - shared)) & (label != label[k]))
        found, at = np.unique(label[linked], return_index=True)
        links += [(names[k], names[x]) for x in linked[at]]
        label[np.isin(label, found)] = label[k]
    return links


def _named_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, text), one text for each of the ``wanted`` sets."""

    def rows(batches):
        for batch in batches:
            names = [set_id(x) if len(x) else None for x in shingle_sets(batch.column(0))]
            first = {name: k for k, name in reversed(list(enumerate(names))) if name is not None}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(first), pa.int64()), batch.column(0).take(pa.array(list(first.values()), pa.int64())).cast(pa.string())], ["set_id", "text"]
            )

    named = texts.mapInArrow(rows, "set_id long, text string").join(bounded_broadcast(wanted, MOST_SENT), "set_id", "left_semi")
    path = fresh_path(texts.sparkSession, "compared-texts")
    named.dropDuplicates(["set_id"]).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def similar_documents(docs: DataFrame, part: int = 4, whole: int = 5) -> DataFrame:
    """Every row's shingle-set size and the group of similar documents that it belongs to.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one
    row for each row: ``doc_id``, ``n_shingles``, ``component_id``. Documents are linked when
    the sets' Jaccard similarity is at least ``part`` / ``whole``; ``component_id`` is the
    smallest ``doc_id`` that links lead to. A null text, and a text without words, has an
    empty set and only itself as its group. Rows with equal texts are linked, also when
    their ids are equal or null; a group in which all ids are null has the id null.
    """
    spark, threshold = docs.sparkSession, Threshold(part, whole)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    survey = docs.select("text").mapInArrow(_survey, "size long, shingle long, sets long, met long")
    survey = survey.groupBy("size", "shingle").agg(F.sum("sets").alias("sets"), F.sum("met").alias("met"))
    survey = survey.checkpoint()
    shingles = most_frequent(survey.where("size = 0"), "sets", KNOWN_COMMON).select("shingle", "sets").toArrow()
    known, counts = np.asarray(shingles["shingle"]).view(np.uint64), np.asarray(shingles["sets"])
    order = np.argsort(known)
    common = spark.sparkContext.broadcast((known[order], counts[order]))
    sizes = {r["size"]: (r["sets"], r["met"]) for r in survey.where("size > 0").collect()}
    boundary = light_boundary(sizes, threshold)

    path = fresh_path(spark, "shingle-keys")
    _keys(docs, common, boundary, threshold).write.parquet(path)
    keys = spark.read.parquet(path)

    by_key = Window.partitionBy("token")
    entries = keys.select(F.explode("tokens").alias("token"), "set_id", "n_shingles")
    entries = entries.withColumn("length", F.count("*").over(by_key)).where("length > 1").distinct()
    # No list that is counted holds more than a tiny share of all entries: the common shingles are known and skip the count.
    known_long = keys.select(F.explode("common_tokens").alias("token"), "set_id", "n_shingles", F.lit(LONG_LIST + 1).cast("long").alias("length"))
    # The two hold different shingles. The counted lists lie together already, so repeats go without another shuffle.
    entries = entries.union(known_long.distinct()).checkpoint()

    links = _subset_links(keys).union(_list_links(entries, docs.select("text"), threshold))
    roots = connected_components(links).withColumnRenamed("node", "set_id")

    named = keys.select("id", "set_id", "n_shingles")
    groups = named.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first")).join(roots, "set_id", "left")
    groups = groups.select("set_id", F.coalesce("root", "set_id").alias("root"), "first")
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return named.join(groups.join(firsts, "root").select("set_id", "component_id"), "set_id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _list_links(entries: DataFrame, texts: DataFrame, threshold: Threshold) -> DataFrame:
    """Links between the sets that meet in inverted lists, up to connection.

    Sets of short lists are paired off, and compared if they meet in as many lists as linked
    sets must. The sets of long lists are near copies for the most part, in about the same
    company in list after list: those that such lists connect form a crowd, which is compared
    once instead of list by list.

    Linked sets meet in more lists than one, so each set leaves out as many of its longest lists
    as it can spare: the shortest list in which two linked sets meet stays with both. Long texts
    that only have some common phrases then don't chain up to a crowd that grows with the input.
    Pairs of short lists may have met in long lists too, which counts in their favour.
    """
    by_length = Window.partitionBy("set_id").orderBy(F.col("length").desc(), "token")
    long_lists = entries.where(F.col("length") > LONG_LIST).withColumn("place", F.row_number().over(by_length)).checkpoint()
    longs = long_lists.groupBy("set_id").agg(F.count("*").alias("longs"))
    needed = long_lists.where(f"place > ceil({threshold.part} * n_shingles / {threshold.whole}) div {SPARE}")
    lowest = needed.groupBy("token").agg(F.min("set_id").alias("b"))
    crowds = connected_components(needed.join(lowest, "token").select(F.col("set_id").alias("a"), "b"))
    crowds = crowds.select(F.col("node").alias("set_id"), F.col("root").alias("crowd"))
    listed = needed.groupBy("set_id", "n_shingles").agg(F.count("*").alias("lists"))

    known = bounded_broadcast(longs.join(crowds, "set_id", "left"), MOST_SENT)
    short = entries.where(F.col("length") <= LONG_LIST).join(known, "set_id", "left").select("token", "set_id", "n_shingles", "crowd", F.coalesce("longs", F.lit(0)).alias("longs"))
    other = short.select("token", F.col("set_id").alias("b"), F.col("n_shingles").alias("m"), F.col("crowd").alias("other"), F.col("longs").alias("other_longs"))
    pairs = short.join(other, "token").where("set_id > b and not coalesce(crowd = other, false)")
    pairs = pairs.where(f"{threshold.whole} * least(n_shingles, m) >= {threshold.part} * greatest(n_shingles, m)")
    unseen = F.min(F.least("longs", "other_longs")).alias("unseen")
    pairs = pairs.groupBy(F.col("set_id").alias("a"), "b").agg(F.count("*").alias("met"), F.min(F.least("n_shingles", "m")).alias("least"), unseen)
    pairs = pairs.where(f"met >= 1 + greatest(0, least div {SPARE} - unseen)").select("a", "b").checkpoint()

    wanted = crowds.select("set_id").union(pairs.select("a")).union(pairs.select("b")).distinct()
    texts = _named_texts(texts, wanted)
    return _compare_pairs(pairs, texts, threshold).union(_compare_crowds(crowds.join(listed, "set_id"), texts, threshold))
