"""Jobs of ``(spark, tables_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import bpe
from roadcast.llm.centroid_clusters import cluster_report, cluster_vectors
from roadcast.llm.chat_format import format_conversations, parse_turns, unescape
from roadcast.llm.decontamination import benchmark_matches
from roadcast.llm.document_tree import best_documents
from roadcast.llm.ngram_join import similar_documents
from roadcast.llm.page_text import extract_pages, visible_text
from roadcast.llm.repeated_passages import remove_repeats
from roadcast.llm.secret_scan import FORMS, find_secrets
from roadcast.llm.sharding import assign_shards
from roadcast.llm.toxicity import learn_insults, learn_threats, score_toxicity
from roadcast.llm.url_filter import Rules, judge_urls
from roadcast.llm.vector_search import top_matches
from roadcast.sources.tables import read_table
from roadcast.sources.workspace import fresh_path

#: Documents whose labels are kept for testing have this remainder of crc32(doc_id) by 4.
HELD_OUT = 2
#: Texts count as toxic from this score on.
TOXIC_FROM = 0.3
SHARDS = 24
URL_RULES: Rules = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label must not be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of the item that it holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, tokenizer_path()), tokenizer_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for testing."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    insults, threats = learn_insults(docs, labels), learn_threats(docs, labels)
    scored = score_toxicity(docs, insults, "score", threats)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def ngram_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and group of similar documents of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url; the texts of all pages tell which words hosts are made of."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, pages.select(visible_text(F.col("html"))), URL_RULES).drop("tokens")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, shards being near equal in bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), fresh_path(spark, "slot-map"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text, and of what a model learns from it."""
    formatted = format_conversations(conversations).withColumn("turns", parse_turns(F.col("formatted")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    formatted = formatted.withColumn("learned", F.array_join(learned, ""))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats of earlier documents, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return kept.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector among 40, its distance, and the clusters' inertia and centroids."""
    return cluster_report(spark, *cluster_vectors(read_table(spark, tables_dir, "embeddings")))
