"""Prepares a document corpus for training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps; ``run``
writes them as Parquet in the work folder and hands the written table to the next stage, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import bpe
from roadcast.llm.decontamination import benchmark_matches
from roadcast.llm.ngram_join import similar_documents
from roadcast.llm.queries import TOXIC_FROM, is_held_out, tokenizer_path
from roadcast.llm.secret_scan import find_secrets, mask_secrets
from roadcast.llm.toxicity import learn_insults, learn_threats, score_toxicity
from roadcast.sources.tables import read_table
from roadcast.sources.workspace import fresh_path

#: Ids told to all tasks at most (8 bytes each); more are joined by a shuffle.
MOST_SENT = 2_000_000
#: Documents and bytes handed to Python at a time; documents can be long, so fewer than Spark's usual 10,000.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _batch_rows(spark: SparkSession) -> None:
    for name, value in BATCHES.items():
        spark.conf.set(name, value)


def _small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    _batch_rows(spark)
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    insults, threats = learn_insults(docs, labels), learn_threats(docs, labels)
    return score_toxicity(docs, insults, "_toxicity", threats).where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Repeated rows of one id and text become one. Rows without an id can't be told apart by it
    and stay, one for each text.
    """
    _batch_rows(spark)
    groups = similar_documents(docs).checkpoint()
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    docs = docs.join(_small(gone), "doc_id", "left_anti")
    same = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    repeated = _small(repeated)
    return docs.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _batch_rows(spark)
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), matches="_matches")
    return found.where(F.size("_matches") == 0).drop("_matches")


def mask_document_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and lengths brought up to date."""
    masked = find_secrets(docs, spans="_secrets").withColumn("text", mask_secrets(F.col("text"), F.col("_secrets")))
    length = F.when(F.size("_secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the digest of the text that they decode to."""
    _batch_rows(spark)
    encoded = bpe.decode(bpe.encode(docs, tokenizer_path()), tokenizer_path())
    return encoded.withColumn("n_tokens", F.size("ids")).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_document_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token table of the documents in ``tables_dir`` that all stages keep."""
    before = {name: spark.conf.get(name) for name in BATCHES}
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    for name, value in before.items():
        spark.conf.set(name, value)
    return docs
