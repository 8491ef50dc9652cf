"""Jobs over the nested JSON documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import nested_json as NJ
from roadcast.sources import tables


def docs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.NESTED_DOCS).select("doc_id", "body")


def decode_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per list element of every group in every document."""
    return NJ.decode_documents(docs_table(spark, tables_dir))


def extract_json_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First person's name and fourth code under group 3310 of every document."""
    return NJ.extract_paths(docs_table(spark, tables_dir), "3310", 0, 3)


def encode_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lists of every document re-encoded as compact canonical JSON."""
    return NJ.encode_people(docs_table(spark, tables_dir))


def json_member_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a flat map from member name to the member's JSON text."""
    return NJ.member_texts(docs_table(spark, tables_dir))
