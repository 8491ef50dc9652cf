"""Nested JSON documents of group codes: decode, look up paths, re-encode, flatten.

A document maps 4-digit group codes to a list of short codes (``["A","BC"]``) or of
people (``[{"name": ..., "sex": ...}]``). Every operator works on one document row at
a time with JVM-side JSON and higher-order functions; only ``explode`` multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.documents import TEXT_MAP, as_array, members, string_member, variant_type


def last_repeat_counts(docs: DataFrame) -> None:
    """Let the last of repeated names inside a value count, instead of losing the document."""
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_documents(docs: DataFrame) -> DataFrame:
    """One row per element of every array member: group_code, item_index, kind, code, name, sex."""
    last_repeat_counts(docs)
    member_rows = docs.select("doc_id", F.explode(members(F.col("body"))).alias("m"))
    elements = member_rows.select(
        "doc_id",
        F.col("m.key").alias("group_code"),
        F.posexplode(as_array(F.col("m.value"))).alias("item_index", "e"),
    )
    kind = (
        F.when(variant_type(F.col("e")) == "STRING", F.lit("code"))
        .when(variant_type(F.col("e")).startswith("OBJECT"), F.lit("person"))
        .otherwise(F.lit("other"))
    )
    is_person = variant_type(F.col("e")).startswith("OBJECT")
    return elements.select(
        "doc_id",
        "group_code",
        F.col("item_index").cast("int").alias("item_index"),
        kind.alias("kind"),
        F.when(kind == "code", F.try_variant_get("e", "$", "string")).alias("code"),
        F.when(is_person, string_member(F.col("e"), "$.name")).alias("name"),
        F.when(is_person, string_member(F.col("e"), "$.sex")).alias("sex"),
    )


def extract_paths(docs: DataFrame, group: str = "3310", person_index: int = 0, code_index: int = 3) -> DataFrame:
    """Per document: the string at ``$[group][person_index].name`` and at ``$[group][code_index]``."""
    last_repeat_counts(docs)
    entries = members(F.col("body"))
    hit = F.filter(entries, lambda e: e["key"] == F.lit(group))
    value = F.element_at(hit, -1)["value"]
    found = F.when(F.size(hit) > 0, value)
    return docs.select(
        "doc_id",
        string_member(found, f"$[{person_index}].name").alias("first_name"),
        string_member(found, f"$[{code_index}]").alias("fourth_code"),
    )


def encode_people(docs: DataFrame) -> DataFrame:
    """Per document with people: compact JSON of its people lists, group codes ascending.

    Each person is ``{"name":...,"sex":...}`` with null members omitted.
    """
    last_repeat_counts(docs)
    groups = F.transform(
        members(F.col("body")),
        lambda m: F.struct(
            m["key"].alias("code"),
            F.transform(
                F.filter(F.coalesce(as_array(m["value"]), F.array().cast("array<variant>")), lambda e: variant_type(e).startswith("OBJECT")),
                lambda e: F.struct(string_member(e, "$.name").alias("name"), string_member(e, "$.sex").alias("sex")),
            ).alias("people"),
        ),
    )
    with_people = F.sort_array(F.filter(groups, lambda g: F.size(g["people"]) > 0))
    return (
        docs.select("doc_id", with_people.alias("g"))
        .where(F.size("g") > 0)
        .select("doc_id", F.to_json(F.map_from_entries("g")).alias("json"))
    )


def member_texts(docs: DataFrame) -> DataFrame:
    """One row per member of every object body: its name and its value as compact JSON text.

    String values come back decoded, JSON null as null; other values as compact JSON
    with members in document order, names repeated inside a value included.
    """
    return docs.select("doc_id", F.explode(members(F.col("body"), TEXT_MAP)).alias("m")).select(
        "doc_id", F.col("m.key").alias("member"), F.col("m.value").alias("value_text")
    )


# Decoded shapes of a JSON column: an object into a declared struct, a list of such
# objects, a flat map of member texts, a map of typed values, a list of such maps.
SHAPES = {
    "string_map": "map<string,string>",
    "value_map": "map<string,variant>",
    "map_list": "array<map<string,variant>>",
}


def json_encode(df: DataFrame, cols: list[str], out: str = "json") -> DataFrame:
    """Add ``out``: the given columns as one compact JSON object (null fields omitted)."""
    return df.withColumn(out, F.to_json(F.struct(*cols)))


def json_decode(df: DataFrame, col: str, shape: str, out: str | None = None) -> DataFrame:
    """Add (or replace) a typed column decoded from JSON text.

    ``shape`` is one of ``SHAPES`` or any Spark type, such as
    ``struct<name:string,sex:string>`` for an object or
    ``array<struct<name:string,sex:string>>`` for a list of objects. Text that does
    not match gives null.
    """
    return df.withColumn(out or col, F.from_json(F.col(col), SHAPES.get(shape, shape)))


def json_extract(df: DataFrame, col: str, paths: dict[str, str]) -> DataFrame:
    """Add one column per path (``$['1108'][0].name``): the string found there, else null."""
    doc = F.try_parse_json(F.col(col))
    return df.select("*", *[string_member(doc, path).alias(name) for name, path in paths.items()])
