"""Column expressions over JSON documents keyed by group codes.

A body is read once with ``from_json(body, 'map<string,variant>')``: the map keeps
members in document order (repeats included) and each value keeps its JSON type.
Repeated member names are resolved row-locally (the last one counts), so decoding a
document never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEMBER_MAP = "map<string,variant>"
TEXT_MAP = "map<string,string>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object_text(body: Column) -> Column:
    return body.rlike(r"^[ \t\r\n]*\{")


def is_whole_value(body: Column) -> Column:
    """Whether the text is one JSON value and nothing else: as the first of two elements, no more than one follows."""
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", STRICT)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def last_wins(entries: Column) -> Column:
    """Entries (array of struct<key, value>) without those overridden by a later repeat."""
    n = F.size(entries)
    idx = F.sequence(F.lit(1), n)
    kept = F.filter(
        idx,
        lambda i: ~F.exists(
            F.slice(entries, i + 1, F.greatest(n - i, F.lit(1))),
            lambda later: (later["key"] == F.element_at(entries, i)["key"]) & (n > i),
        ),
    )
    return F.when(n > 0, F.transform(kept, lambda i: F.element_at(entries, i))).otherwise(entries)


def members(body: Column, value_type: str = MEMBER_MAP) -> Column:
    """Members of a JSON object body as array<struct<key, value>>, last repeat winning.

    Null for a null, malformed or non-object body; single-quoted names, ``NaN`` and text
    after the object are malformed.
    """
    parsed = F.from_json(body, value_type, STRICT)
    return F.when(is_json_object_text(body) & is_whole_value(body) & parsed.isNotNull(), last_wins(F.map_entries(parsed)))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def string_member(v: Column, path: str) -> Column:
    """The decoded string at ``path`` when it is a JSON string, else null."""
    found = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(v, path, "string"))


def as_array(v: Column) -> Column:
    """Elements of a JSON array value as array<variant>; null for other types."""
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
