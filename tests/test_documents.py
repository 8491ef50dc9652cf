"""Nested JSON document jobs against a brute-force decoder written with Python's json module."""

from __future__ import annotations

import json

import duckdb
import pytest

from roadcast.operators import nested_json as NJ
from roadcast.plans import documents
from tests.conftest import data_dir

# Made-up documents for the test, with repeated members, odd shapes and bad text.
HANDMADE = [
    (1, '{"1108":["A","B","C","D"]}'),
    (2, '{"1108":[{"name":"Riven","sex":"female"}]}'),
    (3, '{"3310":[],"3310":[{"name":"Orcto","sex":"unknown"}]}'),
    (4, '{"3310":[{"name":null,"sex":"male","age":3},{"sex":"female"},7,["x"],"Q"]}'),
    (5, '{"3310":{"group":"x"},"4000":"text","5000":null,"6000":[1.5,true]}'),
    (6, '[{"3310":["F"]}]'),
    (7, '{"3310":["A","B"'),
    (8, None),
    (9, '{"9999":[{"name":"澈砚","sex":"unknown"}],"0001":[{"name":"a\\"b","sex":"c\\\\d"}]}'),
    (10, '"just text"'),
    (12, "{'3310':[\"F\"]}"),
    (13, '{"3310":[NaN]}'),
    (14, '{"3310":["F"]} x'),
    (15, '{"3310":["F"]},{"3310":["G"]}'),
]


def _refuse(constant):
    raise ValueError(constant)


def _load(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, object_pairs_hook=dict, parse_constant=_refuse)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode_reference(docs):
    out = []
    for doc_id, body in docs:
        obj = _load(body)
        if obj is None:
            continue
        for code, value in obj.items():
            if not isinstance(value, list):
                continue
            for i, e in enumerate(value):
                kind = "code" if isinstance(e, str) else "person" if isinstance(e, dict) else "other"
                name = e.get("name") if kind == "person" and isinstance(e.get("name"), str) else None
                sex = e.get("sex") if kind == "person" and isinstance(e.get("sex"), str) else None
                out.append((doc_id, code, i, kind, e if kind == "code" else None, name, sex))
    return sorted(out, key=repr)


def extract_reference(docs):
    out = []
    for doc_id, body in docs:
        obj = _load(body)
        first = fourth = None
        group = obj.get("3310") if obj else None
        if isinstance(group, list):
            if len(group) > 0 and isinstance(group[0], dict) and isinstance(group[0].get("name"), str):
                first = group[0]["name"]
            if len(group) > 3 and isinstance(group[3], str):
                fourth = group[3]
        out.append((doc_id, first, fourth))
    return sorted(out, key=repr)


def encode_reference(docs):
    out = []
    groups = {}
    for doc_id, code, _, kind, _, name, sex in decode_reference(docs):
        if kind != "person":
            continue
        person = {k: v for k, v in (("name", name), ("sex", sex)) if v is not None}
        groups.setdefault(doc_id, {}).setdefault(code, []).append(person)
    for doc_id, by_code in groups.items():
        ordered = {c: by_code[c] for c in sorted(by_code)}
        out.append((doc_id, json.dumps(ordered, ensure_ascii=False, separators=(",", ":"))))
    return sorted(out, key=repr)


def member_reference(docs):
    out = []
    for doc_id, body in docs:
        obj = _load(body)
        if obj is None:
            continue
        for k, v in obj.items():
            text = None if v is None else v if isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
            out.append((doc_id, k, text))
    return sorted(out, key=repr)


def _docs_df(spark, docs):
    return spark.createDataFrame(docs, "doc_id bigint, body string")


def _table_docs(tables):
    path = f"{data_dir(tables)}/nested_json_docs.parquet"
    return duckdb.sql(f"SELECT doc_id, body FROM read_parquet('{path}')").fetchall()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


SOURCES = ["handmade", "odd", "sf0.01"]


def _source(spark, name):
    docs = HANDMADE if name == "handmade" else _table_docs(name)
    return docs, _docs_df(spark, docs), NJ


@pytest.mark.parametrize("source", SOURCES)
def test_decode(spark, source):
    docs, df, NJ = _source(spark, source)
    assert _rows(NJ.decode_documents(df)) == decode_reference(docs)


@pytest.mark.parametrize("source", SOURCES)
def test_extract_paths(spark, source):
    docs, df, NJ = _source(spark, source)
    assert _rows(NJ.extract_paths(df)) == extract_reference(docs)


@pytest.mark.parametrize("source", SOURCES)
def test_encode_people(spark, source):
    docs, df, NJ = _source(spark, source)
    got = _rows(NJ.encode_people(df))
    assert got == encode_reference(docs)
    # Round trip: decoding the encoded documents gives back the same people.
    back = NJ.decode_documents(spark.createDataFrame(got, "doc_id bigint, body string"))
    people = sorted(((r.doc_id, r.group_code, r.name, r.sex) for r in back.collect()), key=repr)
    want = sorted(((d, c, n, s) for d, c, _, k, _, n, s in decode_reference(docs) if k == "person"), key=repr)
    assert people == want


@pytest.mark.parametrize("source", SOURCES)
def test_member_texts(spark, source):
    docs, df, NJ = _source(spark, source)
    assert _rows(NJ.member_texts(df)) == member_reference(docs)


def test_repeated_name_inside_a_person(spark):
    # Made up for the test. The last name counts; a member's text stays as written.
    people = '[{"name":"Ada","name":"Bea","sex":"female"}]'
    df = _docs_df(spark, [(1, f'{{"3310":{people}}}')])
    assert _rows(NJ.decode_documents(df)) == [(1, "3310", 0, "person", None, "Bea", "female")]
    assert _rows(NJ.extract_paths(df)) == [(1, "Bea", None)]
    assert _rows(NJ.encode_people(df)) == [(1, '{"3310":[{"name":"Bea","sex":"female"}]}')]
    assert _rows(NJ.member_texts(df)) == [(1, "3310", people)]


def test_jobs_read_the_table(spark):
    d = data_dir("sf0.001")
    assert documents.decode_nested_json(spark, d).count() > 0
    assert documents.extract_json_paths(spark, d).count() == documents.docs_table(spark, d).count()
