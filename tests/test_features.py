"""Lagged speeds, labels, samples and request vectors against their reference SQL."""

from __future__ import annotations

import pytest

from roadcast.plans import features
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("lagged_speeds", features.lagged_speeds, features.LAGGED_SPEEDS_SQL),
    ("next_minute_labels", features.next_minute_labels, features.NEXT_MINUTE_LABELS_SQL),
    ("training_samples", features.training_samples, features.TRAINING_SAMPLES_SQL),
    ("holdout_split", features.holdout_split, features.HOLDOUT_SPLIT_SQL),
    ("label_distribution", features.label_distribution, features.LABEL_DISTRIBUTION_SQL),
    ("feature_default_share", features.feature_default_share, features.FEATURE_DEFAULT_SHARE_SQL),
    ("request_features", features.request_features, features.REQUEST_FEATURES_SQL),
    ("target_feature_coverage", features.target_feature_coverage, features.TARGET_FEATURE_COVERAGE_SQL),
    ("export_training_samples", features.export_training_samples, features.EXPORT_TRAINING_SAMPLES_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


def _plain(x: float) -> str:
    text = repr(float(x))
    if "e" in text or "E" in text:
        from decimal import Decimal

        text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
    return text


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_export_lines_use_shortest_plain_decimals(spark, tables):
    d = data_dir(tables)
    s = features.samples(spark, d)
    got = {(r.target_id, r.anchor_ts): r.line for r in features.sample_lines(s).collect()}
    for r in s.collect():
        want = f"({r.label}.0,[" + ",".join(_plain(v) for v in r.features) + "])"
        assert got[(r.target_id, r.anchor_ts)] == want


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_request_vectors_equal_training_vectors(spark, tables):
    from pyspark.sql import functions as F

    from roadcast.operators import features as FT
    from roadcast.plans import store

    d = data_dir(tables)
    st, e = store.merged_store(spark, d), store.edges(spark, d)
    samples = FT.training_samples(st, e, "2026-03-04 18:00")
    reqs = samples.select("target_id", F.col("anchor_ts").alias("request_ts"), F.col("anchor_ts").alias("request_minute"))
    vectors = FT.request_features(st, e, reqs)
    got = {(r.target_id, r.request_ts): r.features for r in vectors.collect()}
    want = {(r.target_id, r.anchor_ts): r.features for r in samples.collect()}
    assert want and got == want
