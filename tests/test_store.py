"""Legacy import, bucket store, relations and requests against their reference SQL."""

from __future__ import annotations

import pytest

from roadcast.plans import store
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("import_legacy_buckets", store.import_legacy_buckets, store.IMPORT_LEGACY_BUCKETS_SQL),
    ("legacy_import_rejects", store.legacy_import_rejects, store.LEGACY_IMPORT_REJECTS_SQL),
    ("legacy_empty_buckets", store.legacy_empty_buckets, store.LEGACY_EMPTY_BUCKETS_SQL),
    ("merge_bucket_history", store.merge_bucket_history, store.MERGE_BUCKET_HISTORY_SQL),
    ("export_kv_layout", store.export_kv_layout, store.EXPORT_KV_LAYOUT_SQL),
    ("relation_edges", store.relation_edges, store.RELATION_EDGES_SQL),
    ("rejected_relations", store.rejected_relations, store.REJECTED_RELATIONS_SQL),
    ("parse_prediction_requests", store.parse_prediction_requests, store.PARSE_PREDICTION_REQUESTS_SQL),
    ("scan_buckets", store.scan_buckets, store.SCAN_BUCKETS_SQL),
    (
        "stream_vs_legacy_reconciliation",
        store.stream_vs_legacy_reconciliation,
        store.STREAM_VS_LEGACY_RECONCILIATION_SQL,
    ),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_kv_export_round_trips_through_import(spark, tables):
    from pyspark.sql import functions as F

    from roadcast.operators import legacy as L
    from tests.conftest import rows_of_spark

    d = data_dir(tables)
    merged = store.merged_store(spark, d).where(~F.col("monitor_id").rlike(r"\s"))
    dump = L.to_kv_layout(merged).withColumn("dumped_at", F.current_timestamp())
    back = L.import_legacy_buckets(dump)
    assert rows_of_spark(back) == rows_of_spark(merged.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count"))
