"""Properties: results do not depend on the session time zone or on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.plans import features, models, reports, store, traffic
from tests.conftest import data_dir

JOBS = [
    traffic.bucket_speeds,
    traffic.events_hourly_congestion,
    store.import_legacy_buckets,
    store.export_kv_layout,
    store.parse_prediction_requests,
    features.training_samples,
    models.stale_model_targets,
    reports.monitor_daily_profile,
    reports.time_of_day_profile,
    reports.peak_hour_by_monitor,
    reports.monitor_speed_drift,
]


def _as_utc_values(df):
    """Timestamps as epoch microseconds and dates as day numbers, so rows compare across zones."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_session_time_zone_does_not_matter(spark, job):
    d = data_dir("sf0.001")
    utc = _as_utc_values(job(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _as_utc_values(job(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


@pytest.mark.parametrize("job", [traffic.parse_readings, traffic.bucket_speeds, reports.late_readings, reports.offset_gaps])
def test_partitioning_does_not_matter(spark, job):
    d = data_dir("odd")
    base = _as_utc_values(job(spark, d))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = _as_utc_values(job(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == base
