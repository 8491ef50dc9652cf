"""What is turned away: signed zero speeds and forecast requests without a readable time."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadcast.functions.messages import parse_messages
from roadcast.plans import models, store
from tests.conftest import data_dir


def test_a_signed_zero_is_no_speed(spark):
    # Made-up messages.
    texts = ['{"monitor_id":"1","speed":-0}', '{"monitor_id":"1","speed" : -0}', '{"monitor_id":"1","speed":0}', '{"monitor_id":"-0","speed":"0"}']
    rows = parse_messages(spark.createDataFrame([(t,) for t in texts], "value string")).select("speed", "error").collect()
    assert [tuple(r) for r in rows] == [(None, "bad_speed"), (None, "bad_speed"), (0, None), (0, None)]


def test_unreadable_requests_are_kept_once(spark, tmp_path):
    d, path = data_dir("sf0.001"), str(tmp_path / "rejected")
    parsed = store.parse_prediction_requests(spark, d)
    for _ in range(2):
        models.quarantine_requests(spark, parsed, path)
    kept = spark.read.schema(models.QUARANTINE_SCHEMA).parquet(path).select("request_id", "error")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, parsed.where(F.col("error").isNotNull()).select("request_id", "error").collect()))
    assert kept.count() > 0
