"""Steps that many jobs share do their work once, with the same results."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.messages import parse_messages
from roadcast.operators import buckets as B
from roadcast.operators import readings as R
from roadcast.operators import scoring as SC
from tests.conftest import rows_of_spark

BASE = dt.datetime(2018, 4, 13, 8, 0, tzinfo=dt.timezone.utc)


def test_buckets_take_one_shuffle_and_count_copies_once(spark):
    # Made-up messages: a copy, a reading sent again under a new offset, a bad speed and other spellings.
    texts = [
        '{"monitor_id":"0005","speed":"030"}',
        '{"monitor_id":"0005","speed":"030"}',
        '{"speed":45,"monitor_id":"0005"}',
        '{"monitor_id":"0005","speed":"4.5"}',
        '{"monitor_id":"0005","speed":"050"}\n',
    ]
    rows = [("t", 0, k, BASE, text) for k, text in enumerate(texts)] + [("t", 0, 0, BASE, texts[0])]
    messages = spark.createDataFrame(rows, config.MESSAGE_SCHEMA)
    got = B.record_buckets(parse_messages(messages))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.speed_sum, r.vehicle_count) for r in got.collect()] == [(155, 4)]
    assert rows_of_spark(got) == rows_of_spark(B.bucket_speeds(R.clean_readings(R.parse_readings(messages))))


def test_a_prediction_is_worked_out_once(spark):
    weights = spark.createDataFrame([("0005", "v", c, [float(c), 1.0]) for c in range(3)], "target_id string, version string, class_id int, coef array<double>")
    samples = spark.createDataFrame([("0005", [1.0, 1.0]), ("0005", [1.0]), ("0006", [1.0, 1.0])], "target_id string, features array<double>")
    known = SC.score_known(samples, SC.packed_models(weights))
    assert [(r.target_id, r.prediction) for r in known.collect()] == [("0005", 2)]
    assert known._jdf.queryExecution().optimizedPlan().toString().count("zip_with") == 1
