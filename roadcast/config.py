"""Default parameters of the forecasting pipeline and the schemas of its tables.

All defaults can be overridden per call; they are gathered here so that training,
prediction and streaming agree on one definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

# Bucket length of the speed store, and the micro-batch trigger of streaming ingest.
BUCKET_SECONDS = 60
TRIGGER = "5 seconds"

# Feature layout: 3 lagged minutes per related monitor, forecast 1 minute ahead,
# training anchors drawn from the last 90 minutes before ``as_of``.
LAGS = 3
HORIZON_MINUTES = 1
LOOKBACK_MINUTES = 90

# A monitor without a bucket in a minute is read as free-flowing traffic at 60 km/h.
DEFAULT_SPEED = 60.0

# Speed classes: class k covers [10k, 10k+10) km/h, class 10 is 100 km/h and above.
CLASS_WIDTH = 10
MAX_CLASS = 10
NUM_CLASSES = MAX_CLASS + 1

# Classes above this one are 'free', the rest 'congested' (40 km/h and more is free).
FREE_ABOVE_CLASS = 3

# Reproducible holdout split and publishing gate.
SPLIT_SEED = 11
TEST_FRACTION = 0.2
MIN_ACCURACY = 0.0

# Default training time used by the maintenance jobs.
DEFAULT_AS_OF = dt.datetime(2026, 3, 4, 18, 0, tzinfo=UTC)
MAX_MODEL_AGE = dt.timedelta(days=7)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("monitor_id", T.StringType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("bucket_ts", T.TimestampType()),
        T.StructField("speed_sum", T.LongType()),
        T.StructField("vehicle_count", T.LongType()),
    ]
)

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("published", T.BooleanType()),
    ]
)
