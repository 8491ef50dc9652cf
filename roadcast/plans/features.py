"""Feature jobs: lagged speeds, labels, training samples, request vectors and their audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.hashing import is_test_sample
from roadcast.functions.numbers import plain_double_text
from roadcast.operators import features as FT
from roadcast.plans.store import edges, merged_store, requests
from roadcast.sources.workspace import fresh_path, materialize_small


def lagged_speeds(spark: SparkSession, tables_dir: str, lags: int = config.LAGS, store_path: str | None = None) -> DataFrame:
    """Every store bucket of a related monitor spread onto the anchors it feeds."""
    return FT.lagged_speeds(merged_store(spark, tables_dir, store_path=store_path), edges(spark, tables_dir), lags)


def next_minute_labels(
    spark: SparkSession, tables_dir: str, horizon: int = config.HORIZON_MINUTES, store_path: str | None = None
) -> DataFrame:
    """Speed class of each target's own bucket one minute after every anchor."""
    return FT.next_minute_labels(merged_store(spark, tables_dir, store_path=store_path), edges(spark, tables_dir), horizon)


def samples(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | str | None = config.DEFAULT_AS_OF,
    with_imputed: bool = False,
) -> DataFrame:
    store = merged_store(spark, tables_dir, *store_window(as_of))
    return FT.training_samples(store, edges(spark, tables_dir), as_of, with_imputed=with_imputed)


def store_window(as_of, lookback: int = config.LOOKBACK_MINUTES, horizon: int = config.HORIZON_MINUTES):
    """The bucket range ``[as_of - lookback, as_of + 1 minute)`` that training at ``as_of`` reads."""
    if as_of is None:
        return None, None
    from roadcast.functions.timecols import to_minute_index

    m = to_minute_index(as_of)
    start = dt.datetime.fromtimestamp((m - lookback) * 60, dt.timezone.utc)
    end = dt.datetime.fromtimestamp((m + horizon) * 60, dt.timezone.utc)
    return start, end


def training_samples(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF) -> DataFrame:
    """Labelled samples per target over the lookback window before ``as_of``."""
    return samples(spark, tables_dir, as_of)


def with_split(samples_df: DataFrame, seed: int = config.SPLIT_SEED, test_fraction: float = config.TEST_FRACTION) -> DataFrame:
    return samples_df.withColumn("is_test", is_test_sample(F.col("target_id"), F.col("anchor_ts"), seed, test_fraction))


def holdout_split(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF) -> DataFrame:
    """Train or test side of every training sample, by a seeded hash of its key."""
    return with_split(samples(spark, tables_dir, as_of)).select("target_id", "anchor_ts", "is_test")


def label_distribution(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF) -> DataFrame:
    """Count and share of each label per target in the training samples."""
    counts = samples(spark, tables_dir, as_of).groupBy("target_id", "label").agg(F.count(F.lit(1)).alias("n_samples"))
    total = F.sum("n_samples").over(_by_target())
    return counts.select("target_id", "label", "n_samples", (F.col("n_samples") / total).cast("double").alias("share"))


def _by_target():
    from pyspark.sql import Window

    return Window.partitionBy("target_id")


def feature_default_share(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF) -> DataFrame:
    """Per target, how many training features fell back to the free-flow default."""
    s = samples(spark, tables_dir, as_of, with_imputed=True)
    agg = s.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.size("features").cast("long")).alias("n_features"),
        F.sum("n_imputed").alias("n_imputed"),
    )
    return agg.select(
        "target_id",
        "n_samples",
        "n_features",
        "n_imputed",
        F.try_divide(F.col("n_imputed").cast("double"), F.col("n_features").cast("double")).alias("imputed_share"),
    )


def target_feature_coverage(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Per target and UTC hour of the anchors, over the whole history: how much of the
    feature vectors comes from real buckets rather than the free-flow default.

    A low coverage means the target's forecasts in that hour mostly see empty roads,
    whatever the model learned.
    """
    from roadcast.functions.timecols import floor_ts

    s = FT.training_samples(merged_store(spark, tables_dir, store_path=store_path), edges(spark, tables_dir), None, with_imputed=True)
    agg = s.groupBy("target_id", floor_ts("anchor_ts", 3600).alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.size("features").cast("long")).alias("n_features"),
        F.sum("n_imputed").alias("n_imputed"),
    )
    return agg.withColumn(
        "coverage", F.lit(1.0) - F.try_divide(F.col("n_imputed").cast("double"), F.col("n_features").cast("double"))
    )


def sample_lines(samples_df: DataFrame) -> DataFrame:
    """Audit text of each sample: ``(label.0,[f0,f1,...])``."""
    feats = F.array_join(F.transform("features", plain_double_text), ",")
    line = F.concat(F.lit("("), F.col("label").cast("string"), F.lit(".0,["), feats, F.lit("])"))
    return samples_df.select("target_id", "anchor_ts", line.alias("line"))


def export_training_samples(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF, out_path: str | None = None
) -> DataFrame:
    """Write every sample as a text line, one folder per target; returns the lines.

    The text dump holds one ``target_id=<id>`` folder per target.
    """
    path = out_path or fresh_path(spark, "training-samples")
    lines = sample_lines(samples(spark, tables_dir, as_of))
    lines.select("target_id", "line").write.mode("overwrite").partitionBy("target_id").text(path)
    return lines


def request_features(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Feature vector of every error-free request of an accepted target."""
    e = edges(spark, tables_dir)
    # Requests are small and feed several size checks: materialise them once.
    reqs = materialize_small(requests(spark, tables_dir, e).where(F.col("error").isNull()))
    store = merged_store(spark, tables_dir, minutes=FT.request_minutes(reqs), store_path=store_path)
    return FT.request_features(store, e, reqs)


# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return, at the default ``as_of``. Tests
# compare each job with it.


def _store_sql() -> str:
    from roadcast.plans.store import MERGE_BUCKET_HISTORY_SQL, RELATION_EDGES_SQL

    return f"m AS ({MERGE_BUCKET_HISTORY_SQL}), e AS ({RELATION_EDGES_SQL})"


LAGGED_SPEEDS_SQL = f"""
WITH {_store_sql()}
SELECT e.target_id, m.bucket_ts + l * INTERVAL 1 minute AS anchor_ts, ((2 - l) * e.n_neighbours + e.pos)::INTEGER AS slot,
       m.monitor_id, m.speed_sum / m.vehicle_count AS avg_speed
FROM m JOIN e ON m.monitor_id = e.monitor_id, range(0, 3) t(l)
"""

NEXT_MINUTE_LABELS_SQL = f"""
WITH {_store_sql()}
SELECT e.target_id, m.bucket_ts - INTERVAL 1 minute AS anchor_ts, m.speed_sum / m.vehicle_count AS label_avg_speed,
       least(floor(m.speed_sum / m.vehicle_count)::BIGINT // 10, 10)::INTEGER AS label
FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.monitor_id = e.target_id
"""

_SAMPLE_PARTS_SQL = f"""
{_store_sql()},
labels AS (
  SELECT e.target_id, m.bucket_ts - INTERVAL 1 minute AS anchor_ts,
         least(floor(m.speed_sum / m.vehicle_count)::BIGINT // 10, 10)::INTEGER AS label
  FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.monitor_id = e.target_id
  WHERE m.bucket_ts - INTERVAL 1 minute BETWEEN TIMESTAMPTZ '2026-03-04 18:00:00+00' - INTERVAL 88 minute
                                          AND TIMESTAMPTZ '2026-03-04 18:00:00+00' - INTERVAL 1 minute
),
slots AS (
  SELECT l.target_id, l.anchor_ts, l.label, j, e.pos, e.monitor_id
  FROM labels l JOIN e ON e.target_id = l.target_id, range(0, 3) t(j)
),
vals AS (
  SELECT s.*, m.speed_sum / m.vehicle_count AS a
  FROM slots s LEFT JOIN m ON m.monitor_id = s.monitor_id AND m.bucket_ts = s.anchor_ts + (s.j - 2) * INTERVAL 1 minute
)
"""

TRAINING_SAMPLES_SQL = f"""
WITH {_SAMPLE_PARTS_SQL}
SELECT target_id, anchor_ts, list(coalesce(a, 60.0) ORDER BY j, pos) AS features, label
FROM vals GROUP BY target_id, anchor_ts, label
"""

HOLDOUT_SPLIT_SQL = f"""
WITH s AS ({TRAINING_SAMPLES_SQL})
SELECT target_id, anchor_ts,
       ('0x' || substr(md5('11:' || target_id || ':' || (epoch(anchor_ts)::BIGINT // 60)::VARCHAR), 1, 8))::UBIGINT % 100 < 20 AS is_test
FROM s
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH s AS ({TRAINING_SAMPLES_SQL}), c AS (SELECT target_id, label, count(*)::BIGINT AS n_samples FROM s GROUP BY ALL)
SELECT target_id, label, n_samples, n_samples / sum(n_samples) OVER (PARTITION BY target_id) AS share FROM c
"""

FEATURE_DEFAULT_SHARE_SQL = f"""
WITH {_SAMPLE_PARTS_SQL},
per AS (SELECT target_id, anchor_ts, count(*) AS n_f, count(*) FILTER (WHERE a IS NULL) AS n_i FROM vals GROUP BY ALL)
SELECT target_id, count(*)::BIGINT AS n_samples, sum(n_f)::BIGINT AS n_features, sum(n_i)::BIGINT AS n_imputed,
       sum(n_i) / sum(n_f) AS imputed_share
FROM per GROUP BY target_id
"""


def _requests_sql() -> str:
    from roadcast.plans.store import PARSE_PREDICTION_REQUESTS_SQL

    return PARSE_PREDICTION_REQUESTS_SQL


REQUEST_FEATURES_SQL = f"""
WITH {_store_sql()}, rq AS ({_requests_sql()}),
r AS (SELECT DISTINCT target_id, request_ts, request_minute FROM rq
      WHERE error IS NULL AND target_id IN (SELECT target_id FROM e)),
slots AS (SELECT r.*, j, e.pos, e.monitor_id FROM r JOIN e USING (target_id), range(0, 3) t(j)),
vals AS (
  SELECT s.*, m.speed_sum / m.vehicle_count AS a
  FROM slots s LEFT JOIN m ON m.monitor_id = s.monitor_id AND m.bucket_ts = s.request_minute + (s.j - 2) * INTERVAL 1 minute
)
SELECT target_id, request_ts, request_minute, list(coalesce(a, 60.0) ORDER BY j, pos) AS features
FROM vals GROUP BY target_id, request_ts, request_minute
"""


def _coverage_sql() -> str:
    return f"""
WITH {_store_sql()},
labels AS (
  SELECT e.target_id, m.bucket_ts - INTERVAL 1 minute AS anchor_ts
  FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.monitor_id = e.target_id
),
slots AS (SELECT l.*, j, e.pos, e.monitor_id FROM labels l JOIN e ON e.target_id = l.target_id, range(0, 3) t(j)),
vals AS (
  SELECT s.*, m.speed_sum AS hit
  FROM slots s LEFT JOIN m ON m.monitor_id = s.monitor_id AND m.bucket_ts = s.anchor_ts + (s.j - 2) * INTERVAL 1 minute
)
SELECT target_id, date_trunc('hour', anchor_ts) AS hour_ts, count(DISTINCT anchor_ts)::BIGINT AS n_samples,
       count(*)::BIGINT AS n_features, count(*) FILTER (WHERE hit IS NULL)::BIGINT AS n_imputed,
       1.0 - count(*) FILTER (WHERE hit IS NULL) / count(*) AS coverage
FROM vals GROUP BY ALL
"""


TARGET_FEATURE_COVERAGE_SQL = _coverage_sql()


EXPORT_TRAINING_SAMPLES_SQL = f"""
SELECT target_id, anchor_ts,
       '(' || label::VARCHAR || '.0,[' || array_to_string(list_transform(features, lambda x: x::VARCHAR), ',') || '])' AS line
FROM ({TRAINING_SAMPLES_SQL})
"""
