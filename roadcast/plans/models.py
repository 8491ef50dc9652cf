"""Jobs over saved models: registry, weights, scoring, evaluation and prediction.

Saved models are class-weight matrices (``model_weights``) registered by version in
``model_registry``; a target's greatest version is its current model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import average_speed, speed_class, verdict
from roadcast.functions.timecols import add_minutes, floor_ts, ts_literal, utc_date
from roadcast.operators import features as FT
from roadcast.operators import scoring as SC
from roadcast.plans.features import samples, with_split
from roadcast.plans.store import edges, merged_store, requests
from roadcast.sources import tables
from roadcast.sources.sizing import bounded_broadcast
from roadcast.sources.sinks import read_keyed, upsert
from roadcast.sources.workspace import fresh_path, materialize_small


def registry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.REGISTRY).select("target_id", "version", "path", "registered_at")


def weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.WEIGHTS).select("target_id", "version", "class_id", "coef")


def current_model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each registered target and whether its weights exist."""
    return SC.current_model_registry(registry_table(spark, tables_dir), weights_table(spark, tables_dir))


def load_current_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weights of every target's current model."""
    return SC.load_current_weights(registry_table(spark, tables_dir), weights_table(spark, tables_dir))


def current_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per target with a current model: version and class weights sorted by class.

    Materialised once per job in the checkpoint folder; it is small and broadcast
    after a size check.
    """
    return materialize_small(SC.packed_models(load_current_weights(spark, tables_dir)))


def score_samples_fixed_weights(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF
) -> DataFrame:
    """Every training sample scored with its target's current saved weights."""
    s = with_split(samples(spark, tables_dir, as_of))
    return SC.score(s, current_models(spark, tables_dir)).select("target_id", "anchor_ts", "label", "is_test", "prediction")


def holdout_accuracy(scored: DataFrame, min_accuracy: float = config.MIN_ACCURACY) -> DataFrame:
    """Per target: test count, exact matches, accuracy (null without scored tests) and the gate."""
    test = F.col("is_test")
    agg = scored.groupBy("target_id").agg(
        F.sum(test.cast("long")).alias("n_test"),
        F.sum((test & (F.col("prediction") == F.col("label"))).cast("long")).alias("n_correct"),
        F.sum((test & F.col("prediction").isNotNull()).cast("long")).alias("n_scored"),
    )
    acc = F.when(
        (F.col("n_test") > 0) & (F.col("n_scored") > 0), F.col("n_correct").cast("double") / F.col("n_test")
    )
    return agg.select(
        "target_id",
        "n_test",
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        acc.alias("accuracy"),
    ).withColumn("passes_gate", F.coalesce(F.col("accuracy") >= F.lit(min_accuracy), F.lit(False)))


def holdout_accuracy_fixed_weights(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF
) -> DataFrame:
    """Holdout accuracy of each target's current saved model, and whether it passes the gate."""
    return holdout_accuracy(score_samples_fixed_weights(spark, tables_dir, as_of))


def confusion_matrix_fixed_weights(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = config.DEFAULT_AS_OF
) -> DataFrame:
    """Counts of (true class, predicted class) on the holdout side, per target."""
    scored = score_samples_fixed_weights(spark, tables_dir, as_of)
    return (
        scored.where(F.col("is_test") & F.col("prediction").isNotNull())
        .groupBy("target_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )


def daily_accuracy(rows: DataFrame, predicted: str) -> DataFrame:
    return rows.groupBy("target_id", utc_date("anchor_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum((F.col(predicted) == F.col("label")).cast("long")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct").cast("double") / F.col("n_samples"))


def backtest_fixed_weights(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Daily next-minute accuracy of each target's current model over the whole history."""
    s = FT.training_samples(merged_store(spark, tables_dir, store_path=store_path), edges(spark, tables_dir), None)
    scored = SC.score_known(s, current_models(spark, tables_dir))
    return daily_accuracy(scored, "prediction")


def persistence_baseline_accuracy(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Daily accuracy of 'next minute's class equals this minute's class' per target.

    Labels and the target's own bucket at the anchor minute meet in one shuffle on
    (target, anchor); a minute without a bucket counts as class 6 (60 km/h).
    """
    store = merged_store(spark, tables_dir, store_path=store_path)
    e = edges(spark, tables_dir)
    labels = FT.next_minute_labels(store, e).select(
        "target_id", "anchor_ts", F.col("label"), F.lit(None).cast("int").alias("now_class")
    )
    own = e.where(F.col("monitor_id") == F.col("target_id")).select("target_id", "monitor_id")
    now = store.join(bounded_broadcast(own), "monitor_id", "inner").select(
        "target_id",
        F.col("bucket_ts").alias("anchor_ts"),
        F.lit(None).cast("int").alias("label"),
        speed_class(average_speed()).alias("now_class"),
    )
    default_class = speed_class(F.lit(config.DEFAULT_SPEED))
    paired = labels.unionByName(now).groupBy("target_id", "anchor_ts").agg(
        F.max("label").alias("label"), F.max("now_class").alias("now_class"), F.count("label").alias("has_label")
    ).where(F.col("has_label") > 0)
    paired = paired.withColumn("baseline", F.coalesce("now_class", default_class))
    return daily_accuracy(paired, "baseline")


def neighbour_speed_correlation(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Pearson correlation between the target's speed at t and each monitor's at t-1-lag."""
    store = merged_store(spark, tables_dir, store_path=store_path).select("monitor_id", "bucket_ts", average_speed().alias("avg"))
    e = edges(spark, tables_dir)
    side = store.join(bounded_broadcast(e.select("target_id", "monitor_id", "pos")), "monitor_id", "inner").select(
        "target_id",
        "pos",
        "monitor_id",
        F.explode(F.sequence(F.lit(0), F.lit(config.LAGS - 1))).alias("lag"),
        "bucket_ts",
        "avg",
    ).select("target_id", "pos", "monitor_id", "lag", add_minutes("bucket_ts", F.col("lag") + 1).alias("t"), F.col("avg").alias("x"))
    own = e.where(F.col("monitor_id") == F.col("target_id")).select("target_id", "monitor_id")
    target = store.join(bounded_broadcast(own), "monitor_id", "inner").select(
        "target_id", F.col("bucket_ts").alias("t"), F.col("avg").alias("y")
    )
    pairs = side.join(target, ["target_id", "t"], "inner")
    stats = pairs.groupBy("target_id", "pos", "lag", "monitor_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    all_keys = e.select("target_id", "pos", "monitor_id").withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(config.LAGS - 1)))
    )
    out = all_keys.join(stats, ["target_id", "pos", "lag", "monitor_id"], "left")
    corr = F.when(
        (F.col("n_pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan("r"), F.col("r")
    )
    return out.select(
        "target_id",
        "pos",
        F.col("lag").cast("int").alias("lag"),
        "monitor_id",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        corr.alias("correlation"),
    )


def stale_model_targets(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | str = config.DEFAULT_AS_OF,
    max_age: dt.timedelta = config.MAX_MODEL_AGE,
) -> DataFrame:
    """Accepted targets that need (re)training, with the first reason that applies."""
    return stale_targets(edges(spark, tables_dir), registry_table(spark, tables_dir), weights_table(spark, tables_dir), as_of, max_age)


def stale_targets(
    e: DataFrame,
    registry: DataFrame,
    weights: DataFrame,
    as_of: dt.datetime | str = config.DEFAULT_AS_OF,
    max_age: dt.timedelta = config.MAX_MODEL_AGE,
) -> DataFrame:
    targets = e.select("target_id", "n_neighbours").distinct()
    cur = SC.current_versions(registry).select("target_id", "version")
    w = weights.join(cur, ["target_id", "version"], "inner").groupBy("target_id").agg(
        F.count_distinct("class_id").alias("n_classes"),
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set(F.size("coef")).alias("coef_sizes"),
    )
    t = targets.join(cur, "target_id", "left").join(w, "target_id", "left")
    version_time = F.try_to_timestamp(F.concat(F.col("version"), F.lit(" +0000")), F.lit("yyyyMMddHHmmss Z"))
    cutoff = F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(int(max_age.total_seconds() * 1_000_000)))
    wrong_size = F.exists("coef_sizes", lambda n: n != F.col("n_neighbours") * F.lit(config.LAGS))
    reason = (
        F.when(F.col("version").isNull(), F.lit("no_model"))
        .when(F.col("n_rows").isNull(), F.lit("missing_weights"))
        .when((F.col("n_classes") < config.NUM_CLASSES) | wrong_size, F.lit("shape_mismatch"))
        .when(version_time < cutoff, F.lit("stale"))
    )
    return t.select("target_id", F.col("version").alias("current_version"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def forecast_rows(scored: DataFrame) -> DataFrame:
    return scored.select(
        "target_id",
        "request_ts",
        add_minutes(floor_ts("request_ts", 60), 1).alias("forecast_ts"),
        "version",
        F.col("prediction").alias("speed_class"),
        verdict(F.col("prediction")).alias("verdict"),
    )


QUARANTINE_SCHEMA = "request_id bigint, target_id string, error string, bucket bigint"


def quarantine_requests(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Keep requests that can't be forecast, keyed by ``request_id``, with the reason."""
    rows = parsed.where(F.col("error").isNotNull()).select("request_id", "target_id", "error", F.floor(F.col("request_id") / 1_000_000).alias("bucket"))
    upsert(spark, rows, path, ["request_id"], ["bucket"], QUARANTINE_SCHEMA)


def predictions(
    spark: SparkSession, tables_dir: str, models: DataFrame, store_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Score every error-free request with ``models`` (one packed row per target).

    Requests of targets that are not accepted, or that have no model, keep a row with
    a null class. Requests whose time does not parse go to the quarantine table.
    """
    e = edges(spark, tables_dir)
    # Requests are small and feed several size checks: materialise them once.
    parsed = materialize_small(requests(spark, tables_dir, e))
    quarantine_requests(spark, parsed, quarantine_path or fresh_path(spark, "rejected-requests"))
    reqs = materialize_small(
        parsed.where(F.col("error").isNull())
        .select("target_id", "request_ts", "request_minute")
        .dropDuplicates(["target_id", "request_ts"])
    )
    feats = FT.request_features(merged_store(spark, tables_dir, minutes=FT.request_minutes(reqs), store_path=store_path), e, reqs)
    rows = reqs.join(feats.select("target_id", "request_ts", "features"), ["target_id", "request_ts"], "left")
    return SC.score(rows, models)


PREDICTIONS_SCHEMA = (
    "target_id string, request_ts timestamp, forecast_ts timestamp, version string, "
    "speed_class int, verdict string, day date"
)


def upsert_predictions(spark: SparkSession, forecasts: DataFrame, path: str) -> None:
    """Store forecasts keyed by (target_id, request_ts); a rerun replaces, never duplicates."""
    rows = forecasts.withColumn("day", utc_date("request_ts"))
    upsert(spark, rows, path, ["target_id", "request_ts"], ["day"], PREDICTIONS_SCHEMA)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, PREDICTIONS_SCHEMA).drop("day")


def predict_congestion(
    spark: SparkSession,
    tables_dir: str,
    predictions_path: str | None = None,
    model_root: str | None = None,
    store_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Next-minute speed class and verdict for every forecast request, from current models.

    The forecasts are upserted into the predictions table (a fresh one under the work
    folder unless ``predictions_path`` is given) and the table is returned. Models come from
    the input tables, or from the ``model_root`` that a training job wrote, and speeds from the
    stored bucket table at ``store_path`` if it is given. Requests with an unreadable time are
    kept at ``quarantine_path``.
    """
    registry, models = registry_table(spark, tables_dir), None
    if model_root:
        registry = spark.read.schema(config.REGISTRY_SCHEMA).parquet(f"{model_root}/model_registry")
        weights = spark.read.schema(config.WEIGHTS_SCHEMA).parquet(f"{model_root}/model_weights")
        models = materialize_small(SC.packed_models(SC.load_current_weights(registry, weights)))
    versions = SC.current_versions(registry).select("target_id", F.col("version").alias("reg_version"))
    scored = predictions(spark, tables_dir, models or current_models(spark, tables_dir), store_path, quarantine_path).drop("version")
    scored = scored.join(bounded_broadcast(versions), "target_id", "left").withColumnRenamed("reg_version", "version")
    path = predictions_path or fresh_path(spark, "predictions")
    upsert_predictions(spark, forecast_rows(scored), path)
    return read_predictions(spark, path)


# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return. Tests compare each job with it.

CURRENT_MODEL_REGISTRY_SQL = """
WITH cur AS (SELECT target_id, max(version) AS version, count(DISTINCT version)::BIGINT AS n_versions
             FROM model_registry GROUP BY target_id),
row AS (SELECT DISTINCT r.target_id, r.version, r.path, r.registered_at FROM model_registry r JOIN cur USING (target_id, version)),
w AS (SELECT DISTINCT target_id, version FROM model_weights)
SELECT row.target_id, row.version AS current_version, row.path, row.registered_at, cur.n_versions,
       w.target_id IS NOT NULL AS has_weights
FROM row JOIN cur USING (target_id) LEFT JOIN w ON w.target_id = row.target_id AND w.version = row.version
"""

LOAD_CURRENT_WEIGHTS_SQL = """
WITH cur AS (SELECT target_id, max(version) AS version FROM model_registry GROUP BY target_id)
SELECT w.target_id, w.version, w.class_id, w.coef FROM model_weights w JOIN cur USING (target_id, version)
"""


def scores_sql(samples_sql: str, features_col: str = "features") -> str:
    """Per sample: the argmax class of rounded linear scores under the current weights, or null."""
    return f"""
samples AS ({samples_sql}),
cw AS ({LOAD_CURRENT_WEIGHTS_SQL}),
ok_models AS (
  SELECT target_id FROM cw GROUP BY target_id
),
scored AS (
  SELECT s.target_id, s.anchor_ts, w.class_id,
         len(w.coef) = len(s.{features_col}) AS fits,
         round(list_reduce(list_transform(list_zip(w.coef, s.{features_col}), lambda x: x[1] * x[2]), lambda a, b: a + b), 6) AS score
  FROM samples s JOIN cw w ON w.target_id = s.target_id
),
best AS (
  SELECT target_id, anchor_ts, bool_and(fits) AS all_fit,
         min(class_id) FILTER (WHERE rnk = 1) AS prediction
  FROM (SELECT *, rank() OVER (PARTITION BY target_id, anchor_ts ORDER BY score DESC) AS rnk FROM scored)
  GROUP BY target_id, anchor_ts
),
pred AS (
  SELECT s.*, CASE WHEN b.all_fit THEN b.prediction END AS prediction
  FROM samples s LEFT JOIN best b ON b.target_id = s.target_id AND b.anchor_ts = s.anchor_ts
)
"""


def _samples_with_split_sql() -> str:
    from roadcast.plans.features import TRAINING_SAMPLES_SQL

    return f"""
SELECT *, ('0x' || substr(md5('11:' || target_id || ':' || (epoch(anchor_ts)::BIGINT // 60)::VARCHAR), 1, 8))::UBIGINT % 100 < 20 AS is_test
FROM ({TRAINING_SAMPLES_SQL})
"""


SCORE_SAMPLES_FIXED_WEIGHTS_SQL = f"""
WITH {scores_sql(_samples_with_split_sql())}
SELECT target_id, anchor_ts, label, is_test, prediction FROM pred
"""

HOLDOUT_ACCURACY_FIXED_WEIGHTS_SQL = f"""
WITH s AS ({SCORE_SAMPLES_FIXED_WEIGHTS_SQL}),
a AS (
  SELECT target_id, count(*) FILTER (WHERE is_test)::BIGINT AS n_test,
         count(*) FILTER (WHERE is_test AND prediction = label)::BIGINT AS n_correct,
         count(*) FILTER (WHERE is_test AND prediction IS NOT NULL) AS n_scored
  FROM s GROUP BY target_id
)
SELECT target_id, n_test, n_correct,
       CASE WHEN n_test > 0 AND n_scored > 0 THEN n_correct / n_test END AS accuracy,
       coalesce(CASE WHEN n_test > 0 AND n_scored > 0 THEN n_correct / n_test END >= 0.0, false) AS passes_gate
FROM a
"""

CONFUSION_MATRIX_FIXED_WEIGHTS_SQL = f"""
WITH s AS ({SCORE_SAMPLES_FIXED_WEIGHTS_SQL})
SELECT target_id, label, prediction, count(*)::BIGINT AS n_samples
FROM s WHERE is_test AND prediction IS NOT NULL GROUP BY ALL
"""


def _all_samples_sql() -> str:
    from roadcast.plans.store import MERGE_BUCKET_HISTORY_SQL, RELATION_EDGES_SQL

    return f"""
WITH m AS ({MERGE_BUCKET_HISTORY_SQL}), e AS ({RELATION_EDGES_SQL}),
labels AS (
  SELECT e.target_id, m.bucket_ts - INTERVAL 1 minute AS anchor_ts,
         least(floor(m.speed_sum / m.vehicle_count)::BIGINT // 10, 10)::INTEGER AS label
  FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.monitor_id = e.target_id
),
slots AS (SELECT l.*, j, e.pos, e.monitor_id FROM labels l JOIN e ON e.target_id = l.target_id, range(0, 3) t(j)),
vals AS (
  SELECT s.*, m.speed_sum / m.vehicle_count AS a
  FROM slots s LEFT JOIN m ON m.monitor_id = s.monitor_id AND m.bucket_ts = s.anchor_ts + (s.j - 2) * INTERVAL 1 minute
)
SELECT target_id, anchor_ts, list(coalesce(a, 60.0) ORDER BY j, pos) AS features, label FROM vals GROUP BY ALL
"""


ALL_SAMPLES_SQL = _all_samples_sql()

BACKTEST_FIXED_WEIGHTS_SQL = f"""
WITH {scores_sql(ALL_SAMPLES_SQL)}
SELECT target_id, CAST(timezone('UTC', anchor_ts) AS DATE) AS day, count(*)::BIGINT AS n_samples,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM pred WHERE prediction IS NOT NULL GROUP BY ALL
"""


def _persistence_sql() -> str:
    from roadcast.plans.store import MERGE_BUCKET_HISTORY_SQL, RELATION_EDGES_SQL

    return f"""
WITH m AS ({MERGE_BUCKET_HISTORY_SQL}), e AS ({RELATION_EDGES_SQL}),
own AS (SELECT e.target_id, m.bucket_ts, least(floor(m.speed_sum / m.vehicle_count)::BIGINT // 10, 10) AS cls
        FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.monitor_id = e.target_id),
labels AS (SELECT target_id, bucket_ts - INTERVAL 1 minute AS anchor_ts, cls AS label FROM own),
p AS (SELECT l.*, coalesce(o.cls, 6) AS baseline FROM labels l
      LEFT JOIN own o ON o.target_id = l.target_id AND o.bucket_ts = l.anchor_ts)
SELECT target_id, CAST(timezone('UTC', anchor_ts) AS DATE) AS day, count(*)::BIGINT AS n_samples,
       count(*) FILTER (WHERE baseline = label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE baseline = label) / count(*) AS accuracy
FROM p GROUP BY ALL
"""


PERSISTENCE_BASELINE_ACCURACY_SQL = _persistence_sql()


def _correlation_sql() -> str:
    from roadcast.plans.store import MERGE_BUCKET_HISTORY_SQL, RELATION_EDGES_SQL

    return f"""
WITH m AS ({MERGE_BUCKET_HISTORY_SQL}), e AS ({RELATION_EDGES_SQL}),
keys AS (SELECT target_id, pos, monitor_id, lag FROM e, range(0, 3) t(lag)),
y AS (SELECT e.target_id, m.bucket_ts AS t, m.speed_sum / m.vehicle_count AS y
      FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.monitor_id = e.target_id),
x AS (SELECT k.*, m.bucket_ts + (k.lag + 1) * INTERVAL 1 minute AS t, m.speed_sum / m.vehicle_count AS x
      FROM keys k JOIN m ON m.monitor_id = k.monitor_id),
pairs AS (SELECT x.*, y.y FROM x JOIN y ON y.target_id = x.target_id AND y.t = x.t),
stats AS (SELECT target_id, pos, lag, count(*) AS n, corr(y, x) AS r, var_pop(x) AS vx, var_pop(y) AS vy
          FROM pairs GROUP BY ALL)
SELECT k.target_id, k.pos, k.lag::INTEGER AS lag, k.monitor_id, coalesce(s.n, 0)::BIGINT AS n_pairs,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.r END AS correlation
FROM keys k LEFT JOIN stats s USING (target_id, pos, lag)
"""


NEIGHBOUR_SPEED_CORRELATION_SQL = _correlation_sql()


def _stale_sql() -> str:
    from roadcast.plans.store import RELATION_EDGES_SQL

    return f"""
WITH e AS ({RELATION_EDGES_SQL}), t AS (SELECT DISTINCT target_id, n_neighbours FROM e),
cur AS (SELECT target_id, max(version) AS version FROM model_registry GROUP BY target_id),
w AS (SELECT w.target_id, count(DISTINCT class_id) AS n_classes, count(*) AS n_rows, list(DISTINCT len(coef)) AS sizes
      FROM model_weights w JOIN cur USING (target_id, version) GROUP BY w.target_id),
j AS (SELECT t.target_id, t.n_neighbours, cur.version, w.n_classes, w.n_rows, w.sizes
      FROM t LEFT JOIN cur USING (target_id) LEFT JOIN w USING (target_id)),
r AS (
  SELECT target_id, version AS current_version,
    CASE WHEN version IS NULL THEN 'no_model'
         WHEN n_rows IS NULL THEN 'missing_weights'
         WHEN n_classes < 11 OR len(list_filter(sizes, lambda s: s <> 3 * n_neighbours)) > 0 THEN 'shape_mismatch'
         WHEN timezone('UTC', try_strptime(version, '%Y%m%d%H%M%S')) < TIMESTAMPTZ '2026-03-04 18:00:00+00' - INTERVAL 7 day THEN 'stale'
    END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


STALE_MODEL_TARGETS_SQL = _stale_sql()


def _predict_sql() -> str:
    from roadcast.plans.features import REQUEST_FEATURES_SQL
    from roadcast.plans.store import PARSE_PREDICTION_REQUESTS_SQL

    samples = f"""
SELECT r.target_id, r.request_ts AS anchor_ts, r.request_ts, f.features
FROM (SELECT DISTINCT target_id, request_ts FROM ({PARSE_PREDICTION_REQUESTS_SQL}) WHERE error IS NULL) r
LEFT JOIN ({REQUEST_FEATURES_SQL}) f USING (target_id, request_ts)
"""
    return f"""
WITH {scores_sql(samples)},
cur AS (SELECT target_id, max(version) AS version FROM model_registry GROUP BY target_id)
SELECT p.target_id, p.request_ts, date_trunc('minute', p.request_ts) + INTERVAL 1 minute AS forecast_ts,
       cur.version, p.prediction AS speed_class,
       CASE WHEN p.prediction > 3 THEN 'free' WHEN p.prediction <= 3 THEN 'congested' END AS verdict
FROM pred p LEFT JOIN cur USING (target_id)
"""


PREDICT_CONGESTION_SQL = _predict_sql()
