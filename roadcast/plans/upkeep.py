"""Jobs that keep a running deployment in shape: storage, choice of models, waiting times.

Each takes ``(spark, tables_dir)``. Those that read the bucket store build it first, unless
``store_path`` names a stored one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators import delays as DL
from roadcast.operators import scoring as SC
from roadcast.operators.clocks import repair_times
from roadcast.plans import insights, traffic
from roadcast.plans import models as MO
from roadcast.plans import store as ST
from roadcast.plans.experiments import anchors_between, as_utc
from roadcast.sources import model_store
from roadcast.sources.compacted_store import COLUMNS, CompactedStore
from roadcast.sources.sizing import bounded_broadcast
from roadcast.sources.workspace import fresh_path


def compact_bucket_store(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | str = "2026-03-05",
    minute_days: int = 2,
    hour_days: int = 7,
    root: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """The bucket store with recent minutes as they are, older ones merged into hours, and still older ones into days.

    The table lies under ``root`` (a new folder of the work folder by default). A later run with
    the same ``root`` takes new and changed days from the store, and merges those that have aged.
    """
    table = CompactedStore(spark, root or fresh_path(spark, "compacted-buckets"))
    table.compact(as_utc(as_of), minute_days, hour_days, ST.stored_buckets(spark, tables_dir, store_path))
    return table.read().select(*COLUMNS)


def promote_best_models(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | str = config.DEFAULT_AS_OF,
    window: dt.timedelta = dt.timedelta(days=1),
    root: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Every target's most accurate saved version on the ``window`` before ``as_of``, beside its newest one.

    The chosen versions are written to ``root``, a new folder for each run, as a registry and
    weights that ``predict_congestion`` reads as its ``model_root``; ``root``/tested_versions keeps
    every tested version's accuracy. The tables that models come from stay as they are.
    """
    as_of, root = as_utc(as_of), root or fresh_path(spark, "promoted-models")
    edges, registry, weights = ST.edges(spark, tables_dir), MO.registry_table(spark, tables_dir), MO.weights_table(spark, tables_dir)
    seen = as_of - window - dt.timedelta(minutes=config.LAGS), as_of + dt.timedelta(minutes=config.HORIZON_MINUTES)
    store = ST.merged_store(spark, tables_dir, *seen, store_path=store_path)
    samples = anchors_between(store, edges, as_of - window, int(window.total_seconds()) // 60)

    key = ["target_id", "version"]
    targets = edges.select("target_id", "n_neighbours").distinct()
    versions = registry.dropDuplicates(key).join(bounded_broadcast(targets), "target_id")
    packed = weights.join(versions.select(*key, "n_neighbours"), key).groupBy(*key, "n_neighbours").agg(
        F.sort_array(F.collect_list(F.struct("class_id", "coef"))).alias("classes")
    )
    usable = packed.where(F.forall("classes", lambda c: F.size(c["coef"]) == F.col("n_neighbours") * config.LAGS)).select(*key, "classes").checkpoint()
    hit = SC.predicted_class(F.col("features"), F.col("classes")) == F.col("label")
    # Anchors are counted per label and target beside the versions, so that targets without a usable one keep their count.
    tried = samples.join(bounded_broadcast(usable, SC.MAX_BROADCAST_MODELS), "target_id", "left")
    tried = tried.groupBy(*key).agg(F.count(F.lit(1)).alias("n_samples"), F.count_if(hit).alias("n_correct"))
    path = f"{root}/tested_versions"
    tested = versions.select(*key, "path", "registered_at").join(usable.select(*key, F.lit(True).alias("is_usable")), key, "left")
    counts = tried.groupBy("target_id").agg(F.max("n_samples").alias("n_samples"))
    tested = tested.join(tried.select(*key, "n_correct"), key, "left").join(counts, "target_id", "left")
    tested.select(
        *key, "path", "registered_at", F.coalesce("is_usable", F.lit(False)).alias("is_usable"), F.coalesce("n_samples", F.lit(0)).alias("n_samples"), (F.col("n_correct") / F.col("n_samples")).alias("accuracy")
    ).write.parquet(path)
    tested = spark.read.parquet(path)

    # An accuracy of null, which all versions of a target then share, sorts below any other.
    rank = F.when(F.col("is_usable"), F.struct(F.coalesce("accuracy", F.lit(-1.0)), "version"))
    best = tested.groupBy("target_id").agg(
        F.max("version").alias("newest_version"),
        F.max_by("accuracy", "version").alias("newest_accuracy"),
        F.max_by(F.when(F.col("is_usable"), F.col("version")), rank).alias("best_version"),
        F.max_by("accuracy", rank).alias("best_accuracy"),
        F.max("n_samples").alias("n_samples"),
        F.count_if("is_usable").alias("n_usable"),
    )
    chosen = tested.join(best.select("target_id", F.col("best_version").alias("version")), key, "left_semi")
    model_store.save_models(weights.join(chosen.select(key), key, "left_semi"), f"{root}/model_weights")
    model_store.register_models(chosen, f"{root}/model_registry")
    return best


def late_data_effect(spark: SparkSession, tables_dir: str, waits: Sequence[int] = (0, 60, 1200)) -> DataFrame:
    """How many forecasts readings would still change that arrive after each of ``waits`` seconds, per target."""
    path = fresh_path(spark, "readings-with-arrival")
    DL.with_arrival(repair_times(traffic.readings(spark, tables_dir))).where("error is null").select("monitor_id", "speed", "ts", "arrived").write.parquet(path)
    return DL.changed_forecasts(spark.read.parquet(path), ST.edges(spark, tables_dir), MO.current_models(spark, tables_dir), waits)


# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return. Tests compare each job with it.

COMPACT_BUCKET_STORE_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN day >= DATE '2026-03-03' THEN 1 WHEN day >= DATE '2026-02-26' THEN 60 ELSE 1440 END AS bucket_minutes
  FROM ({ST.MERGE_BUCKET_HISTORY_SQL})
)
SELECT monitor_id, time_bucket(bucket_minutes * INTERVAL 1 minute, bucket_ts, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS bucket_ts,
       bucket_minutes, sum(speed_sum)::BIGINT AS speed_sum, sum(vehicle_count)::BIGINT AS vehicle_count, count(*)::BIGINT AS active_minutes,
       count(*) FILTER (speed_sum / vehicle_count < 40)::BIGINT AS congested_minutes
FROM m GROUP BY ALL
"""

PROMOTE_BEST_MODELS_SQL = f"""
WITH e AS (SELECT DISTINCT target_id, n_neighbours FROM ({ST.RELATION_EDGES_SQL})),
s AS (
  SELECT * FROM ({MO.ALL_SAMPLES_SQL})
  WHERE anchor_ts >= TIMESTAMPTZ '2026-03-03 18:00:00+00' AND anchor_ts < TIMESTAMPTZ '2026-03-04 18:00:00+00'
),
v AS (SELECT DISTINCT target_id, version FROM model_registry JOIN e USING (target_id)),
u AS (
  SELECT target_id, version FROM model_weights JOIN v USING (target_id, version) JOIN e USING (target_id)
  GROUP BY ALL HAVING bool_and(len(coef) = 3 * n_neighbours)
),
scored AS (
  SELECT s.target_id, version, anchor_ts, label, class_id,
         round(list_reduce(list_transform(list_zip(coef, features), lambda x: x[1] * x[2]), lambda a, b: a + b), 6) AS score
  FROM s JOIN u USING (target_id) JOIN model_weights w USING (target_id, version)
),
p AS (SELECT target_id, version, label, first(class_id ORDER BY score DESC, class_id) AS predicted FROM scored GROUP BY target_id, version, anchor_ts, label),
a AS (SELECT target_id, version, count(*) FILTER (predicted = label) / count(*) AS accuracy FROM p GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY accuracy DESC NULLS LAST, version DESC) AS place
  FROM u LEFT JOIN a USING (target_id, version)
),
newest AS (SELECT target_id, max(version) AS version FROM v GROUP BY ALL)
SELECT n.target_id, n.version AS newest_version, a.accuracy AS newest_accuracy, b.version AS best_version, b.accuracy AS best_accuracy,
       (SELECT count(*) FROM s WHERE s.target_id = n.target_id)::BIGINT AS n_samples,
       (SELECT count(*) FROM u WHERE u.target_id = n.target_id)::BIGINT AS n_usable
FROM newest n LEFT JOIN a USING (target_id, version) LEFT JOIN best b ON b.target_id = n.target_id AND b.place = 1
"""


def _late_samples_sql() -> str:
    """Features of every forecast, as they were after each wait and (wait -1) in the end."""
    return f"""
WITH r AS ({insights.REPAIRED_RECORDS_SQL}),
a AS (SELECT *, max(repaired_ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS arrived FROM r),
c AS (SELECT monitor_id, date_trunc('minute', repaired_ts) AS bucket_ts, speed, arrived FROM a WHERE error IS NULL),
e AS ({ST.RELATION_EDGES_SQL}),
f AS (SELECT DISTINCT target_id, bucket_ts AS m FROM c JOIN e USING (monitor_id)),
slots AS (SELECT f.target_id, f.m, w, j, pos, monitor_id FROM f JOIN e USING (target_id), range(0, 3) t(j), (VALUES (-1), (0), (60), (1200)) x(w)),
vals AS (
  SELECT s.target_id, s.m, w, j, pos, sum(speed) / count(speed) AS v
  FROM slots s LEFT JOIN c ON c.monitor_id = s.monitor_id AND c.bucket_ts = s.m + (j - 2) * INTERVAL 1 minute
                          AND (w = -1 OR arrived < s.m + INTERVAL 1 minute + w * INTERVAL 1 second)
  GROUP BY ALL
)
SELECT target_id, {{'m': m, 'w': w}} AS anchor_ts, list(coalesce(v, 60.0) ORDER BY j, pos) AS features FROM vals GROUP BY target_id, m, w
"""


LATE_DATA_EFFECT_SQL = f"""
WITH {MO.scores_sql(_late_samples_sql())},
q AS (SELECT target_id, anchor_ts.m AS m, anchor_ts.w AS w, prediction FROM pred WHERE prediction IS NOT NULL)
SELECT l.target_id, l.w AS wait_seconds, count(*)::BIGINT AS n_forecasts, count(*) FILTER (l.prediction <> q.prediction)::BIGINT AS n_changed,
       count(*) FILTER ((l.prediction > 3) <> (q.prediction > 3))::BIGINT AS n_verdict_changed
FROM q JOIN q l ON l.target_id = q.target_id AND l.m = q.m AND q.w = -1 AND l.w >= 0 GROUP BY ALL
"""
