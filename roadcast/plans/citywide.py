"""Training and testing of one model for every monitor of the city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import speed_class, verdict
from roadcast.operators import citywide as CW
from roadcast.operators import scoring as SC
from roadcast.plans import store as ST
from roadcast.plans.experiments import as_utc
from roadcast.plans.training import TrainingRun, default_version
from roadcast.sources import model_store
from roadcast.sources.workspace import fresh_path

#: What the model is saved and registered as, in place of a target.
CITY = "citywide"


def train_citywide_model(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str = "2026-02-23",
    as_of: dt.datetime | str = "2026-03-04",
    end: dt.datetime | str = "2026-03-05",
    model_root: str | None = None,
    forecasts_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Accuracy per monitor, from ``as_of`` to ``end``, of one model trained on all monitors from ``start`` to ``as_of``.

    Beside it stands the accuracy of expecting no change of class. The model is saved under the
    version of ``as_of`` in ``model_root``, then registered; every monitor's forecast for the quarter hour
    that begins at ``end`` is written to ``forecasts_path``. Both are new folders of the work
    folder by default. Without any sample before ``as_of`` there is no model and no accuracy.
    """
    start, as_of, end = as_utc(start), as_utc(as_of), as_utc(end)
    first, split, last = (int(t.timestamp()) // CW.QUARTER for t in (start, as_of, end))
    store = ST.merged_store(spark, tables_dir, start - CW.LAGS * dt.timedelta(seconds=CW.QUARTER), end, store_path=store_path)
    path = fresh_path(spark, "quarter-hours")
    CW.quarter_samples(store, forecast_at=last).where(F.col("q") >= first).write.parquet(path)
    samples = spark.read.parquet(path)
    train, test = F.col("q") < split, (F.col("q") >= split) & (F.col("q") < last)

    version, run = default_version(as_of), TrainingRun(model_root or fresh_path(spark, "citywide-model"))
    weights = spark.createDataFrame([], "class_id int, coef array<double>")
    if not samples.where(train).isEmpty():
        weights = CW.fit_citywide(samples.where(train))
        model_store.save_models(weights.select(F.lit(CITY).alias("target_id"), F.lit(version).alias("version"), "class_id", "coef"), run.weights)
        city = spark.createDataFrame([(CITY,)], "target_id string")
        model_store.register_models(model_store.registry_entries(city, version, run.model_path(F.col("target_id"), version)), run.registry)

    model = weights.agg(F.sort_array(F.collect_list(F.struct("class_id", "coef"))).alias("classes")).first()["classes"]
    classes = F.array(*(F.struct(F.lit(c["class_id"]).alias("class_id"), F.array(*map(F.lit, c["coef"])).alias("coef")) for c in model))
    predicted = SC.predicted_class(F.col("features"), classes) if model else F.lit(None).cast("int")
    scored = samples.withColumn("predicted", predicted)
    forecasts = scored.where(F.col("q") == last).select(
        "monitor_id", F.timestamp_seconds(F.col("q") * CW.QUARTER).alias("quarter_ts"), F.lit(version).alias("version"), F.col("predicted").alias("speed_class"), verdict(F.col("predicted")).alias("verdict")
    )
    forecasts.write.mode("overwrite").parquet(forecasts_path or fresh_path(spark, "citywide-forecasts"))

    def share(hit: F.Column) -> F.Column:
        return F.try_divide(F.count_if(test & hit), F.count_if(test))

    same = speed_class(F.col("features")[0]) == F.col("label")
    accuracy = share(F.col("predicted") == F.col("label")) if model else F.lit(None).cast("double")
    tested = scored.groupBy("monitor_id").agg(
        F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test"), accuracy.alias("accuracy"), share(same).alias("baseline_accuracy")
    )
    return tested.where("n_test > 0")


# Reference SQL (DuckDB, session time zone UTC) for all but the accuracy of the fitted model.
CITYWIDE_BASELINE_SQL = f"""
WITH m AS (
  SELECT monitor_id, epoch_us(bucket_ts) // 900000000 AS q, sum(speed_sum) / sum(vehicle_count) AS speed FROM ({ST.MERGE_BUCKET_HISTORY_SQL})
  WHERE bucket_ts >= TIMESTAMPTZ '2026-02-22 23:00:00+00' AND bucket_ts < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL
), s AS (
  SELECT m.monitor_id, m.q >= epoch(TIMESTAMPTZ '2026-03-04 00:00:00+00') // 900 AS is_test,
         least(floor(m.speed)::BIGINT // 10, 10) = least(floor(coalesce(b.speed, 60))::BIGINT // 10, 10) AS same
  FROM m LEFT JOIN m b ON b.monitor_id = m.monitor_id AND b.q = m.q - 1 WHERE m.q >= epoch(TIMESTAMPTZ '2026-02-23 00:00:00+00') // 900
)
SELECT monitor_id, count(*) FILTER (NOT is_test)::BIGINT AS n_train, count(*) FILTER (is_test)::BIGINT AS n_test,
       count(*) FILTER (is_test AND same) / count(*) FILTER (is_test) AS baseline_accuracy
FROM s GROUP BY ALL HAVING count(*) FILTER (is_test) > 0
"""
