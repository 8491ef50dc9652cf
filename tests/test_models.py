"""Registry, saved weights, fixed-weight scoring and evaluations against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadcast.operators.scoring import predicted_class
from roadcast.plans import models
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("current_model_registry", models.current_model_registry, models.CURRENT_MODEL_REGISTRY_SQL),
    ("load_current_weights", models.load_current_weights, models.LOAD_CURRENT_WEIGHTS_SQL),
    ("score_samples_fixed_weights", models.score_samples_fixed_weights, models.SCORE_SAMPLES_FIXED_WEIGHTS_SQL),
    ("holdout_accuracy_fixed_weights", models.holdout_accuracy_fixed_weights, models.HOLDOUT_ACCURACY_FIXED_WEIGHTS_SQL),
    ("confusion_matrix_fixed_weights", models.confusion_matrix_fixed_weights, models.CONFUSION_MATRIX_FIXED_WEIGHTS_SQL),
    ("backtest_fixed_weights", models.backtest_fixed_weights, models.BACKTEST_FIXED_WEIGHTS_SQL),
    ("persistence_baseline_accuracy", models.persistence_baseline_accuracy, models.PERSISTENCE_BASELINE_ACCURACY_SQL),
    ("neighbour_speed_correlation", models.neighbour_speed_correlation, models.NEIGHBOUR_SPEED_CORRELATION_SQL),
    ("stale_model_targets", models.stale_model_targets, models.STALE_MODEL_TARGETS_SQL),
    ("predict_congestion", models.predict_congestion, models.PREDICT_CONGESTION_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_prediction_rerun_leaves_one_row_per_key(spark):
    import tempfile

    d = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="roadcast-pred-") + "/predictions"
    first = models.predict_congestion(spark, d, path).count()
    again = models.predict_congestion(spark, d, path)
    assert again.count() == first == again.select("target_id", "request_ts").distinct().count()


def test_scoring_works_out_features_once(spark):
    classes = F.from_json(F.lit('[{"class_id": 0, "coef": [1, 0]}, {"class_id": 1, "coef": [0, 1]}, {"class_id": 2, "coef": [0, 1]}]'), "array<struct<class_id:int,coef:array<double>>>")
    raw = spark.createDataFrame([([1.0, 2.0],), ([3.0, 2.0],), ([1.0],), (None,)], "raw array<double>")
    scored = raw.select("raw", predicted_class(F.transform("raw", lambda x: x + 70_001), classes).alias("found"))
    assert [r.found for r in scored.collect()] == [1, 0, None, None]
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("70001") == 1
