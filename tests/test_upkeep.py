"""Storage upkeep, choice of models and late readings against reference SQL, and runs stopped half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadcast.plans import models, store, upkeep
from roadcast.sources.compacted_store import CompactedStore
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (upkeep.compact_bucket_store, upkeep.COMPACT_BUCKET_STORE_SQL),
    (upkeep.promote_best_models, upkeep.PROMOTE_BEST_MODELS_SQL),
    (upkeep.late_data_effect, upkeep.LATE_DATA_EFFECT_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


def rows(table: CompactedStore) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_compacting_in_steps_and_after_stops_gives_the_same(spark, tmp_path, monkeypatch):
    minutes = store.stored_buckets(spark, data_dir("sf0.001"))
    first, last = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    whole = CompactedStore(spark, str(tmp_path / "whole"))
    assert whole.compact(last, 2, 7, minutes) > 5
    expected = rows(whole)
    assert whole.compact(last, 2, 7, minutes) == whole.compact(last, 2, 7) == 0 and rows(whole) == expected

    steps = CompactedStore(spark, str(tmp_path / "steps"))
    steps.compact(first, 2, 7, minutes.where("vehicle_count > 1"))  # some readings come later
    steps.compact(first, 2, 7, minutes)
    before = rows(steps)

    # Stopped when some days are out of the table and not yet back in.
    def stop(path):
        raise KeyboardInterrupt

    monkeypatch.setattr(steps, "_apply", stop)
    with pytest.raises(KeyboardInterrupt):
        steps.compact(last, 2, 7)
    assert rows(steps) == expected != before
    monkeypatch.undo()
    assert steps.compact(last, 2, 7) == 0 and rows(steps) == expected


def test_forecasts_load_the_promoted_versions(spark, tmp_path):
    d, root = data_dir("sf0.01"), str(tmp_path / "best")
    best = {r.target_id: r.best_version for r in upkeep.promote_best_models(spark, d, root=root).where("best_version is not null").collect()}
    forecasts = models.predict_congestion(spark, d, model_root=root).where(F.col("speed_class").isNotNull())
    used = {(r.target_id, r.version) for r in forecasts.select("target_id", "version").distinct().collect()}
    assert used and used <= set(best.items())
