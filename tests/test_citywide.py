"""The model for all monitors against reference SQL and plain scoring."""

from __future__ import annotations

import numpy as np
import pytest

from roadcast import config
from roadcast.plans import citywide
from tests.conftest import data_dir


END = 20_517 * 96  # 2026-03-05 in quarter hours


def test_tables_without_traffic_before_the_split(spark):
    rows = citywide.train_citywide_model(spark, data_dir("sf0.001"), "2026-01-01", "2026-01-02", "2026-03-03").collect()
    assert rows and all(r.n_train == 0 and r.accuracy is None for r in rows)
