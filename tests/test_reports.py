"""Report jobs against their reference SQL, and the approximate reports against exact values."""

from __future__ import annotations

import math

import pytest

from roadcast.plans import reports
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("monitor_daily_profile", reports.monitor_daily_profile, reports.MONITOR_DAILY_PROFILE_SQL),
    ("peak_hour_by_monitor", reports.peak_hour_by_monitor, reports.PEAK_HOUR_BY_MONITOR_SQL),
    ("time_of_day_profile", reports.time_of_day_profile, reports.TIME_OF_DAY_PROFILE_SQL),
    ("monitor_first_last_seen", reports.monitor_first_last_seen, reports.MONITOR_FIRST_LAST_SEEN_SQL),
    ("speed_class_histogram", reports.speed_class_histogram, reports.SPEED_CLASS_HISTOGRAM_SQL),
    ("speed_percentiles_exact", reports.speed_percentiles_exact, reports.SPEED_PERCENTILES_EXACT_SQL),
    ("message_error_summary", reports.message_error_summary, reports.MESSAGE_ERROR_SUMMARY_SQL),
    ("duplicate_message_report", reports.duplicate_message_report, reports.DUPLICATE_MESSAGE_REPORT_SQL),
    ("late_readings", reports.late_readings, reports.LATE_READINGS_SQL),
    ("offset_gaps", reports.offset_gaps, reports.OFFSET_GAPS_SQL),
    ("monitor_activity_gaps", reports.monitor_activity_gaps, reports.MONITOR_ACTIVITY_GAPS_SQL),
    ("congestion_episodes", reports.congestion_episodes, reports.CONGESTION_EPISODES_SQL),
    ("network_congestion_timeline", reports.network_congestion_timeline, reports.NETWORK_CONGESTION_TIMELINE_SQL),
    ("top_congested_monitors", reports.top_congested_monitors, reports.TOP_CONGESTED_MONITORS_SQL),
    ("speed_class_transitions", reports.speed_class_transitions, reports.SPEED_CLASS_TRANSITIONS_SQL),
    ("monitor_speed_drift", reports.monitor_speed_drift, reports.MONITOR_SPEED_DRIFT_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


_CLEAN_SQL = f"SELECT * FROM ({reports._readings_sql()}) WHERE error IS NULL"


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_percentiles_within_rank_error(spark, tables):
    d = data_dir(tables)
    got = {(r.monitor_id, r.hour_ts.isoformat()): r for r in reports.approx_speed_percentiles(spark, d).collect()}
    con = duck(d)
    speeds = con.sql(
        f"SELECT monitor_id, timezone('UTC', date_trunc('hour', ts)) AS h, list(speed ORDER BY speed) AS s "
        f"FROM ({_CLEAN_SQL}) GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(speeds)
    for monitor, hour, s in speeds:
        row = got[(monitor, hour.isoformat())]
        n = len(s)
        assert row.n_readings == n
        for name, p in (("p50", 0.5), ("p85", 0.85)):
            v = getattr(row, name)
            r = math.ceil(p * n)
            below = sum(1 for x in s if x < v)
            at_or_below = sum(1 for x in s if x <= v)
            assert v in s
            assert below <= r - 1 + 0.01 * n and at_or_below >= r - 0.01 * n, (monitor, hour, name)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_active_monitors_within_tolerance(spark, tables):
    d = data_dir(tables)
    got = {r.hour_ts.isoformat(): r for r in reports.approx_active_monitors(spark, d).collect()}
    exact = duck(d).sql(
        f"SELECT timezone('UTC', date_trunc('hour', ts)) AS h, count(*) AS n, count(DISTINCT monitor_id) AS m "
        f"FROM ({_CLEAN_SQL}) GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for h, n, m in exact:
        row = got[h.isoformat()]
        assert row.n_readings == n
        assert (row.approx_monitors == m) if m <= 20 else abs(row.approx_monitors - m) <= 0.05 * m


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_busiest_monitors_bounds(spark, tables):
    d = data_dir(tables)
    got = {(r.day.isoformat(), r.monitor_id): r for r in reports.approx_busiest_monitors(spark, d).collect()}
    exact = duck(d).sql(
        f"SELECT CAST(timezone('UTC', ts) AS DATE) AS day, monitor_id, count(*) AS c, "
        f"sum(count(*)) OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE)) AS n FROM ({_CLEAN_SQL}) GROUP BY 1, 2"
    ).fetchall()
    for day, monitor, c, n in exact:
        key = (day.isoformat(), monitor)
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
        if key in got:
            assert abs(got[key].approx_readings - c) <= 0.001 * n
            assert got[key].day_readings == n
