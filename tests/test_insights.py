"""Jobs across monitors and days against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.operators import clocks, jams, neighbours, slowdowns
from roadcast.plans import insights, store, traffic
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (insights.repair_clock_faults, insights.REPAIR_CLOCK_FAULTS_SQL),
    (insights.unusual_slowdowns, insights.UNUSUAL_SLOWDOWNS_SQL),
    (insights.suggest_neighbour_lists, insights.SUGGEST_NEIGHBOUR_LISTS_SQL),
]
BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


def plain_jams(buckets: dict[tuple[str, int], int], related: set[tuple[str, str]]) -> list[tuple]:
    """Jams by flooding from bucket to bucket. ``buckets``: vehicles by monitor and minute."""
    beside: dict[str, set[str]] = {}
    for a, b in related:
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    left, out = set(buckets), []
    while left:
        jam, edge = [], [left.pop()]
        while edge:
            monitor, minute = edge.pop()
            jam.append((monitor, minute))
            for other in {monitor, *beside.get(monitor, ())}:
                for near in ((other, minute + k) for k in (-1, 0, 1)):
                    if near in left:
                        left.remove(near)
                        edge.append(near)
        first, at = min(m for _, m in jam), [m for _, m in jam]
        out.append((first, min(x for x, m in jam if m == first), max(at) + 1, len({x for x, _ in jam}), len(jam), sum(buckets[b] for b in jam), max(map(at.count, at))))
    return sorted(out)


def as_plain(rows) -> list[tuple]:
    def minute(ts: dt.datetime) -> int:
        return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 60

    return sorted((minute(r.start_ts), r.start_monitor, minute(r.end_ts), r.n_monitors, r.n_buckets, r.vehicles, r.peak_monitors) for r in rows)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_jams_equal_flooding(spark, tables):
    d = data_dir(tables)
    congested = traffic.bucket_congestion(spark, d).where("verdict = 'congested'").select("monitor_id", F.unix_seconds("bucket_ts"), "vehicle_count")
    buckets = {(monitor, seconds // 60): n for monitor, seconds, n in congested.collect()}
    related = {(r.target_id, r.monitor_id) for r in store.relation_edges(spark, d).collect()}
    assert as_plain(insights.spreading_jams(spark, d).collect()) == plain_jams(buckets, related)


def test_jams_of_made_up_minutes(spark):
    rng = random.Random(1)
    buckets = {(str(rng.randint(1, 12)), 60 * rng.randint(0, 3) + rng.randint(50, 75)): rng.randint(1, 9) for _ in range(400)}
    related = {(str(k), str(k + 1)) for k in range(1, 12, 2)} | {("3", "7"), ("5", "5")}
    rows = [(m, BASE + dt.timedelta(minutes=k), 10 * n, n, "congested") for (m, k), n in buckets.items()] + [("1", BASE, 90, 1, "free")]
    congestion = spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long, verdict string")
    edges = spark.createDataFrame(list(related), "target_id string, monitor_id string")
    start = int(BASE.timestamp()) // 60
    expected = [(a + start, b, c + start, *rest) for a, b, c, *rest in plain_jams(buckets, related)]
    assert as_plain(jams.spreading_jams(congestion, edges).collect()) == expected
    assert jams.spreading_jams(congestion.where("false"), edges).count() == 0


def test_expected_times_equal_sorted_neighbours():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 6, 7, 8, 40):
        times = rng.integers(0, 9, n)
        for k, got in enumerate(clocks.expected_times(times, 3)):
            others = sorted([*times[max(0, k - 3) : k], *times[k + 1 : k + 4]])
            assert got == (others[(len(others) - 1) // 2] if others else -1)


def test_repairs_across_blocks_with_gaps_in_offsets(spark, monkeypatch):
    monkeypatch.setattr(clocks, "NUMBERED", 70)
    monkeypatch.setattr(clocks, "BLOCK", 16)
    rng = random.Random(3)
    offsets = sorted(rng.sample(range(1000), 300))
    times = [BASE + dt.timedelta(minutes=k, days=rng.choice([0] * 9 + [-3])) for k in range(300)]
    rows = [("t", 0, offset, ts) for offset, ts in zip(offsets, times, strict=True)] + [("t", 1, 5, BASE)]
    got = clocks.repair_times(spark.createDataFrame(rows, "topic string, partition_no int, msg_offset long, ts timestamp"), reach=5)
    got = {r.msg_offset: (r.ts, r.sent_ts) for r in got.where("partition_no = 0").collect()}
    assert len(got) == 300
    for k, offset in enumerate(offsets):
        others = sorted(times[max(0, k - 5) : k] + times[k + 1 : k + 6])
        expected = others[(len(others) - 1) // 2]
        faulty = abs(times[k] - expected) > dt.timedelta(days=1)
        ts, sent = (expected, times[k]) if faulty else (times[k], None)
        assert got[offset] == (ts.replace(tzinfo=None), sent and sent.replace(tzinfo=None))


def test_slowdown_crosses_midnight_and_needs_a_usual_speed(spark):
    rows = [("a", BASE + dt.timedelta(minutes=k), 60, 1) for k in range(2880)]
    rows += [("a", BASE + dt.timedelta(days=2, minutes=k), 20, 1) for k in range(1435, 1445)]
    rows += [("b", BASE + dt.timedelta(minutes=k), 5, 1) for k in range(60)]
    store_rows = spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long")
    got = slowdowns.unusual_slowdowns(store_rows).collect()
    start = (BASE + dt.timedelta(days=2, minutes=1435)).replace(tzinfo=None)
    assert [tuple(r) for r in got] == [("a", start, start + dt.timedelta(minutes=10), 10, 10, 20.0, 60.0)]


def test_neighbours_in_many_blocks(spark, monkeypatch):
    rows = store.stored_buckets(spark, data_dir("sf0.001"))
    targets = store.relations_table(spark, data_dir("sf0.001")).select("target_id")
    whole = sorted(map(tuple, neighbours.suggest_neighbours(rows, targets).collect()))
    monkeypatch.setattr(neighbours, "BLOCK", 11)
    assert sorted(map(tuple, neighbours.suggest_neighbours(rows, targets).collect())) == whole and whole


def test_jobs_read_a_stored_table_by_day(spark, tmp_path):
    d, path = data_dir("sf0.001"), str(tmp_path / "store")
    store.merge_bucket_history(spark, d, path)
    stored, fresh = store.scan_buckets(spark, d, store_path=path), store.scan_buckets(spark, d)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fresh.collect()))
    plan = stored._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "traffic_messages" not in plan


def test_sums_of_pairs_are_not_shuffled(spark):
    rows = [(m, BASE + dt.timedelta(minutes=k), 50 + (k * 7 + len(m)) % 5, 1) for m in ("a", "bb") for k in range(2000)]
    buckets = spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long")
    found = neighbours.speed_correlations(buckets, spark.createDataFrame([("a",)], "target_id string"), [1])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 1 and "InArrow" in plan and "Exchange" not in plan[: plan.index("InArrow")]
