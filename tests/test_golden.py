"""Small hand-checked cases: sample vectors, request vectors, midnight, class edges, sinks, JSON paths."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from roadcast.functions.speed import speed_class, verdict
from roadcast.operators import features as FT
from roadcast.operators import nested_json as NJ
from roadcast.sources import bucket_store

UTC = dt.timezone.utc
DAY = dt.datetime(2018, 4, 13, tzinfo=UTC)
X = 100 / 3


def t(hh, mm, ss=0, shift=dt.timedelta(0)):
    return DAY + dt.timedelta(hours=hh, minutes=mm, seconds=ss) + shift


# Made-up buckets: (monitor, minute, speed_sum, vehicle_count).
BUCKETS = [
    ("0003", 28, 100, 4),
    ("0005", 28, 3000, 100),
    ("0005", 29, 500, 10),
    ("0007", 29, 0, 2),
    ("0004", 30, 100, 3),
    ("0005", 30, 90, 2),
    ("0008", 30, 10, 1),
    ("0005", 31, 79, 2),
    ("0005", 33, 250, 2),
]

EXPECTED = {
    27: (3, [60] * 15),
    28: (5, [60] * 10 + [25, 60, 30, 60, 60]),
    29: (4, [60] * 5 + [25, 60, 30, 60, 60] + [60, 60, 50, 60, 0]),
    30: (3, [25, 60, 30, 60, 60] + [60, 60, 50, 60, 0] + [60, X, 45, 60, 60]),
    32: (10, [60, X, 45, 60, 60] + [60, 60, 39.5, 60, 60] + [60] * 5),
}


def _store(spark, shift=dt.timedelta(0)):
    rows = [(m, t(13, mm, shift=shift), s, c) for m, mm, s, c in BUCKETS]
    return spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint")


def _edges(spark):
    rows = [("0005", f"000{i}", i - 3, 5) for i in range(3, 8)] + [("0015", f"00{i}", i - 13, 5) for i in range(13, 18)]
    return spark.createDataFrame(rows, "target_id string, monitor_id string, pos int, n_neighbours int")


@pytest.mark.parametrize("shift", [dt.timedelta(0), dt.timedelta(hours=10, minutes=30)], ids=["day", "midnight"])
def test_training_samples_golden(spark, shift):
    got = FT.training_samples(_store(spark, shift), _edges(spark), t(13, 33, shift=shift)).collect()
    by_anchor = {(r.anchor_ts.replace(tzinfo=UTC) - shift - DAY).seconds // 60 - 13 * 60: r for r in got}
    assert {r.target_id for r in got} == {"0005"}
    assert sorted(by_anchor) == sorted(EXPECTED)
    for minute, (label, feats) in EXPECTED.items():
        assert by_anchor[minute].label == label
        assert by_anchor[minute].features == pytest.approx(feats, abs=1e-12)


def test_request_features_golden(spark):
    reqs = spark.createDataFrame(
        [("0005", t(13, 30), t(13, 30)), ("0005", t(13, 30, 45), t(13, 30)), ("0015", t(13, 30), t(13, 30))],
        "target_id string, request_ts timestamp, request_minute timestamp",
    )
    got = {(r.target_id, r.request_ts.second): r.features for r in FT.request_features(_store(spark), _edges(spark), reqs).collect()}
    assert got[("0005", 0)] == pytest.approx(EXPECTED[30][1])
    assert got[("0005", 45)] == pytest.approx(EXPECTED[30][1])
    assert got[("0015", 0)] == [60.0] * 15


def test_lookback_gives_88_anchors(spark):
    rows = [("0005", t(12, 0) + dt.timedelta(minutes=m), 50, 1) for m in range(120)]
    store = spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint")
    as_of = t(12, 0) + dt.timedelta(minutes=100)
    got = FT.training_samples(store, _edges(spark), as_of).agg(F.count("*"), F.min("anchor_ts"), F.max("anchor_ts")).first()
    assert got[0] == 88
    assert got[1].replace(tzinfo=UTC) == as_of - dt.timedelta(minutes=88)
    assert got[2].replace(tzinfo=UTC) == as_of - dt.timedelta(minutes=1)


def test_class_edges_and_verdict(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 9.9, 10.0, 39.9, 40.0, 99.9, 100.0, 560.0, -1.0]], "a double")
    got = [(r.c, r.v) for r in df.select(speed_class(F.col("a")).alias("c"), verdict(speed_class(F.col("a"))).alias("v")).collect()]
    assert [c for c, _ in got] == [0, 0, 1, 3, 4, 9, 10, 10, None]
    assert got[3][1] == "congested" and got[4][1] == "free" and got[8][1] is None


@pytest.mark.parametrize("hourly", [False, True], ids=["daily", "hourly"])
def test_store_upsert_rules_and_scan(spark, hourly):
    path = tempfile.mkdtemp(prefix="roadcast-store-") + "/store"
    b = "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint"
    for rows, source in [
        ([("0005", t(13, 28), 75, 2), ("0005", t(13, 29), 10, 1), ("0005", t(14, 5), 7, 1)], "legacy"),
        ([("0005", t(13, 28), 90, 3)], "stream"),
        ([("0005", t(13, 28), 1, 1), ("0005", t(13, 29), 20, 2)], "legacy"),
        ([("0006", t(13, 29), 5, 1)], "stream"),
    ]:
        bucket_store.upsert_buckets(spark, spark.createDataFrame(rows, b), path, source, hourly=hourly)
    rows = {
        (r.monitor_id, r.bucket_ts.minute): (r.speed_sum, r.vehicle_count, r.source)
        for r in bucket_store.read_store(spark, path, hourly).collect()
    }
    assert rows == {
        ("0005", 28): (90, 3, "stream"),
        ("0005", 29): (20, 2, "legacy"),
        ("0006", 29): (5, 1, "stream"),
        ("0005", 5): (7, 1, "legacy"),
    }
    monitors = spark.createDataFrame([("0005", 0)], "monitor_id string, pos int")
    micros = lambda d: int(d.timestamp()) * 1_000_000
    scanned = bucket_store.scan_store(spark, path, monitors, micros(t(13, 29)), micros(t(13, 30)), hourly).collect()
    assert [(r.monitor_id, r.pos, r.bucket_ts.minute, r.speed_sum) for r in scanned] == [("0005", 0, 29, 20)]


def test_json_paths_and_shapes(spark):
    docs = spark.createDataFrame(
        [(1, '{"1108":["A","B","C","D"]}'), (2, '{"1108":[{"name":"Riven","sex":"female"}]}'), (3, "oops"), (4, None)],
        "id long, json string",
    )
    got = NJ.json_extract(docs, "json", {"code": "$['1108'][3]", "name": "$['1108'][0].name", "far": "$['1108'][9]"})
    rows = {r.id: (r.code, r.name, r.far) for r in got.collect()}
    assert rows == {1: ("D", None, None), 2: (None, "Riven", None), 3: (None, None, None), 4: (None, None, None)}
    people = NJ.json_decode(docs.where("id = 2"), "json", "map<string,array<struct<name:string,sex:string>>>", "p")
    assert people.first().p["1108"][0].name == "Riven"
    flat = NJ.json_decode(docs.where("id = 1"), "json", "string_map", "m").first().m
    assert flat == {"1108": '["A","B","C","D"]'}
    enc = NJ.json_encode(spark.createDataFrame([("Riven", None)], "name string, sex string"), ["name", "sex"])
    assert enc.first().json == '{"name":"Riven"}'


def test_command_line_runs_a_job(spark):
    import os

    from roadcast.__main__ import main
    from tests.conftest import data_dir

    out = tempfile.mkdtemp(prefix="roadcast-cli-") + "/out"
    main(["traffic.hourly_congestion", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0 and os.path.isdir(out)


def test_json_decode_five_shapes(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame(
        [
            ('{"name":"Riven","sex":"female"}', '[{"name":"A","sex":"male"},{"name":"B"}]', '{"a":"x","b":[1,2]}', '[{"k":1},{"k":"v"}]'),
        ],
        "obj string, lst string, flat string, maps string",
    )
    out = NJ.json_decode(docs, "obj", "struct<name:string,sex:string>")
    out = NJ.json_decode(out, "lst", "array<struct<name:string,sex:string>>")
    out = NJ.json_decode(out, "flat", "string_map", "flat_text")
    out = NJ.json_decode(out, "flat", "value_map", "flat_values")
    out = NJ.json_decode(out, "maps", "map_list")
    row = out.select(
        "obj.name",
        F.col("lst")[1]["name"].alias("second"),
        F.col("lst")[1]["sex"].alias("second_sex"),
        F.col("flat_text")["b"].alias("b_text"),
        F.to_json(F.col("flat_values")["b"]).alias("b_json"),
        F.to_json(F.col("maps")[1]["k"]).alias("k_json"),
    ).first()
    assert tuple(row) == ("Riven", "B", None, "[1,2]", "[1,2]", '"v"')


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    from roadcast.sources.sizing import bounded_broadcast, is_bounded

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, big = spark.range(5), spark.range(50)
        assert is_bounded(small, 5) and not is_bounded(big, 5)
        joined_small = spark.range(100).join(bounded_broadcast(small, 5), "id")
        joined_big = spark.range(100).join(bounded_broadcast(big, 5), "id")
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan(joined_small)
        assert "BroadcastHashJoin" not in plan(joined_big)
        assert joined_small.count() == 5 and joined_big.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_blocked_scans_cross_block_boundaries(spark):
    from roadcast import config
    from roadcast.operators import quality as QA

    # Made-up records: offsets straddle blocks of 65,536 and skip a whole block.
    offsets = [65530, 65534, 65535, 65540, 131071, 131072, 262150, 262151, 262155]
    base = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)
    times = [0, 600, 100, 700, 50, 800, 10, 900, 30]
    rows = [("t", 1, o, base + dt.timedelta(seconds=s), "x") for o, s in zip(offsets, times)]
    rows.append(rows[3])  # an exact repeat
    msgs = spark.createDataFrame(rows, config.MESSAGE_SCHEMA)

    gaps = sorted((r.gap_start, r.gap_end, r.n_missing) for r in QA.offset_gaps(msgs).collect())
    want_gaps = [(a + 1, b - 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b - a > 1]
    assert gaps == want_gaps

    late = sorted((r.msg_offset, r.lateness_seconds) for r in QA.late_records(msgs, 60).collect())
    want_late = []
    for i, (o, s) in enumerate(zip(offsets, times)):
        high = max(times[:i], default=None)
        if high is not None and high - s > 60:
            want_late.append((o, float(high - s)))
    assert late == want_late


def test_activity_gaps_cross_empty_hours(spark):
    from roadcast.operators import quality as QA

    # Made-up readings of one monitor: a silence spans two empty hours.
    base = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)
    minutes = [0, 10, 55, 70, 250, 251, 300]
    rows = [("0008", base + dt.timedelta(minutes=m), 50) for m in minutes] + [("0009", base, 40)]
    clean = spark.createDataFrame(rows, "monitor_id string, ts timestamp, speed int")
    got = sorted(
        (r.monitor_id, r.gap_minutes)
        for r in QA.activity_gaps(clean, "2026-03-02 00:00", "2026-03-05 00:00", 30.0).collect()
    )
    want = sorted(("0008", float(b - a)) for a, b in zip(minutes, minutes[1:]) if b - a > 30)
    assert got == want


def test_stale_model_reasons(spark):
    from roadcast import config
    from roadcast.plans.models import stale_targets

    # Made-up registry and weights: one target per reason, plus one healthy target.
    edges = spark.createDataFrame(
        [(t, t, 0, 1) for t in ["A", "B", "C", "D", "E", "F"]], "target_id string, monitor_id string, pos int, n_neighbours int"
    )
    reg = spark.createDataFrame(
        [(t, v, f"p/{t}", DAY) for t, v in [("B", "20260304000000"), ("C", "20260304000000"), ("D", "20260304000000"),
                                             ("E", "20260101000000"), ("F", "20260301000000"), ("F", "20260101000000")]],
        config.REGISTRY_SCHEMA,
    )
    w = [("C", "20260304000000", k, [1.0, 2.0, 3.0]) for k in range(10)]
    w += [("D", "20260304000000", k, [1.0, 2.0] if k == 4 else [1.0, 2.0, 3.0]) for k in range(11)]
    w += [(t, v, k, [1.0, 2.0, 3.0]) for t, v in [("E", "20260101000000"), ("F", "20260301000000")] for k in range(11)]
    weights = spark.createDataFrame(w, config.WEIGHTS_SCHEMA)
    got = {r.target_id: (r.current_version, r.reason) for r in stale_targets(edges, reg, weights, "2026-03-04 18:00").collect()}
    assert got == {
        "A": (None, "no_model"),
        "B": ("20260304000000", "missing_weights"),
        "C": ("20260304000000", "shape_mismatch"),
        "D": ("20260304000000", "shape_mismatch"),
        "E": ("20260101000000", "stale"),
    }


def test_relation_reasons(spark):
    from roadcast.operators import relations as REL

    # Made-up neighbour configurations, one target per case.
    old, new = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC)
    rows = [
        ("OK", ["X", "OK"], new), ("OK", ["X", "OK"], new), ("OK", None, old),
        ("AMB", ["AMB", "X"], new), ("AMB", ["X", "AMB"], new),
        ("NUL", None, new), ("EMP", [], new), ("NEL", ["NEL", None], new),
        ("REP", ["REP", "X", "X"], new), ("MIS", [" MIS", "X"], new),
    ]
    rel = spark.createDataFrame(rows, "target_id string, neighbours array<string>, updated_at timestamp")
    rejected = {r.target_id: (r.reason, r.n_rows) for r in REL.rejected_relations(rel).collect()}
    assert rejected == {
        "AMB": ("ambiguous", 2), "NUL": ("null_list", 1), "EMP": ("empty_list", 1),
        "NEL": ("null_element", 1), "REP": ("repeated_monitor", 1), "MIS": ("target_missing", 1),
    }
    edges = sorted((r.target_id, r.monitor_id, r.pos, r.n_neighbours) for r in REL.relation_edges(rel).collect())
    assert edges == [("OK", "OK", 1, 2), ("OK", "X", 0, 2)]


def test_messages_to_buckets_and_kv(spark):
    from roadcast import config
    from roadcast.operators import buckets as BK
    from roadcast.operators import legacy as L
    from roadcast.operators import readings as RD

    # Made-up messages around a minute boundary, with odd and bad ones.
    msgs = [
        (t(13, 28, 5), '{"monitor_id":"0005","speed":"030"}'),
        (t(13, 28, 59) + dt.timedelta(milliseconds=999), '{"speed":"045","monitor_id":"0005"}'),
        (t(13, 29), '{"monitor_id":"0005","speed":"050"}'),
        (t(13, 29, 10), '{"monitor_id":"0007","speed":"000"}'),
        (t(13, 29, 20), '{"monitor_id":"0007","speed":15,"lane":"2"}'),
        (t(13, 29, 30), '{"monitor_id":"0007"}'),
        (t(13, 29, 31), '{"speed":"040"}'),
        (t(13, 29, 32), '{"monitor_id":"0007","speed":"4.5"}'),
        (t(13, 29, 33), "oops"),
    ]
    df = spark.createDataFrame([("t", 0, i, ts, v) for i, (ts, v) in enumerate(msgs)], config.MESSAGE_SCHEMA)
    parsed = {r.msg_offset: (r.monitor_id, r.speed, r.error) for r in RD.parse_readings(df).collect()}
    assert [parsed[i] for i in range(9)] == [
        ("0005", 30, None), ("0005", 45, None), ("0005", 50, None), ("0007", 0, None), ("0007", 15, None),
        ("0007", None, "missing_speed"), (None, None, "missing_monitor_id"), ("0007", None, "bad_speed"),
        (None, None, "malformed_json"),
    ]
    buckets = BK.bucket_speeds(RD.clean_readings(RD.parse_readings(df)))
    kv = sorted(tuple(r) for r in L.to_kv_layout(buckets).collect())
    assert kv == [("20180413_0005", "1328", "75_2"), ("20180413_0005", "1329", "50_1"), ("20180413_0007", "1329", "15_2")]


def test_registry_current_version_and_weights(spark):
    from roadcast import config
    from roadcast.operators import scoring as SC

    # Made-up registry: a repeated row, and a newest version whose weights were lost.
    reg = spark.createDataFrame(
        [("A", "20260101000000", "p/A/1", DAY), ("A", "20260101000000", "p/A/1", DAY), ("A", "20260201000000", "p/A/2", DAY),
         ("B", "20260101000000", "p/B/1", DAY)],
        config.REGISTRY_SCHEMA,
    )
    weights = spark.createDataFrame(
        [("A", "20260101000000", k, [1.0]) for k in range(11)] + [("B", "20260101000000", k, [1.0]) for k in range(11)],
        config.WEIGHTS_SCHEMA,
    )
    cur = {r.target_id: (r.current_version, r.path, r.n_versions, r.has_weights) for r in SC.current_model_registry(reg, weights).collect()}
    assert cur == {"A": ("20260201000000", "p/A/2", 2, False), "B": ("20260101000000", "p/B/1", 1, True)}
    loaded = {r.target_id for r in SC.load_current_weights(reg, weights).collect()}
    assert loaded == {"B"}


def test_messages_follow_json_strictly(spark):
    """Made-up messages on the edges of the format."""
    from roadcast.functions.messages import parse_messages

    cases = [
        ('{"monitor_id":"0005","speed":"050"}', "0005", 50, None),
        ('{"monitor_id":"0005","speed":"050","lane":1,"lane":2}', "0005", 50, None),
        ('{"monitor_id":"0001","monitor_id":"0005","speed":"050"}', "0005", 50, None),
        ('{"monitor_id":"0005","speed":"050"} x', None, None, "malformed_json"),
        ('{"monitor_id":"0005","speed":"050"},{}', None, None, "malformed_json"),
        ('{"monitor_id":"0005","speed":"050\\n"}', "0005", None, "bad_speed"),
        ("", None, None, "malformed_json"),
    ]
    rows = parse_messages(spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "k int, value string")).collect()
    assert [(r.monitor_id, r.speed, r.error) for r in sorted(rows, key=lambda r: r.k)] == [c[1:] for c in cases]
