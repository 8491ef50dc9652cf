"""Readings, buckets and congestion summaries against their reference SQL."""

from __future__ import annotations

import pytest

from roadcast.plans import traffic
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("parse_readings", traffic.parse_readings, traffic.PARSE_READINGS_SQL),
    ("bucket_speeds", traffic.bucket_speeds, traffic.BUCKET_SPEEDS_SQL),
    ("bucket_congestion", traffic.bucket_congestion, traffic.BUCKET_CONGESTION_SQL),
    ("hourly_congestion", traffic.hourly_congestion, traffic.HOURLY_CONGESTION_SQL),
    ("events_hourly_congestion", traffic.events_hourly_congestion, traffic.EVENTS_HOURLY_CONGESTION_SQL),
    ("rolling_five_minute_speed", traffic.rolling_five_minute_speed, traffic.ROLLING_FIVE_MINUTE_SPEED_SQL),
    ("encode_readings", traffic.encode_readings, traffic.ENCODE_READINGS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    d = data_dir(tables)
    assert_same_rows(job(spark, d), duck(d), sql)


def _python_parse(value):
    """The message rules written directly with Python's json module."""
    import json
    import re

    if value is None:
        return None, None, "malformed_json"
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None, None, "malformed_json"
    if not isinstance(obj, dict):
        return None, None, "malformed_json"
    mid = obj.get("monitor_id")
    if not isinstance(mid, str):
        return None, None, "missing_monitor_id"
    if "speed" not in obj or obj["speed"] is None:
        return mid, None, "missing_speed"
    sp = obj["speed"]
    if isinstance(sp, bool) or not isinstance(sp, (str, int)):
        return mid, None, "bad_speed"
    text = sp if isinstance(sp, str) else str(sp)
    if not re.fullmatch(r"[0-9]+", text) or int(text) > 2147483647:
        return mid, None, "bad_speed"
    return mid, int(text), None


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_parse_matches_python_json_rules(spark, tables):
    d = data_dir(tables)
    got = {(r.topic, r.partition_no, r.msg_offset): (r.monitor_id, r.speed, r.error) for r in traffic.parse_readings(spark, d).collect()}
    raw = spark.read.parquet(f"{d}/traffic_messages.parquet").select("topic", "partition_no", "msg_offset", "value").collect()
    want = {(r.topic, r.partition_no, r.msg_offset): _python_parse(r.value) for r in raw}
    assert got == want
