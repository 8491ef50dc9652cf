"""Jobs that build, read and export the bucket store, plus the configuration checks.

The bucket store is the merge of buckets imported from the old hash dump with
buckets computed from the raw topic; stream values win per monitor and minute.
Feature, training and prediction jobs all read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.messages import parse_messages
from roadcast.functions.timecols import floor_ts, ts_literal, utc_date
from roadcast.operators import legacy as L
from roadcast.operators import relations as REL
from roadcast.operators import requests as RQ
from roadcast.operators.buckets import record_buckets
from roadcast.sources import bucket_store, tables
from roadcast.sources.sizing import bounded_broadcast
from roadcast.sources.workspace import fresh_path, materialize_small


def legacy_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LEGACY_HASH).select("key", "field", "value", "dumped_at")


def import_legacy_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed minute buckets from the old hash dump, latest snapshot per bucket."""
    return L.import_legacy_buckets(legacy_dump(spark, tables_dir))


def legacy_import_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows that do not parse as a bucket, with the reason and repeat count."""
    return L.legacy_rejects(legacy_dump(spark, tables_dir))


def legacy_empty_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets of the old dump whose latest snapshot has no vehicles; the import drops them."""
    return L.legacy_empty_buckets(legacy_dump(spark, tables_dir)).select(
        "monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "dumped_at"
    )


def merged_store(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    minutes: DataFrame | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """The bucket store: that at ``store_path``, or else computed from the inputs (not persisted).

    With ``start``/``end`` only buckets in ``[start, end)`` are built: the time filter
    is applied to the raw records, so it reaches the Parquet scan. With ``minutes``
    (a column ``bucket_ts`` of minute starts) only those minutes are built: raw
    records are semi-joined to the size-checked minute list before any parsing. Of a stored
    table only the days needed are read.
    """
    if store_path:
        return _stored_range(bucket_store.read_store(spark, store_path), start, end, minutes)
    ts_filter, messages = None, tables.read_messages(spark, tables_dir)
    if start is not None and end is not None:
        ts_filter = (F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end))
    if minutes is not None:
        wanted = bounded_broadcast(minutes.select("bucket_ts").distinct())
        messages = messages.withColumn("bucket_ts", floor_ts("ts", 60))
        messages = messages.join(wanted, "bucket_ts", "left_semi").drop("bucket_ts")
    elif ts_filter is not None:
        messages = messages.where(ts_filter)
    stream = record_buckets(parse_messages(messages), 60)
    legacy = import_legacy_buckets(spark, tables_dir)
    if ts_filter is not None:
        legacy = legacy.where((F.col("bucket_ts") >= ts_literal(start)) & (F.col("bucket_ts") < ts_literal(end)))
    if minutes is not None:
        legacy = legacy.join(bounded_broadcast(minutes.select("bucket_ts").distinct()), "bucket_ts", "left_semi")
    return L.merge_bucket_history(legacy, stream)


def _stored_range(
    store: DataFrame, start: dt.datetime | str | None, end: dt.datetime | str | None, minutes: DataFrame | None
) -> DataFrame:
    """Rows of a stored table in ``[start, end)`` or in ``minutes``; the filter on ``day`` prunes its folders."""
    if start is not None and end is not None:
        lo, hi = ts_literal(start), ts_literal(end)
        return store.where((F.col("day") >= utc_date(lo)) & (F.col("day") <= utc_date(hi)) & (F.col("bucket_ts") >= lo) & (F.col("bucket_ts") < hi))
    if minutes is not None:
        minutes = minutes.select("bucket_ts").distinct()
        days = [r["day"] for r in minutes.select(utc_date("bucket_ts").alias("day")).distinct().orderBy("day").collect()]
        if not days:
            return store.limit(0)
        # Many days are read as one range, so that the filter stays short.
        wanted = F.col("day").isin(days) if len(days) <= 100 else F.col("day").between(days[0], days[-1])
        return store.where(wanted).join(bounded_broadcast(minutes), "bucket_ts", "left_semi")
    return store


def stored_buckets(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """A stored bucket table, for jobs that read it more than once: that at ``store_path``, or a new one."""
    return bucket_store.read_store(spark, store_path) if store_path else merge_bucket_history(spark, tables_dir)


def merge_bucket_history(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Build the bucket store and write it partitioned by day; returns the written table.

    The legacy import and the stream buckets are merged in one pass, then written
    with dynamic partition overwrite so only the days present are replaced. A rerun
    rewrites the same days with the same rows.
    """
    path = store_path or fresh_path(spark, "bucket-store")
    bucket_store.write_days(merged_store(spark, tables_dir), path)
    return bucket_store.read_store(spark, path)


def export_kv_layout(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The bucket store in the old key/field/value layout."""
    return L.to_kv_layout(merged_store(spark, tables_dir, store_path=store_path))


def relations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.RELATIONS).select("target_id", "neighbours", "updated_at")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted neighbour edges, materialised once per job in the checkpoint folder.

    The edges are small but feed several size-checked broadcasts; the checkpoint
    makes each check a read of a few rows instead of a re-run of the validation.
    """
    return materialize_small(REL.relation_edges(relations_table(spark, tables_dir)))


def relation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered edges of every accepted target's current neighbour list."""
    return edges(spark, tables_dir)


def rejected_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets whose current neighbour list is unusable, with the reason."""
    return REL.rejected_relations(relations_table(spark, tables_dir))


def requests(spark: SparkSession, tables_dir: str, target_edges: DataFrame | None = None) -> DataFrame:
    raw = tables.read_table(spark, tables_dir, tables.REQUESTS).select("request_id", "requested_at", "target_id")
    return RQ.parse_prediction_requests(raw, target_edges if target_edges is not None else edges(spark, tables_dir))


def parse_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed forecast requests, target-less ones expanded to every accepted target."""
    return requests(spark, tables_dir)


def scan_buckets(
    spark: SparkSession,
    tables_dir: str,
    target_id: str = "0008",
    start: dt.datetime | str = "2026-03-01 00:00",
    end: dt.datetime | str = "2026-03-03 00:00",
    store_path: str | None = None,
) -> DataFrame:
    """Store rows of one target's related monitors in ``[start, end)``, with list position."""
    target_edges = edges(spark, tables_dir).where(F.col("target_id") == F.lit(target_id)).select("monitor_id", "pos")
    store = merged_store(spark, tables_dir, start, end, store_path=store_path)
    return store.join(bounded_broadcast(target_edges), "monitor_id", "inner").select(
        "monitor_id", "pos", "bucket_ts", "speed_sum", "vehicle_count"
    )


def stream_vs_legacy_reconciliation(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str = "2026-03-02 00:00",
    end: dt.datetime | str = "2026-03-02 06:00",
) -> DataFrame:
    """Per monitor and minute in ``[start, end)``: legacy vs stream values and their status."""
    lo, hi = ts_literal(start), ts_literal(end)
    keys = ["monitor_id", "bucket_ts"]
    legacy = import_legacy_buckets(spark, tables_dir).where((F.col("bucket_ts") >= lo) & (F.col("bucket_ts") < hi))
    stream = record_buckets(parse_messages(tables.read_messages(spark, tables_dir).where((F.col("ts") >= lo) & (F.col("ts") < hi))), 60)
    both = legacy.select(*keys, F.col("speed_sum").alias("legacy_sum"), F.col("vehicle_count").alias("legacy_count")).join(
        stream.select(*keys, F.col("speed_sum").alias("stream_sum"), F.col("vehicle_count").alias("stream_count")),
        keys,
        "full",
    )
    status = (
        F.when(F.col("legacy_count").isNull(), F.lit("stream_only"))
        .when(F.col("stream_count").isNull(), F.lit("legacy_only"))
        .when(
            (F.col("legacy_sum") == F.col("stream_sum")) & (F.col("legacy_count") == F.col("stream_count")),
            F.lit("both_equal"),
        )
        .otherwise(F.lit("both_differ"))
    )
    return both.select(*keys, "legacy_sum", "legacy_count", "stream_sum", "stream_count", status.alias("status"))


# Reference SQL (DuckDB, tables registered as views under their names, session time
# zone UTC) stating what the jobs above return. Tests compare each job with it.

_LEGACY_PARSED_SQL = """
SELECT key, field, value, dumped_at,
  CASE WHEN NOT regexp_full_match(key, '[0-9]{8}_.+', 's') OR try_strptime(substr(key, 1, 8), '%Y%m%d') IS NULL
            OR strftime(try_strptime(substr(key, 1, 8), '%Y%m%d'), '%Y%m%d') <> substr(key, 1, 8) THEN 'bad_key'
       WHEN NOT regexp_full_match(field, '[0-9]{4}') OR substr(field, 1, 2)::INT > 23 OR substr(field, 3, 2)::INT > 59 THEN 'bad_field'
       WHEN NOT regexp_full_match(value, '[0-9]+_[0-9]+') OR TRY_CAST(split_part(value, '_', 1) AS BIGINT) IS NULL
            OR TRY_CAST(split_part(value, '_', 2) AS BIGINT) IS NULL THEN 'bad_value'
  END AS reason,
  substr(key, 10) AS monitor_id,
  TRY_CAST(split_part(value, '_', 1) AS BIGINT) AS speed_sum,
  TRY_CAST(split_part(value, '_', 2) AS BIGINT) AS vehicle_count
FROM legacy_speed_hash
"""

LEGACY_IMPORT_REJECTS_SQL = f"""
WITH p AS ({_LEGACY_PARSED_SQL})
SELECT key, field, value, dumped_at, reason, count(*)::BIGINT AS n_rows FROM p WHERE reason IS NOT NULL GROUP BY ALL
"""

IMPORT_LEGACY_BUCKETS_SQL = f"""
WITH p AS ({_LEGACY_PARSED_SQL}), ok AS (
  SELECT monitor_id,
         timezone('UTC', strptime(substr(key, 1, 8) || field, '%Y%m%d%H%M')) AS bucket_ts,
         speed_sum, vehicle_count, dumped_at
  FROM p WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY monitor_id, bucket_ts
                               ORDER BY dumped_at DESC, vehicle_count DESC, speed_sum DESC) AS rn
  FROM ok
)
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count FROM ranked WHERE rn = 1 AND vehicle_count > 0
"""

LEGACY_EMPTY_BUCKETS_SQL = f"""
WITH p AS ({_LEGACY_PARSED_SQL}), ok AS (
  SELECT monitor_id,
         timezone('UTC', strptime(substr(key, 1, 8) || field, '%Y%m%d%H%M')) AS bucket_ts,
         speed_sum, vehicle_count, dumped_at
  FROM p WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY monitor_id, bucket_ts
                               ORDER BY dumped_at DESC, vehicle_count DESC, speed_sum DESC) AS rn
  FROM ok
)
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, dumped_at FROM ranked WHERE rn = 1 AND vehicle_count = 0
"""


def _stream_buckets_sql() -> str:
    from roadcast.plans.traffic import BUCKET_SPEEDS_SQL

    return BUCKET_SPEEDS_SQL


MERGE_BUCKET_HISTORY_SQL = f"""
WITH l AS ({IMPORT_LEGACY_BUCKETS_SQL}), s AS ({_stream_buckets_sql()})
SELECT coalesce(s.monitor_id, l.monitor_id) AS monitor_id,
       coalesce(s.bucket_ts, l.bucket_ts) AS bucket_ts,
       CAST(timezone('UTC', coalesce(s.bucket_ts, l.bucket_ts)) AS DATE) AS day,
       coalesce(s.speed_sum, l.speed_sum) AS speed_sum,
       coalesce(s.vehicle_count, l.vehicle_count) AS vehicle_count,
       CASE WHEN s.monitor_id IS NOT NULL THEN 'stream' ELSE 'legacy' END AS source
FROM l FULL OUTER JOIN s ON l.monitor_id = s.monitor_id AND l.bucket_ts = s.bucket_ts
"""

EXPORT_KV_LAYOUT_SQL = f"""
WITH m AS ({MERGE_BUCKET_HISTORY_SQL})
SELECT strftime(timezone('UTC', bucket_ts), '%Y%m%d') || '_' || monitor_id AS key,
       strftime(timezone('UTC', bucket_ts), '%H%M') AS field,
       speed_sum::VARCHAR || '_' || vehicle_count::VARCHAR AS value
FROM m
"""

_CURRENT_RELATIONS_SQL = """
WITH latest AS (
  SELECT target_id, max(updated_at) AS updated_at FROM monitor_relations GROUP BY target_id
), cur AS (
  SELECT r.* FROM monitor_relations r JOIN latest USING (target_id, updated_at)
), agg AS (
  SELECT target_id, updated_at, count(*)::BIGINT AS n_rows,
         count(DISTINCT coalesce(to_json(neighbours)::VARCHAR, 'null')) AS n_lists,
         any_value(neighbours) AS neighbours
  FROM cur GROUP BY target_id, updated_at
)
SELECT *,
  CASE WHEN n_lists > 1 THEN 'ambiguous'
       WHEN neighbours IS NULL THEN 'null_list'
       WHEN len(neighbours) = 0 THEN 'empty_list'
       WHEN list_count(neighbours) < len(neighbours) THEN 'null_element'
       WHEN len(list_distinct(neighbours)) < len(neighbours) THEN 'repeated_monitor'
       WHEN NOT list_contains(neighbours, target_id) THEN 'target_missing'
  END AS reason
FROM agg
"""

RELATION_EDGES_SQL = f"""
WITH c AS ({_CURRENT_RELATIONS_SQL})
SELECT target_id, neighbours[i + 1] AS monitor_id, i::INTEGER AS pos, len(neighbours)::INTEGER AS n_neighbours
FROM c, range(0, len(neighbours)) t(i) WHERE reason IS NULL
"""

REJECTED_RELATIONS_SQL = f"""
WITH c AS ({_CURRENT_RELATIONS_SQL})
SELECT target_id, updated_at, reason, n_rows FROM c WHERE reason IS NOT NULL
"""

PARSE_PREDICTION_REQUESTS_SQL = f"""
WITH e AS ({RELATION_EDGES_SQL}), targets AS (SELECT DISTINCT target_id FROM e),
r AS (
  SELECT request_id, target_id AS given,
         CASE WHEN regexp_full_match(trim(requested_at, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND strftime(try_strptime(trim(requested_at, ' '), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = trim(requested_at, ' ')
              THEN timezone('UTC', try_strptime(trim(requested_at, ' '), '%Y-%m-%d %H:%M:%S')) END AS request_ts
  FROM prediction_requests
)
SELECT request_id, given AS target_id, request_ts, date_trunc('minute', request_ts) AS request_minute,
       CASE WHEN request_ts IS NULL THEN 'bad_time' END AS error
FROM r WHERE given IS NOT NULL OR request_ts IS NULL
UNION ALL
SELECT request_id, t.target_id, request_ts, date_trunc('minute', request_ts) AS request_minute, NULL AS error
FROM r, targets t WHERE given IS NULL AND request_ts IS NOT NULL
"""

SCAN_BUCKETS_SQL = f"""
WITH m AS ({MERGE_BUCKET_HISTORY_SQL}), e AS ({RELATION_EDGES_SQL})
SELECT m.monitor_id, e.pos, m.bucket_ts, m.speed_sum, m.vehicle_count
FROM m JOIN e ON m.monitor_id = e.monitor_id AND e.target_id = '0008'
WHERE m.bucket_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND m.bucket_ts < TIMESTAMPTZ '2026-03-03 00:00:00+00'
"""

STREAM_VS_LEGACY_RECONCILIATION_SQL = f"""
WITH l AS ({IMPORT_LEGACY_BUCKETS_SQL}), s AS ({_stream_buckets_sql()}),
lw AS (SELECT * FROM l WHERE bucket_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND bucket_ts < TIMESTAMPTZ '2026-03-02 06:00:00+00'),
sw AS (SELECT * FROM s WHERE bucket_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND bucket_ts < TIMESTAMPTZ '2026-03-02 06:00:00+00')
SELECT coalesce(lw.monitor_id, sw.monitor_id) AS monitor_id, coalesce(lw.bucket_ts, sw.bucket_ts) AS bucket_ts,
       lw.speed_sum AS legacy_sum, lw.vehicle_count AS legacy_count, sw.speed_sum AS stream_sum, sw.vehicle_count AS stream_count,
       CASE WHEN lw.monitor_id IS NULL THEN 'stream_only' WHEN sw.monitor_id IS NULL THEN 'legacy_only'
            WHEN lw.speed_sum = sw.speed_sum AND lw.vehicle_count = sw.vehicle_count THEN 'both_equal' ELSE 'both_differ' END AS status
FROM lw FULL OUTER JOIN sw ON lw.monitor_id = sw.monitor_id AND lw.bucket_ts = sw.bucket_ts
"""
