"""Lagged neighbour speeds, next-minute labels and feature vectors.

The bucket store is sparse: a minute without vehicles has no row. Features are
therefore built without a dense monitor-by-minute grid. Each bucket is joined to the
(small, size-checked) neighbour edges and spread onto the anchors it feeds, one row
per (target, anchor, slot). One shuffle on (target, anchor) then gathers the slots of
each anchor into a vector, filling missing slots with the free-flow default. A group
holds at most ``lags * n + 1`` rows, so no group grows with the data volume.

Slot layout: element ``j * n + p`` is the monitor at list position ``p`` in minute
``anchor - (lags - 1) + j``: oldest minute first, list order within a minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import average_speed, speed_class
from roadcast.functions.timecols import add_minutes, minute_index, minute_ts, to_minute_index, ts_literal
from roadcast.sources.sizing import bounded_broadcast

LABEL_SLOT = -1


def _edges_side(edges: DataFrame) -> DataFrame:
    return bounded_broadcast(edges.select("target_id", "monitor_id", "pos", "n_neighbours"))


def lagged_speeds(store: DataFrame, edges: DataFrame, lags: int = config.LAGS) -> DataFrame:
    """Each related monitor's bucket average on every anchor it feeds, with its slot.

    Columns: target_id, anchor_ts, slot, monitor_id, avg_speed.
    """
    joined = store.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count").join(
        _edges_side(edges), "monitor_id", "inner"
    )
    lag = F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("lag")
    return joined.select(
        "target_id", "monitor_id", "pos", "n_neighbours", "bucket_ts", average_speed().alias("avg_speed"), lag
    ).select(
        "target_id",
        add_minutes("bucket_ts", F.col("lag")).alias("anchor_ts"),
        ((F.lit(lags - 1) - F.col("lag")) * F.col("n_neighbours") + F.col("pos")).cast("int").alias("slot"),
        "monitor_id",
        "avg_speed",
    )


def next_minute_labels(store: DataFrame, edges: DataFrame, horizon: int = config.HORIZON_MINUTES) -> DataFrame:
    """Each target's own bucket ``horizon`` minutes after an anchor, as that anchor's label.

    Columns: target_id, anchor_ts, label_avg_speed, label.
    """
    own = edges.where(F.col("monitor_id") == F.col("target_id")).select("target_id", "monitor_id")
    joined = store.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count").join(
        bounded_broadcast(own), "monitor_id", "inner"
    )
    avg = average_speed()
    return joined.select(
        "target_id",
        add_minutes("bucket_ts", -horizon).alias("anchor_ts"),
        avg.alias("label_avg_speed"),
        speed_class(avg).alias("label"),
    )


def assemble(
    slot_rows: DataFrame,
    anchors: DataFrame,
    lags: int = config.LAGS,
    default_speed: float = config.DEFAULT_SPEED,
) -> DataFrame:
    """Gather slot values into one vector per anchor; missing slots get ``default_speed``.

    ``slot_rows``: target_id, anchor_ts, slot, avg_speed.
    ``anchors``: target_id, anchor_ts, n_neighbours plus any payload columns in a
    struct column ``payload``. Only anchors listed in ``anchors`` produce a row, each
    exactly once, even when no slot has data. Returns target_id, anchor_ts, payload,
    features, n_imputed.
    """
    slots = slot_rows.select(
        "target_id",
        "anchor_ts",
        F.struct(F.col("slot"), F.col("avg_speed")).alias("entry"),
        F.lit(None).cast("int").alias("n_neighbours"),
        F.lit(None).cast(anchors.schema["payload"].dataType).alias("payload"),
    )
    marks = anchors.select(
        "target_id",
        "anchor_ts",
        F.lit(None).cast("struct<slot:int,avg_speed:double>").alias("entry"),
        F.col("n_neighbours").cast("int").alias("n_neighbours"),
        "payload",
    )
    grouped = slots.unionByName(marks).groupBy("target_id", "anchor_ts").agg(
        F.max("n_neighbours").alias("n"),
        F.max("payload").alias("payload"),
        F.map_from_entries(F.collect_list("entry")).alias("by_slot"),
    )
    size = F.col("n") * F.lit(lags)
    idx = F.sequence(F.lit(0), size - 1)
    features = F.transform(idx, lambda i: F.coalesce(F.try_element_at(F.col("by_slot"), i), F.lit(float(default_speed))))
    imputed = F.size(F.filter(idx, lambda i: F.try_element_at(F.col("by_slot"), i).isNull()))
    return grouped.where(F.col("n").isNotNull()).select(
        "target_id",
        "anchor_ts",
        "payload",
        F.when(size > 0, features).otherwise(F.array().cast("array<double>")).alias("features"),
        F.when(size > 0, imputed).otherwise(F.lit(0)).cast("long").alias("n_imputed"),
    )


def anchor_range(as_of: dt.datetime | str, lookback: int, lags: int, horizon: int) -> tuple[int, int]:
    """Minute offsets (from ``as_of``) of the first and last training anchor."""
    return -(lookback - lags + 1), -horizon


def training_samples(
    store: DataFrame,
    edges: DataFrame,
    as_of: dt.datetime | str | None = None,
    lookback: int = config.LOOKBACK_MINUTES,
    lags: int = config.LAGS,
    horizon: int = config.HORIZON_MINUTES,
    default_speed: float = config.DEFAULT_SPEED,
    with_imputed: bool = False,
) -> DataFrame:
    """Labelled samples per target at ``as_of``.

    Anchors run from ``as_of - (lookback - lags + 1)`` to ``as_of - horizon`` minutes;
    one sample per anchor whose target has a bucket ``horizon`` minutes later.
    ``as_of=None`` uses every anchor of the whole history (backtests). Columns:
    target_id, anchor_ts, features, label (and n_imputed when ``with_imputed``).

    One pass: each store row joined to its edges emits its ``lags`` feature entries
    and, for the target's own monitor, the label entry of the anchor before it; a
    single shuffle on (target, anchor) then assembles the vectors.
    """
    if as_of is not None:
        first, last = anchor_range(as_of, lookback, lags, horizon)
        lo = add_minutes(ts_literal(as_of), first - (lags - 1))
        hi = add_minutes(ts_literal(as_of), last + horizon)
        # Read only the minutes that can feed an anchor or a label in range.
        store = store.where((F.col("bucket_ts") >= lo) & (F.col("bucket_ts") <= hi))
    joined = store.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count").join(
        _edges_side(edges), "monitor_id", "inner"
    )
    avg = average_speed()
    entry_type = "struct<anchor_m:bigint,slot:int,avg_speed:double,label:int>"
    m = minute_index("bucket_ts")
    feature_entries = F.transform(
        F.sequence(F.lit(0), F.lit(lags - 1)),
        lambda lag: F.struct(
            (m + lag).alias("anchor_m"),
            ((F.lit(lags - 1) - lag) * F.col("n_neighbours") + F.col("pos")).cast("int").alias("slot"),
            avg.alias("avg_speed"),
            F.lit(None).cast("int").alias("label"),
        ),
    )
    label_entry = F.array(
        F.struct(
            (m - horizon).alias("anchor_m"),
            F.lit(LABEL_SLOT).alias("slot"),
            avg.alias("avg_speed"),
            speed_class(avg).alias("label"),
        )
    )
    entries = F.when(
        F.col("monitor_id") == F.col("target_id"), F.concat(feature_entries, label_entry)
    ).otherwise(feature_entries).cast(f"array<{entry_type}>")
    exploded = joined.select("target_id", "n_neighbours", F.explode(entries).alias("e"))
    if as_of is not None:
        a_lo, a_hi = to_minute_index(as_of) + first, to_minute_index(as_of) + last
        exploded = exploded.where(F.col("e.anchor_m").between(a_lo, a_hi))
    feature = F.col("e.slot") >= 0
    grouped = exploded.groupBy("target_id", F.col("e.anchor_m").alias("anchor_m")).agg(
        F.max("n_neighbours").alias("n"),
        F.max("e.label").alias("label"),
        F.map_from_entries(
            F.collect_list(F.when(feature, F.struct(F.col("e.slot"), F.col("e.avg_speed"))))
        ).alias("by_slot"),
    )
    size = F.col("n") * F.lit(lags)
    idx = F.sequence(F.lit(0), size - 1)
    out = grouped.where(F.col("label").isNotNull()).select(
        "target_id",
        minute_ts(F.col("anchor_m")).alias("anchor_ts"),
        F.transform(idx, lambda i: F.coalesce(F.try_element_at(F.col("by_slot"), i), F.lit(float(default_speed)))).alias(
            "features"
        ),
        "label",
        F.size(F.filter(idx, lambda i: F.try_element_at(F.col("by_slot"), i).isNull())).cast("long").alias("n_imputed"),
    )
    return out if with_imputed else out.drop("n_imputed")


def changed_features(
    store: DataFrame, edges: DataFrame, lags: int = config.LAGS, default_speed: float = config.DEFAULT_SPEED
) -> DataFrame:
    """Feature vectors that buckets marked ``is_changed`` are part of: target_id, anchor_ts, features.

    A minute gives a vector if some monitor of the target's list has a bucket in it. The speeds of
    each minute are put together first, so that only whole minutes are spread onto the anchors they feed.
    """
    fed = store.join(_edges_side(edges), "monitor_id").groupBy("target_id", minute_index("bucket_ts").alias("m")).agg(
        F.max("n_neighbours").alias("n"),
        F.max("is_changed").alias("is_changed"),
        F.map_from_entries(F.collect_list(F.struct("pos", average_speed().alias("avg_speed")))).alias("by_pos"),
    )
    unknown = F.lit(float(default_speed))
    speeds = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.coalesce(F.try_element_at("by_pos", i), unknown))
    spread = fed.select("target_id", "m", "n", "is_changed", speeds.alias("speeds")).withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags - 1))))
    grouped = spread.groupBy("target_id", (F.col("m") + F.col("lag")).alias("anchor_m")).agg(
        F.max("n").alias("n"),
        F.min("lag").alias("nearest"),
        F.max("is_changed").alias("is_changed"),
        F.map_from_entries(F.collect_list(F.struct("lag", "speeds"))).alias("by_lag"),
    )
    oldest_first = (F.coalesce(F.try_element_at("by_lag", F.lit(lag)), F.array_repeat(unknown, F.col("n"))) for lag in reversed(range(lags)))
    return grouped.where("is_changed and nearest = 0").select(
        "target_id", minute_ts(F.col("anchor_m")).alias("anchor_ts"), F.flatten(F.array(*oldest_first)).alias("features")
    )


def request_minutes(requests: DataFrame, lags: int = config.LAGS) -> DataFrame:
    """The bucket minutes (``bucket_ts``) that the vectors of ``requests`` read."""
    return requests.select(
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(lags - 1)), lambda j: add_minutes("request_minute", j - (lags - 1)))
        ).alias("bucket_ts")
    ).distinct()


def request_features(
    store: DataFrame,
    edges: DataFrame,
    requests: DataFrame,
    lags: int = config.LAGS,
    default_speed: float = config.DEFAULT_SPEED,
) -> DataFrame:
    """Feature vector of each request (target_id, request_ts, request_minute).

    Only requests of accepted targets are kept; repeated requests give one row. Each
    request expands into its ``lags * n`` (monitor, minute) keys, which are joined to
    the store so only the needed buckets are read. Columns: target_id, request_ts,
    request_minute, features.
    """
    reqs = requests.select("target_id", "request_ts", "request_minute").dropDuplicates(["target_id", "request_ts"])
    reqs = reqs.join(bounded_broadcast(edges.select("target_id", "n_neighbours").distinct()), "target_id", "inner")
    keys = reqs.join(edges.select("target_id", "monitor_id", "pos"), "target_id", "inner").select(
        "target_id",
        "request_ts",
        "monitor_id",
        "pos",
        "n_neighbours",
        F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("j"),
        "request_minute",
    ).withColumn("bucket_ts", add_minutes("request_minute", F.col("j") - F.lit(lags - 1)))
    # The keys grow with the requests, not with the store: broadcast them when proven
    # small so the store is probed in place instead of shuffled.
    hits = store.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count").join(
        bounded_broadcast(keys), ["monitor_id", "bucket_ts"], "inner"
    ).select(
        "target_id",
        F.col("request_ts").alias("anchor_ts"),
        (F.col("j") * F.col("n_neighbours") + F.col("pos")).cast("int").alias("slot"),
        average_speed().alias("avg_speed"),
    )
    anchors = reqs.select(
        "target_id",
        F.col("request_ts").alias("anchor_ts"),
        "n_neighbours",
        F.struct(F.col("request_minute")).alias("payload"),
    )
    return assemble(hits, anchors, lags, default_speed).select(
        "target_id",
        F.col("anchor_ts").alias("request_ts"),
        F.col("payload.request_minute").alias("request_minute"),
        "features",
    )
