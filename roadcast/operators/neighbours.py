"""Neighbour lists proposed from the data: monitors whose earlier speed tracks a target's speed.

All targets meet all monitors, but never minute by minute in a table. Speeds are laid out as
matrices of one day, and six matrix products give each pair's sums for a correlation. Blocks of
targets and monitors are worked on side by side. Each goes through its days in one task, so the
sums of a pair never leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.speed import average_speed
from roadcast.functions.timecols import minute_index
from roadcast.sources.sizing import bounded_broadcast

DAY = 1440
#: Monitors of a block, give or take a few: a day's matrix then has 1,024 x 1,440 numbers (12 MB), the sums 150 MB.
BLOCK = 1024
#: Targets whose pairs leave a task together.
ROWS = 64
#: More blocks than this share tasks.
MOST_TASKS = 4096


def _matrix(rows: pa.Table, places: dict[str, int], first: int, minutes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the monitors in ``rows``, and their speeds and presence (1 or 0) by minute from ``first`` on."""
    speeds, there = np.zeros((len(rows), minutes)), np.zeros((len(rows), minutes))
    lengths = np.asarray(rows["minutes"].combine_chunks().value_lengths())
    own = np.repeat(np.arange(len(rows)), lengths)
    at = np.asarray(rows["minutes"].combine_chunks().flatten()) - first
    inside = at >= 0
    speeds[own[inside], at[inside]] = np.asarray(rows["speeds"].combine_chunks().flatten())[inside]
    there[own[inside], at[inside]] = 1
    return np.array([places.setdefault(name, len(places)) for name in rows["monitor_id"].to_pylist()], dtype=np.int64), speeds, there


def _correlate(sums: np.ndarray) -> np.ndarray:
    """Pearson correlations from sums (n, x, y, xx, yy, xy); NaN without variance on either side."""
    n, x, y, xx, yy, xy = sums
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    varies = (spread_x > 1e-10 * n * n) & (spread_y > 1e-10 * n * n)
    return np.where(varies, n * xy - x * y, np.nan) / np.sqrt(np.where(varies, spread_x * spread_y, 1))


class _Block:
    """Sums of all pairs of a block of targets and a block of monitors, day by day."""

    def __init__(self, lags: list[int]):
        self.lags, self.targets, self.monitors = lags, {}, {}
        self.sums = np.zeros((len(lags), 6, 0, 0))

    def add(self, day: int, rows: pa.Table) -> None:
        most, is_target = max(self.lags), rows["is_target"]
        a, y, has_y = _matrix(rows.filter(is_target), self.targets, day * DAY, DAY)
        b, speeds, there = _matrix(rows.filter(pc.invert(is_target)), self.monitors, day * DAY - most, DAY + most)
        if not len(a) or not len(b):
            return
        wanted, held = (len(self.targets), len(self.monitors)), self.sums.shape[2:]
        if wanted != held:
            self.sums = np.pad(self.sums, [(0, 0), (0, 0), *((0, w - h) for w, h in zip(wanted, held, strict=True))])
        for k, lag in enumerate(self.lags):
            x, has_x = speeds[:, most - lag : most - lag + DAY], there[:, most - lag : most - lag + DAY]
            products = has_y @ has_x.T, has_y @ x.T, y @ has_x.T, has_y @ (x * x).T, (y * y) @ has_x.T, y @ x.T
            for total, product in zip(self.sums[k], products, strict=True):
                total[np.ix_(a, b)] += product

    def pairs(self):
        """Batches of (target_id, monitor_id, by_lag) for the pairs that meet."""
        targets, monitors = pa.array(list(self.targets), pa.string()), pa.array(list(self.monitors), pa.string())
        for start in range(0, self.sums.shape[2], ROWS):
            sums = self.sums[:, :, start : start + ROWS]
            a, b = np.nonzero(sums[:, 0].any(axis=0))
            n = sums[:, 0, a, b].T.ravel()
            r = np.stack([_correlate(s[:, a, b]) for s in sums], axis=1).ravel()
            lags = np.tile(np.array(self.lags, np.int32), len(a))
            by_lag = pa.StructArray.from_arrays([pa.array(lags), pa.array(n.astype(np.int64)), pa.array(r, from_pandas=True)], ["lag", "n_pairs", "correlation"])
            by_lag = pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1, dtype=np.int32) * len(self.lags)), by_lag)
            yield pa.RecordBatch.from_arrays([targets.take(pa.array(a + start)), monitors.take(pa.array(b)), by_lag], ["target_id", "monitor_id", "by_lag"])


def _block_pairs(lags: list[int]):
    def pairs(batches):
        """Rows come in order of block and day; a day's rows can span batches."""
        key, day, rows, block = None, None, [], _Block(lags)
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(k)) for k in range(3)], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)] if len(keys) else []
            for start, end in zip(starts, starts[1:], strict=False):
                new = tuple(keys[start])
                if rows and new != (*key, day):
                    block.add(day, pa.Table.from_batches(rows))
                    rows = []
                if key is not None and new[:2] != key:
                    yield from block.pairs()
                    block = _Block(lags)
                key, day = new[:2], int(new[2])
                rows.append(batch.slice(start, end - start))
        if rows:
            block.add(day, pa.Table.from_batches(rows))
        yield from block.pairs()

    return pairs


def speed_correlations(store: DataFrame, targets: DataFrame, lags: list[int]) -> DataFrame:
    """Pearson correlation of each target's speed with every other monitor's speed ``lag`` minutes earlier.

    One row for each pair of monitors that ever meets: target_id, monitor_id, and by_lag with lag,
    n_pairs and correlation (6 decimals; null without variance on either side) for each lag.
    """
    m = minute_index("bucket_ts")
    means = store.groupBy("monitor_id").agg((F.sum("speed_sum") / F.sum("vehicle_count")).alias("mean"))
    # Speeds count from a monitor's mean, which keeps sums of squares small and exact enough.
    speeds = store.select("monitor_id", m.alias("m"), average_speed().alias("speed")).join(means, "monitor_id")
    # The last minutes of a day also stand before the next one.
    days = F.array_distinct(F.array(F.floor(F.col("m") / DAY), F.floor((F.col("m") + max(lags)) / DAY)))
    speeds = speeds.select("monitor_id", F.explode(days).alias("day"), F.struct("m", (F.col("speed") - F.col("mean")).alias("speed")).alias("at"))
    # A monitor's day is one row, which is cheap to send to every block that it meets.
    speeds = speeds.groupBy("monitor_id", "day").agg(F.collect_list("at").alias("at"))
    speeds = speeds.select("monitor_id", "day", F.col("at.m").alias("minutes"), F.col("at.speed").alias("speeds")).checkpoint()
    ids = targets.select(F.col("target_id").alias("monitor_id")).distinct()
    target_blocks, blocks = (1 + t.count() // BLOCK for t in (ids, means))

    def dealt(rows: DataFrame, is_target: bool) -> DataFrame:
        own, others = (target_blocks, blocks) if is_target else (blocks, target_blocks)
        own = F.pmod(F.xxhash64("monitor_id"), F.lit(own).cast("long"))
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        names = ("own", "other") if is_target else ("other", "own")
        rows = rows.select(own.alias("own"), others.alias("other"), "day", F.lit(is_target).alias("is_target"), "monitor_id", "minutes", "speeds")
        return rows.select(F.col(names[0]).alias("target_block"), F.col(names[1]).alias("block"), *rows.columns[2:])

    rows = dealt(speeds.join(ids, "monitor_id", "left_semi"), True).union(dealt(speeds, False))
    rows = rows.repartition(min(target_blocks * blocks, MOST_TASKS), "target_block", "block").sortWithinPartitions("target_block", "block", "day")
    schema = "target_id string, monitor_id string, by_lag array<struct<lag: int, n_pairs: long, correlation: double>>"
    rounded = F.transform("by_lag", lambda x: x.withField("correlation", F.round(x["correlation"], 6)))
    return rows.mapInArrow(_block_pairs(lags), schema).where("target_id != monitor_id").withColumn("by_lag", rounded)


def suggest_neighbours(
    store: DataFrame, targets: DataFrame, list_size: int = 5, lags: tuple[int, ...] = (1, 2, 3), min_pairs: int = 30, min_share: float = 0.1
) -> DataFrame:
    """For each target the ``list_size - 1`` monitors whose earlier speed tracks its speed best.

    A lag counts with at least ``min_pairs`` common minutes and ``min_share`` of the target's
    minutes. Columns: target_id, place (from 1), monitor_id, lag, n_pairs, correlation.
    """
    rows = store.groupBy(F.col("monitor_id").alias("target_id")).agg(F.count(F.lit(1)).alias("rows"))
    rows = bounded_broadcast(rows.join(targets.select("target_id").distinct(), "target_id").checkpoint())
    found = speed_correlations(store, targets, list(lags)).join(rows, "target_id")
    # A pair's lags are in one row and the best monitors are picked before the shuffle, so few pairs are sent.
    counts = F.filter("by_lag", lambda x: x["correlation"].isNotNull() & (x["n_pairs"] >= min_pairs) & (x["n_pairs"] / F.col("rows") >= min_share))
    best = F.array_max(F.transform(counts, lambda x: F.struct(x["correlation"].alias("correlation"), (-x["lag"]).alias("earlier"), x["n_pairs"].alias("n_pairs"))))
    best = found.select("target_id", "monitor_id", best.alias("best")).where("best is not null")
    order = Window.partitionBy("target_id").orderBy(F.col("best.correlation").desc(), "monitor_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") < list_size)
    return best.select("target_id", "place", "monitor_id", (-F.col("best.earlier")).alias("lag"), "best.n_pairs", "best.correlation")


def as_relations(suggested: DataFrame) -> DataFrame:
    """Suggested neighbours as neighbour lists: target_id, neighbours (the target first), updated_at."""
    others = F.transform(F.sort_array(F.collect_list(F.struct("place", "monitor_id"))), lambda x: x["monitor_id"])
    return suggested.groupBy("target_id").agg(others.alias("others")).select(
        "target_id", F.concat(F.array("target_id"), F.col("others")).alias("neighbours"), F.current_timestamp().alias("updated_at")
    )
