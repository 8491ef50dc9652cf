"""What live forecasts lose when readings arrive late.

A record arrives no earlier than those before it in its partition, so the newest time up to it
tells when it came. A minute's bucket is summed once for every delay that matters, and each
forecast then picks the sums of the readings that were there when it was made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import average_speed, verdict
from roadcast.functions.timecols import minute_index
from roadcast.operators.ordered import running_max_before
from roadcast.operators.scoring import MAX_BROADCAST_MODELS, predicted_class
from roadcast.sources.sizing import bounded_broadcast

#: Offsets scanned together for the newest time so far.
BLOCK = 100_000


def with_arrival(records: DataFrame) -> DataFrame:
    """Distinct ``records`` with ``arrived``: the greatest ``ts`` up to each in its partition, in microseconds."""
    timed = records.withColumn("micros", F.unix_micros("ts"))
    seen = running_max_before(timed, ["topic", "partition_no"], "msg_offset", "micros", F.floor(F.col("msg_offset") / BLOCK), "before")
    return seen.withColumn("arrived", F.greatest("micros", "before")).drop("micros", "before")


def speeds_by_delay(readings: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Per monitor and minute ``m``: ``speeds``, the average speed of all readings and of those that
    arrived within each of ``delays`` seconds from the minute's start; null where there is none."""
    m = minute_index("ts")
    rows = readings.select("monitor_id", m.alias("m"), "speed", (F.col("arrived") - m * 60_000_000).alias("delay"))
    sums = []
    for k, delay in enumerate((None, *delays)):
        speed = F.col("speed").cast("long") if delay is None else F.when(F.col("delay") < delay * 1_000_000, F.col("speed").cast("long"))
        sums += [F.sum(speed).alias(f"sum_{k}"), F.count(speed).alias(f"count_{k}")]
    speeds = F.array(*(average_speed(f"sum_{k}", f"count_{k}") for k in range(len(delays) + 1)))
    return rows.groupBy("monitor_id", "m").agg(*sums).select("monitor_id", "m", speeds.alias("speeds"))


def changed_forecasts(
    readings: DataFrame,
    edges: DataFrame,
    models: DataFrame,
    waits: Sequence[int],
    lags: int = config.LAGS,
    default_speed: float = config.DEFAULT_SPEED,
) -> DataFrame:
    """Per target and wait (seconds after the minute forecast from): forecasts, and those that later readings change.

    ``readings`` are clean ones with ``arrived``. Only minutes in which a listed monitor has a
    reading are forecast from, and only targets with a model.
    """
    delays = sorted({wait + 60 * (lag + 1) for wait in waits for lag in range(lags)})
    at = {delay: k + 1 for k, delay in enumerate(delays)}
    entries = F.array(
        *(
            F.struct(
                (F.col("m") + lag).alias("anchor"),
                F.lit(lag == 0).alias("is_now"),
                ((lags - 1 - lag) * F.col("n_neighbours") + F.col("pos")).cast("int").alias("slot"),
                F.array(F.col("speeds")[0], *(F.col("speeds")[at[wait + 60 * (lag + 1)]] for wait in waits)).alias("speeds"),
            )
            for lag in range(lags)
        )
    )
    lists = bounded_broadcast(edges.select("target_id", "monitor_id", "pos", "n_neighbours"))
    spread = speeds_by_delay(readings, delays).join(lists, "monitor_id").select("target_id", "n_neighbours", F.explode(entries).alias("e"))
    anchors = spread.groupBy("target_id", "e.anchor").agg(
        F.max("n_neighbours").alias("n"), F.max("e.is_now").alias("is_now"), F.map_from_entries(F.collect_list(F.struct("e.slot", "e.speeds"))).alias("by_slot")
    )
    anchors = anchors.where("is_now").join(bounded_broadcast(models.select("target_id", "classes"), MAX_BROADCAST_MODELS), "target_id")

    def forecast(k: int) -> F.Column:
        slots = F.sequence(F.lit(0), F.col("n") * lags - 1)
        return predicted_class(F.transform(slots, lambda i: F.coalesce(F.try_element_at("by_slot", i)[k], F.lit(float(default_speed)))), F.col("classes"))

    early = [f"early_{k}" for k in range(len(waits))]
    forecasts = anchors.select("target_id", forecast(0).alias("final"), *(forecast(k + 1).alias(name) for k, name in enumerate(early)))
    # Minutes without a final forecast count nowhere. A filter on it would have it worked out twice.
    counts = forecasts.groupBy("target_id").agg(
        F.count("final").alias("n_forecasts"),
        F.array(
            *(
                F.struct(
                    F.lit(wait).alias("wait_seconds"),
                    F.count_if(F.col(name) != F.col("final")).alias("n_changed"),
                    F.count_if(verdict(F.col(name)) != verdict(F.col("final"))).alias("n_verdict_changed"),
                )
                for wait, name in zip(waits, early, strict=True)
            )
        ).alias("waits"),
    ).where("n_forecasts > 0")
    return counts.select("target_id", "n_forecasts", F.inline("waits")).select("target_id", "wait_seconds", "n_forecasts", "n_changed", "n_verdict_changed")
