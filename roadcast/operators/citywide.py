"""One speed model for all monitors: samples per quarter hour, and a fit spread over the cluster.

Unlike a single target's, these samples grow with the city and its history, so Spark ML fits the
model where they lie. It is of the same kind: 11 classes, no intercept, no regularisation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.speed import average_speed, speed_class

QUARTER = 900
#: Quarter hours that a sample looks back.
LAGS = 4


def quarter_index(ts: str | Column) -> Column:
    """Whole quarter hours since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / QUARTER)


def quarter_samples(store: DataFrame, forecast_at: int | None = None, lags: int = LAGS, default_speed: float = config.DEFAULT_SPEED) -> DataFrame:
    """One row per monitor and quarter hour ``q`` with vehicles: ``label`` and ``features``.

    The features are the monitor's speed in the ``lags`` quarter hours before, newest first, then
    the speed of all monitors together in the same ones. For the quarter hour ``forecast_at``
    every monitor of ``store`` has a row, with a null label unless it has vehicles then.
    """
    sums = F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count")
    quarters = store.groupBy("monitor_id", quarter_index("bucket_ts").alias("q")).agg(*sums)
    city = quarters.groupBy("q").agg(*sums).select("q", average_speed().alias("speed"))

    def lagged(speeds: DataFrame, keys: list[str], extra: list[Column]) -> DataFrame:
        """The speeds of each quarter hour and the ``lags`` before it, wherever any is known."""
        spread = F.explode(F.array(*(F.struct((F.col("q") + lag).alias("q"), F.lit(lag).alias("lag")) for lag in range(lags + 1)), *extra)).alias("e")
        spread = speeds.select(*keys, "speed", spread)
        values = [F.max(F.when(F.col("e.lag") == lag, F.col("speed"))).alias(f"lag_{lag}") for lag in range(lags + 1)]
        return spread.groupBy(*keys, F.col("e.q").alias("q")).agg(*values)

    def filled(frame: str) -> list[Column]:
        return [F.coalesce(F.col(f"{frame}.lag_{lag}"), F.lit(float(default_speed))) for lag in range(1, lags + 1)]

    # Lag -1 stands for no speed: it only makes the row of the forecast.
    marks = [] if forecast_at is None else [F.struct(F.lit(forecast_at).cast("long").alias("q"), F.lit(-1).alias("lag"))]
    own = lagged(quarters.select("monitor_id", "q", average_speed().alias("speed")), ["monitor_id"], marks)
    wanted = F.col("lag_0").isNotNull() if forecast_at is None else F.col("lag_0").isNotNull() | (F.col("q") == forecast_at)
    rows = own.where(wanted).alias("own").join(lagged(city, [], []).alias("city"), "q", "left")
    return rows.select("monitor_id", "q", speed_class(F.col("own.lag_0")).alias("label"), F.array(*filled("own"), *filled("city")).alias("features"))


def fit_citywide(samples: DataFrame, num_classes: int = config.NUM_CLASSES) -> DataFrame:
    """The class weights (class_id, coef) of one model fitted on all ``samples`` (features, label)."""
    # The number of classes is told, as the highest ones may be missing.
    label = F.col("label").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}})
    solver = LogisticRegression(family="multinomial", fitIntercept=False, regParam=0.0, maxIter=100)
    weights = solver.fit(samples.select(array_to_vector("features").alias("features"), label)).coefficientMatrix.toArray()
    return samples.sparkSession.createDataFrame([(k, row.tolist()) for k, row in enumerate(weights)], "class_id int, coef array<double>")
