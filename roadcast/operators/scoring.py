"""Model registry, saved class weights and linear scoring of feature vectors.

A model is a matrix of class weights: one ``coef`` row per speed class, no
intercept. A class's score is ``sum_i coef[i] * features[i]`` rounded to 6
decimals; the predicted class has the highest score, ties to the lowest class.
Scoring is a join of each vector with its target's weights and a few array
expressions, so it stays on the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.sources.sizing import bounded_broadcast

# Packed models are about 2 KB per target; 20,000 targets stay around 40 MB.
MAX_BROADCAST_MODELS = 20_000


def current_versions(registry: DataFrame) -> DataFrame:
    """Each registered target's greatest version with its row: target_id, version, path, registered_at, n_versions."""
    return registry.groupBy("target_id").agg(
        F.max_by(F.struct("version", "path", "registered_at"), "version").alias("cur"),
        F.count_distinct("version").alias("n_versions"),
    ).select(
        "target_id",
        F.col("cur.version").alias("version"),
        F.col("cur.path").alias("path"),
        F.col("cur.registered_at").alias("registered_at"),
        "n_versions",
    )


def current_model_registry(registry: DataFrame, weights: DataFrame) -> DataFrame:
    """Current version per registered target and whether weights were saved for it."""
    cur = current_versions(registry)
    saved = weights.select("target_id", "version").distinct().withColumn("has_weights", F.lit(True))
    return cur.join(saved, ["target_id", "version"], "left").select(
        "target_id",
        F.col("version").alias("current_version"),
        "path",
        "registered_at",
        "n_versions",
        F.coalesce("has_weights", F.lit(False)).alias("has_weights"),
    )


def load_current_weights(registry: DataFrame, weights: DataFrame) -> DataFrame:
    """Weight rows of every target's current version; nothing for a version without weights."""
    cur = current_versions(registry).select("target_id", "version")
    return weights.join(cur, ["target_id", "version"], "inner").select(
        "target_id", "version", "class_id", "coef"
    )


def packed_models(current_weights: DataFrame) -> DataFrame:
    """One row per target: version and its class weights as an array sorted by class."""
    return current_weights.groupBy("target_id").agg(
        F.first("version").alias("version"),
        F.sort_array(F.collect_list(F.struct("class_id", "coef"))).alias("classes"),
    )


def predicted_class(features: Column, classes: Column) -> Column:
    """Argmax class of rounded linear scores; null when a coef length differs from the features."""

    def weighed(x: Column) -> Column:
        all_fit = F.forall(classes, lambda c: F.size(c["coef"]) == F.size(x))
        scored = F.transform(
            classes,
            lambda c: F.struct(
                F.round(
                    F.aggregate(
                        F.zip_with(c["coef"], x, lambda w, v: w * v),
                        F.lit(0.0).cast("double"),
                        lambda acc, v: acc + v,
                    ),
                    6,
                ).alias("score"),
                (-c["class_id"]).alias("neg_class"),
            ),
        )
        return F.when(
            classes.isNotNull() & (F.size(classes) > 0) & all_fit & x.isNotNull(),
            (-F.array_max(scored)["neg_class"]).cast("int"),
        )

    # As the element of an array, the features are worked out once and not again for every class.
    return F.transform(F.array(features), weighed)[0]


def score_known(samples: DataFrame, models: DataFrame, features_col: str = "features") -> DataFrame:
    """Rows of :func:`score` that get a prediction.

    As the elements of an array, predictions are worked out once; Spark would do so twice for a filter on them.
    """
    scored = score(samples, models, features_col)
    return scored.select(*(c for c in scored.columns if c != "prediction"), F.explode(F.array_compact(F.array("prediction"))).alias("prediction"))


def score(samples: DataFrame, models: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``prediction`` (and ``version``) to rows keyed by ``target_id``.

    ``models`` is the output of :func:`packed_models`: one row per target carrying
    11 weight vectors (about 2 KB). It is broadcast when it holds at most
    ``MAX_BROADCAST_MODELS`` targets (tens of MB); larger fleets join by shuffle.
    Rows of targets without a model get a null prediction.
    """
    joined = samples.join(bounded_broadcast(models, MAX_BROADCAST_MODELS), "target_id", "left")
    return joined.withColumn(
        "prediction", predicted_class(F.col(features_col), F.col("classes"))
    ).drop("classes")
