"""Recommend classes with item-based collaborative filtering."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import explode_range
from clubledger.functions.text import normalise
from clubledger.operators.frames import union_by_name
from clubledger.operators.joins import salted_join
from clubledger.operators.keys import with_dense_keys
from clubledger.session import run_in_parallel
from clubledger.sources.scratch import materialize

# Pseudo-count added to the affinity denominator to shrink scores from classes with few attendees.
SMOOTHING = 5

_SHARE_TYPE = "decimal(9,8)"


def recommend_classes(workouts: DataFrame, cutoff: date, top_n: int = 3) -> DataFrame:
    """Recommend the ``top_n`` classes that each user hasn't attended, based on workouts before ``cutoff``.

    Each class a user has attended is weighted by its share of their visits, and scores other classes by the share
    of its attendees who also attend them. If that yields too few candidates, the remaining slots fall back to the
    most popular classes the user hasn't attended.
    """
    attendance = materialize(
        workouts.filter(F.col("workout_date") < cutoff)
        .groupBy("user_id", normalise("workout_type").alias("class_type"))
        .agg(F.count("*").alias("visits"))
        .dropna()
    )
    # Decimal sums don't depend on summation order, which keeps the rankings deterministic.
    visit_share = (
        F.col("visits") / F.sum("visits").over(Window.partitionBy("user_id"))
    ).cast(_SHARE_TYPE)
    preferences = attendance.select(
        "user_id", F.col("class_type").alias("favourite"), visit_share.alias("liking")
    )
    affinities, popular_classes = run_in_parallel(
        workouts.sparkSession,
        lambda: _compute_class_affinities(attendance, preferences),
        lambda: _rank_by_popularity(attendance),
    )
    scored = salted_join(preferences, affinities, ["favourite"]).select(
        "user_id", "class_type", (F.col("liking") * F.col("affinity")).alias("score")
    )
    # If a user has attended k classes, the k + top_n most popular include at least top_n that they haven't.
    ranks = (
        attendance.groupBy("user_id")
        .count()
        .withColumn("popularity", explode_range(F.lit(1), F.col("count") + top_n))
    )
    fallbacks = salted_join(ranks.drop("count"), popular_classes, ["popularity"])
    candidates = (
        union_by_name([scored, fallbacks, attendance])
        .groupBy("user_id", "class_type")
        .agg(
            F.sum("score").alias("score"),
            F.min("popularity").alias("popularity"),
            F.max("visits").alias("visits"),
        )
        .filter(F.col("visits").isNull())
    )
    return _top_n_classes(
        candidates, top_n, F.desc("score"), F.asc_nulls_last("popularity")
    ).select("user_id", "position", "class_type")


def _compute_class_affinities(
    attendance: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Compute co-attendance rates, weighted by visit share, for class pairs with more than one attendee in common."""
    class_weights = preferences.groupBy("favourite").agg(F.sum("liking").alias("fans"))
    pairs = salted_join(attendance, preferences, ["user_id"]).groupBy(
        "favourite", "class_type"
    )
    cooccurrences = pairs.agg(
        F.count("*").alias("count"), F.sum("liking").alias("liking")
    )
    affinity = (
        (F.col("liking") / (F.col("fans") + SMOOTHING))
        .cast(_SHARE_TYPE)
        .alias("affinity")
    )
    supported_pairs = cooccurrences.filter(F.col("count") > 1).join(
        class_weights, "favourite"
    )
    return materialize(supported_pairs.select("favourite", "class_type", affinity))


def _rank_by_popularity(attendance: DataFrame) -> DataFrame:
    ranked = (
        attendance.groupBy("class_type").count().orderBy(F.desc("count"), "class_type")
    )
    return with_dense_keys(materialize(ranked).select("class_type"), "popularity")


def _top_n_classes(classes: DataFrame, top_n: int, *order_by: Column) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*order_by, "class_type")
    )
    return classes.withColumn("position", position).filter(F.col("position") <= top_n)
