"""Segment users by engagement with k-means clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.sources.scratch import materialize

_SATURDAY = 5


def compute_engagement_features(workouts: DataFrame, snapshot: date) -> DataFrame:
    """Compute each user's workout frequency, recency and weekend share over the year ending on the snapshot date."""
    year_start = F.add_months(F.date_add(F.lit(snapshot), 1), -12)
    return (
        workouts.filter(
            F.col("user_id").isNotNull()
            & F.col("workout_date").between(year_start, snapshot)
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("workouts"),
            F.datediff(F.lit(snapshot), F.max("workout_date")).alias("idle_days"),
            (F.count_if(F.weekday("workout_date") >= _SATURDAY) / F.count("*")).alias(
                "weekend_share"
            ),
        )
    )


def engagement_segments(
    workouts: DataFrame, snapshot: date, n_segments: int = 5
) -> DataFrame:
    """Return the output of :func:`compute_engagement_features` with a k-means ``segment`` label.

    Clustering uses standardised features, with the workout count log-transformed. Segments are numbered by
    ascending workout frequency, so labels are comparable across runs.
    """
    features = materialize(compute_engagement_features(workouts, snapshot))
    exprs = {
        "frequency": F.log("workouts"),
        "recency": F.col("idle_days"),
        "weekends": F.col("weekend_share"),
    }
    stats = features.select(
        *(F.struct(F.avg(expr), F.stddev_pop(expr)) for expr in exprs.values())
    ).first()
    scaled = {
        name: (expr - mean) / stddev
        for (name, expr), (mean, stddev) in zip(exprs.items(), stats, strict=True)
        if stddev
    }
    if not scaled:
        return features.withColumn("segment", F.lit(0))

    assembled = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        features.withColumns(scaled)
    )
    model = KMeans(k=n_segments, seed=1, maxIter=100, tol=0.003).fit(assembled)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(assembled).select(
        *features.columns, F.get(segment_ids, "prediction").alias("segment")
    )
