"""Delivery quality metrics for the check-in feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.config import LATE_ARRIVAL_THRESHOLD


def compute_delivery_metrics(feed: DataFrame) -> DataFrame:
    """Count messages, redeliveries, missing or future timestamps, and late arrivals by date first received."""
    checked_in_at = F.col("checked_in_at")
    received_at = F.col("received_at")
    messages = feed.groupBy("message_id", checked_in_at, received_at).agg(
        F.count("*").alias("deliveries")
    )
    return messages.groupBy(received_at.cast("date").alias("received_on")).agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(checked_in_at.isNull()).alias("without_time"),
        F.count_if(checked_in_at > received_at).alias("clock_ahead"),
        F.count_if(received_at > checked_in_at + LATE_ARRIVAL_THRESHOLD).alias("late"),
        F.min(checked_in_at).alias("oldest_checkin"),
    )
