"""Billing audits for overlapping plans and unpaid workouts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.operators.frames import union_by_name
from clubledger.operators.intervals import merge_day_spans
from clubledger.operators.joins import detect_hot_keys
from clubledger.operators.timelines import (
    max_before,
    min_after,
    with_running_aggregates,
)
from clubledger.warehouse.memberships import covers_day, paid_spans

_POSITIONS_PER_DAY = 64


def find_overlapping_plans(subscriptions: DataFrame, snapshot: date) -> DataFrame:
    """Return users with different plans covering the same day, with overlap days, date range and peak plan count."""
    plan_spans = merge_day_spans(
        paid_spans(subscriptions, snapshot).filter(F.col("plan").isNotNull()),
        ["user_id", "plan"],
    )
    boundaries = plan_spans.select(
        "user_id",
        F.posexplode(F.array("start_date", F.date_add("end_date", 1))).alias(
            "ends", "day"
        ),
    )
    # The default RANGE frame sums all boundaries on the same day at once; only the last starts a non-empty interval.
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = boundaries.withColumns(
        {
            "plans": F.sum(1 - 2 * F.col("ends")).over(user_window),
            "until": F.lead("day").over(user_window),
        }
    )
    return (
        intervals.filter(F.col("plans") > 1)
        .groupBy("user_id")
        .agg(
            F.sum(F.datediff("until", "day")).cast("int").alias("overlap_days"),
            F.min("day").alias("first_overlap"),
            F.date_sub(F.max("until"), 1).alias("last_overlap"),
            F.max("plans").cast("int").alias("max_plans"),
        )
    )


def find_unpaid_workouts(workouts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return workouts not covered by any bill, with the reason and the user's paid-through date.

    Workouts and bill start dates are unioned into one timeline per user to avoid a range join.
    """
    workout_date = F.col("workout_date")
    paid_until = F.col("paid_until")
    next_start = F.col("next_start")
    bill_events = (
        subscriptions.filter(F.col("user_id").isNotNull() & covers_day("start_date"))
        .groupBy("user_id", "start_date")
        .agg(F.max(F.coalesce("end_date", F.lit(date.max))).alias("paid_to"))
        .withColumns({"workout_date": F.col("start_date"), "place": F.lit(-1)})
    )
    # Bills sort first within a day. Workout order doesn't matter, so salt the workouts to let a skewed day be split.
    salted_workouts = workouts.select(
        "workout_id",
        "user_id",
        workout_date,
        F.pmod(F.hash("workout_id"), _POSITIONS_PER_DAY).alias("place"),
    )
    timeline = with_running_aggregates(
        union_by_name([bill_events, salted_workouts]),
        "user_id",
        ["workout_date", "place"],
        block=F.struct("workout_date", "place"),
        heavy=detect_hot_keys(workouts, "user_id"),
        paid_until=max_before(F.col("paid_to")),
        next_start=min_after(F.col("start_date")),
    )
    reason = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(paid_until.isNull() & next_start.isNull(), "never_subscribed")
        .when(paid_until.isNull(), "before_first")
        .when(next_start.isNull(), "after_last")
        .otherwise("in_gap")
    )
    unpaid_workouts = timeline.filter(
        F.col("workout_id").isNotNull()
        & (paid_until.isNull() | (paid_until < workout_date))
    )
    return unpaid_workouts.select(
        "workout_id", "user_id", workout_date, reason.alias("reason"), paid_until
    )
