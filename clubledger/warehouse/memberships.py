"""Membership definitions and the billing and workout transformations shared by the reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import DateLike, to_date_column, month_start
from clubledger.operators.joins import hint_shuffle_if_large
from clubledger.operators.partitions import repartition_by_keys, estimate_task_count


def membership_totals(subscriptions: DataFrame) -> DataFrame:
    """Compute snapshot-independent aggregates per user and plan: earliest start, latest end, LTV and bill count."""
    return subscriptions.groupBy("user_id", "plan").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("price").cast("decimal(20,2)").alias("ltv"),
        F.count("*").alias("bills"),
    )


def memberships_as_of(totals: DataFrame, snapshot: DateLike) -> DataFrame:
    """Set end dates after the snapshot to null. A membership ending on the snapshot date counts as ended."""
    return totals.withColumn(
        "end_date",
        F.when(F.col("end_date") <= to_date_column(snapshot), F.col("end_date")),
    )


def memberships(subscriptions: DataFrame, snapshot: date) -> DataFrame:
    """Return one row per user and plan, from the earliest bill start to the latest non-null end.

    A null end date in the result means the membership is open as of the snapshot. Gaps between bills are ignored.
    A bill with a null end date doesn't keep the membership open if other bills have an end date.
    """
    return memberships_as_of(membership_totals(subscriptions), snapshot).drop("bills")


def member_spans(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Inner join memberships to ``users``, excluding memberships that end before they start."""
    return (
        memberships(subscriptions, snapshot)
        .filter(covers_day("start_date"))
        .join(users, "user_id")
    )


def covers_day(day: DateLike) -> Column:
    """Check whether ``day`` is between ``start_date`` and ``end_date``, inclusive. A null end date is unbounded."""
    day = to_date_column(day)
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (day <= F.col("end_date"))
    )


def paid_spans(subscriptions: DataFrame, snapshot: date) -> DataFrame:
    """Clip billing intervals to the snapshot date, dropping empty intervals and rows with a null ``user_id``."""
    clipped_df = subscriptions.withColumn(
        "end_date", F.least("end_date", F.lit(snapshot))
    )
    return clipped_df.filter(
        F.col("user_id").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )


def training_days(workouts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Count workouts per user and day. Pre-aggregating limits join skew from hot keys such as shared accounts.

    The result is partitioned by user into ``num_partitions``, which defaults to an estimate based on ``workouts``.
    """
    num_partitions = (
        estimate_task_count(workouts) if num_partitions is None else num_partitions
    )
    keys = ["user_id", "workout_date"]
    daily_counts = (
        repartition_by_keys(workouts, num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("workouts"))
    )
    return repartition_by_keys(daily_counts, num_partitions, "user_id")


def covered_days(workouts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join :func:`training_days` to each of the user's ``intervals`` that contains the workout date."""
    num_partitions = estimate_task_count(workouts)
    return (
        training_days(workouts, num_partitions)
        .join(repartition_by_keys(intervals, num_partitions, "user_id"), "user_id")
        .filter(covers_day("workout_date"))
    )


def training_months(workouts: DataFrame) -> DataFrame:
    """Count workouts per user and month, with a ``days`` bitmask of workout days (bit 0 is the 1st).

    The result is several times smaller than :func:`training_days` but still supports activity checks on any date range.
    """
    return workouts.groupBy("user_id", month_start("workout_date").alias("month")).agg(
        F.count("*").alias("workouts"),
        F.bit_or(F.expr("shiftleft(1L, day(workout_date) - 1)")).alias("days"),
    )


def day_range_bitmask(start_date: DateLike, end_date: DateLike) -> Column:
    """Build a bitmask of the inclusive date range over the 31 days starting at the row's ``month``.

    A null ``start_date`` or ``end_date`` leaves that side unbounded.
    """
    low_bit = F.greatest(F.datediff(to_date_column(start_date), "month"), F.lit(0))
    high_bit = F.least(F.datediff(to_date_column(end_date), "month"), F.lit(30))
    one = F.lit(1).cast("bigint")
    mask = F.call_function("shiftleft", one, high_bit + 1) - F.call_function(
        "shiftleft", one, low_bit
    )
    return F.when(low_bit <= high_bit, mask).otherwise(0)


def trained_between(start_date: DateLike, end_date: DateLike) -> Column:
    """Check whether a :func:`training_months` row has a workout in the inclusive date range."""
    return F.col("days").bitwiseAND(day_range_bitmask(start_date, end_date)) != 0


def member_workouts(workouts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count workouts per user, month, branch and plan. A workout counts once per interval that contains its date."""
    return (
        covered_days(workouts, intervals)
        .groupBy(
            "user_id", month_start("workout_date").alias("month"), "branch_id", "plan"
        )
        .agg(F.sum("workouts").alias("workouts"))
    )


def billed_by_month(subscriptions: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the billed ``amount`` per user, month and ``extra_keys``. Bills are attributed in full to their start month."""
    month = month_start("start_date").alias("month")
    return subscriptions.groupBy("user_id", month, *extra_keys).agg(
        F.sum("price").alias("amount")
    )


def with_home_branch(df: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Add the user's home branch. To avoid join skew, ``df`` should have a bounded number of rows per user."""
    return df.join(
        hint_shuffle_if_large(users.select("user_id", "branch_id")), "user_id", how
    )
