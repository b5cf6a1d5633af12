"""Core layer: datasets shared by multiple reports.

Cohort metrics are joined on user, not plan: a user who has held two plans belongs to two cohorts, and all of their
workouts and memberships count toward both. See ``clubledger.analytics.cohorts`` for views without double counting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import (
    explode_range,
    from_epoch_month,
    epoch_month,
    month_start,
    months_apart,
    ceil_to_month_start,
)
from clubledger.operators.intervals import monthly_roll_forward
from clubledger.operators.joins import hint_shuffle_if_large
from clubledger.warehouse.memberships import (
    covers_day,
    trained_between,
    training_days,
    training_months,
    with_home_branch,
)

MONTHLY_KEYS = ["month", "branch_id", "plan"]
COHORT_KEYS = ["cohort", "branch_id", "plan"]


def calendar_months(subscriptions: DataFrame, snapshot: date) -> DataFrame:
    """Build the month dimension spanning all bills, using the snapshot date for null end dates."""
    bounds = subscriptions.agg(
        F.min("start_date").alias("first_day"),
        F.max(F.coalesce("end_date", F.lit(snapshot))).alias("last_day"),
    )
    epoch_months = bounds.select(
        explode_range(epoch_month("first_day"), epoch_month("last_day")).alias("number")
    )
    return epoch_months.select(from_epoch_month("number").alias("month")).select(
        "month",
        F.year("month").alias("year"),
        F.rpad(F.date_format("month", "MMMM"), len("September"), " ").alias(
            "month_name"
        ),
    )


def opening_memberships(
    memberships: DataFrame, users: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count opening memberships per month, branch and plan, excluding those that start on the 1st of that month."""
    return _count_active_memberships(memberships, users, calendar, F.col("opening"))


def memberships_during_month(
    memberships: DataFrame, users: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count memberships active at any point in each month, per branch and plan."""
    return _count_active_memberships(
        memberships, users, calendar, F.col("opening") + F.col("joined")
    )


def lost_memberships(
    memberships: DataFrame, users: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count memberships that end in each month, per branch and plan, regardless of start date."""
    ended = memberships.filter(F.col("end_date").isNotNull()).withColumn(
        "month", month_start("end_date")
    )
    counts = (
        with_home_branch(ended, users, "left")
        .groupBy(*MONTHLY_KEYS)
        .agg(F.count("user_id").alias("lost_memberships"))
    )
    return _fill_missing_months(calendar, counts, "lost_memberships")


def monthly_active_users(
    monthly_workouts: DataFrame,
    memberships: DataFrame,
    users: DataFrame,
    calendar: DataFrame,
    membership_counts: DataFrame,
) -> DataFrame:
    """Count users who worked out during an active membership, per month, branch and plan, and join membership counts.

    ``monthly_workouts`` is the output of ``training_months``.
    """
    active_user_counts = (
        monthly_workouts.join(
            hint_shuffle_if_large(with_home_branch(memberships, users, "left")),
            "user_id",
        )
        .filter(trained_between("start_date", "end_date"))
        .groupBy(*MONTHLY_KEYS)
        .agg(F.count("*").alias("active_users"))
    )
    return active_user_counts.join(calendar, "month", "left_semi").join(
        membership_counts, MONTHLY_KEYS, "left"
    )


def workouts_by_plan(
    workouts: DataFrame, memberships: DataFrame, users: DataFrame
) -> DataFrame:
    """Count workouts and active users per month, branch and plan. ``active_users`` is null where the plan is null.

    A known user's workout counts toward each membership active on its date. All other workouts get a null plan.
    """
    user_memberships = memberships.withColumnRenamed("user_id", "holder")
    join_condition = (
        (F.col("user_id") == F.col("holder"))
        & F.col("is_known")
        & covers_day("workout_date")
    )
    return (
        training_days(workouts)
        .join(
            hint_shuffle_if_large(
                users.select("user_id", "branch_id", F.lit(True).alias("is_known"))
            ),
            "user_id",
            "left",
        )
        .join(hint_shuffle_if_large(user_memberships), join_condition, "left")
        .groupBy(
            month_start("workout_date").alias("month"), "branch_id", "plan", "user_id"
        )
        .agg(F.sum("workouts").alias("workouts"))
        .groupBy(*MONTHLY_KEYS)
        .agg(
            F.sum("workouts").alias("workouts"),
            F.nullifzero(F.count("plan")).alias("active_users"),
        )
    )


def cohorts(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Assign each known user a cohort (membership start month) for every plan they have held."""
    return with_home_branch(memberships, users).select(
        "user_id", month_start("start_date").alias("cohort"), "branch_id", "plan"
    )


def activity_by_month(workouts: DataFrame) -> DataFrame:
    """Count workouts per user and month. Rows with a null ``user_id`` are grouped as one user."""
    return as_activity(training_months(workouts))


def as_activity(monthly_workouts: DataFrame) -> DataFrame:
    """Project precomputed ``training_months`` output to the :func:`activity_by_month` schema."""
    return monthly_workouts.select(
        "user_id",
        F.col("month").alias("activity_month"),
        F.col("workouts").alias("workouts_done"),
    )


def cohort_activity(activity: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Left join monthly activity to each of the user's cohorts. Unmatched rows appear once with a null cohort."""
    return activity.join(hint_shuffle_if_large(cohorts), "user_id", "left").withColumn(
        "cohort_period", months_apart("cohort", "activity_month")
    )


def cohort_workouts(activity: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count workouts and active users per cohort and monthly period. Negative periods precede the cohort month."""
    return (
        cohort_activity(activity, cohorts)
        .groupBy("cohort", "plan", "branch_id", "cohort_period")
        .agg(
            F.sum("workouts_done").alias("total_workouts"),
            F.count_distinct("user_id").alias("total_users"),
        )
    )


def active_cohorts(
    cohorts: DataFrame, memberships: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count memberships of any plan that are active on the first of the month, per cohort and period."""
    cohort_memberships = cohorts.join(
        hint_shuffle_if_large(memberships.select("user_id", "start_date", "end_date")),
        "user_id",
    )
    start_month = F.greatest("cohort", ceil_to_month_start("start_date"))
    return monthly_roll_forward(
        cohort_memberships, COHORT_KEYS, start_month, "end_date", _last_month(calendar)
    ).select(
        *COHORT_KEYS,
        months_apart("cohort", "month").alias("cohort_period"),
        (F.col("opening") + F.col("joined")).alias("active_users"),
    )


def _count_active_memberships(
    memberships: DataFrame, users: DataFrame, calendar: DataFrame, active_count: Column
) -> DataFrame:
    # A membership with a null user_id still produces a row for its plan, but is excluded from the count.
    intervals = with_home_branch(memberships, users, "left").withColumn(
        "has_user", F.col("user_id").isNotNull()
    )
    counts = (
        monthly_roll_forward(
            intervals,
            ["branch_id", "plan", "has_user"],
            "start_date",
            "end_date",
            _last_month(calendar),
        )
        .filter(active_count > 0)
        .groupBy(*MONTHLY_KEYS)
        .agg(F.sum(F.when(F.col("has_user"), active_count)).alias("active_memberships"))
    )
    return _fill_missing_months(calendar, counts, "active_memberships")


def _fill_missing_months(
    calendar: DataFrame, counts: DataFrame, count_column: str
) -> DataFrame:
    """Left join the calendar to ``counts``. Months without data get one zero-count row with null branch and plan."""
    return (
        calendar.select("month").join(counts, "month", "left").fillna(0, [count_column])
    )


def _last_month(calendar: DataFrame) -> Column:
    return calendar.select(F.max("month")).scalar()
