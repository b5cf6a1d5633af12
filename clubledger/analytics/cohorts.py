"""Cohort analyses that count each user, payment and membership exactly once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import explode_range, month_start, months_apart
from clubledger.functions.numbers import to_money, percent, ratio
from clubledger.operators.intervals import monthly_roll_forward
from clubledger.warehouse.core import COHORT_KEYS, activity_by_month
from clubledger.warehouse.memberships import (
    billed_by_month,
    member_spans,
    with_home_branch,
)

_COHORT_PERIOD_KEYS = ["cohort", "branch_id", "cohort_period"]


def compute_retention_matrix(
    subscriptions: DataFrame, workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute the percentage of users with a workout per branch, cohort and month since first subscription."""
    user_cohorts = subscriptions.groupBy("user_id").agg(
        month_start(F.min("start_date")).alias("cohort")
    )
    cohort_users = with_home_branch(user_cohorts, users)
    entry_rows = cohort_users.select(
        "cohort",
        "branch_id",
        F.lit(0).alias("cohort_period"),
        F.lit(False).alias("trained"),
    )
    activity_rows = cohort_users.join(activity_by_month(workouts), "user_id").select(
        "cohort",
        "branch_id",
        months_apart("cohort", "activity_month").alias("cohort_period"),
        F.lit(True),
    )
    period_totals = (
        entry_rows.union(activity_rows)
        .groupBy(*_COHORT_PERIOD_KEYS)
        .agg(
            F.count_if(~F.col("trained")).alias("entrants"),
            F.count_if("trained").alias("active_users"),
        )
    )
    return _fill_cohort_periods(period_totals, "active_users", snapshot).withColumn(
        "retention_pct", percent("active_users", "cohort_size")
    )


def compute_lifetime_value_curve(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute cumulative revenue per branch, cohort and month since acquisition, in total and per acquired user."""
    monthly_billing = billed_by_month(subscriptions).withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    period_totals = (
        with_home_branch(monthly_billing, users)
        .withColumn("cohort_period", months_apart("cohort", "month"))
        .groupBy(*_COHORT_PERIOD_KEYS)
        .agg(
            F.count_if(F.col("cohort_period") == 0).alias("entrants"),
            to_money(F.sum("amount")).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("cohort", "branch_id").orderBy(
        "cohort_period"
    )
    return (
        _fill_cohort_periods(period_totals, "revenue", snapshot)
        .withColumn("cumulative_revenue", F.sum("revenue").over(cumulative_window))
        .withColumn("ltv_per_user", ratio("cumulative_revenue", "cohort_size"))
    )


def compute_churn_rate(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute the percentage of at-risk memberships that end in each cohort period."""
    spans = member_spans(subscriptions, users, snapshot).withColumn(
        "cohort", month_start("start_date")
    )
    period_totals = monthly_roll_forward(
        spans, COHORT_KEYS, "start_date", "end_date", snapshot
    ).select(
        *COHORT_KEYS,
        months_apart("cohort", "month").alias("cohort_period"),
        (F.col("opening") + F.col("joined")).alias("at_risk"),
        F.col("lost").alias("churned"),
    )
    return period_totals.withColumn("churn_rate", percent("churned", "at_risk"))


def _fill_cohort_periods(
    period_totals: DataFrame, measure_col: str, snapshot: date
) -> DataFrame:
    """Add ``cohort_size`` and zero-fill each cohort's missing periods, from period 0 to the snapshot month."""
    period = F.col("cohort_period")
    last_period = months_apart("cohort", snapshot)
    cohort_window = Window.partitionBy("cohort", "branch_id").orderBy(period)
    period_ranges = period_totals.filter(period.between(0, last_period)).withColumns(
        {
            "cohort_size": F.sum("entrants").over(cohort_window),
            "filled_to": F.coalesce(
                F.lead(period).over(cohort_window) - 1, last_period
            ),
        }
    )
    return period_ranges.withColumn(
        "step", explode_range(period, F.col("filled_to"))
    ).select(
        "cohort",
        "branch_id",
        F.col("step").alias("cohort_period"),
        "cohort_size",
        F.when(F.col("step") == period, F.col(measure_col))
        .otherwise(0)
        .alias(measure_col),
    )
