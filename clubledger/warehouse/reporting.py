"""Reporting layer: six dashboard reports built on the core datasets.

Four are written in Spark SQL so that they can be registered as catalog views.
"""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import months_apart
from clubledger.functions.numbers import ratio, ratio_sql
from clubledger.operators.joins import hint_shuffle_if_large
from clubledger.warehouse.core import COHORT_KEYS, cohort_activity
from clubledger.warehouse.memberships import billed_by_month


class SqlView:
    """A report defined in SQL. Call it with DataFrames to compute it, or ``.sql`` with table names to get the query."""

    def __init__(self, sql: Callable[..., str]):
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, *inputs: DataFrame) -> DataFrame:
        named_inputs = {f"input_{index}": df for index, df in enumerate(inputs)}
        return inputs[0].sparkSession.sql(
            self.sql(*(f"{{{name}}}" for name in named_inputs)), **named_inputs
        )


@SqlView
def churn_monthly(opening: str, lost: str) -> str:
    """Compute monthly churn: lost memberships as a percentage of opening memberships.

    Members who join and leave within the month count as lost, so churn can exceed 100%.
    """
    return f"""
        SELECT *, {ratio_sql("100 * zeroifnull(lost_memberships)", "active_memberships")} AS churn
        FROM {opening} LEFT JOIN {lost} USING (month, branch_id, plan)
        ORDER BY month, branch_id NULLS LAST, plan NULLS LAST
    """


@SqlView
def workouts_per_active_user(workouts_by_plan: str, calendar: str) -> str:
    """Compute workouts per active user by month, branch and plan. Workouts outside any membership have a null plan."""
    return f"""
        SELECT month, branch_id, plan, zeroifnull(workouts) AS total_workouts, active_users,
               {ratio_sql("workouts", "active_users")} AS avg_workouts
        FROM {calendar} LEFT JOIN {workouts_by_plan} USING (month)
    """


@SqlView
def cohort_churned_users(cohorts: str, memberships: str, active_cohorts: str) -> str:
    """Count each cohort's users with a membership of any plan ending in each period, and join the active counts."""
    return f"""
        WITH leavers AS (
            SELECT /*+ SHUFFLE_HASH(held) */ cohort, branch_id, entry.plan,
                   12 * (year(end_date) - year(cohort)) + month(end_date) - month(cohort) AS cohort_period,
                   count(DISTINCT user_id) AS users_churned
            FROM {cohorts} AS entry JOIN {memberships} AS held USING (user_id)
            WHERE end_date >= cohort
            GROUP BY ALL
        )
        SELECT * FROM leavers JOIN {active_cohorts} USING (cohort, branch_id, plan, cohort_period)
        ORDER BY ALL
    """


@SqlView
def cohort_engagement(cohorts: str, cohort_workouts: str) -> str:
    """Compute average workouts per active user and per initial user by cohort and period."""
    return f"""
        SELECT cohort, branch_id, plan, cohort_period, total_workouts,
               total_users AS active_users_in_period, initial_users,
               {ratio_sql("total_workouts", "total_users")} AS avg_workouts_per_active_user,
               {ratio_sql("total_workouts", "initial_users")} AS avg_workouts_per_initial_user
        FROM {cohort_workouts}
        JOIN (SELECT cohort, branch_id, plan, count(*) AS initial_users FROM {cohorts} GROUP BY ALL)
            USING (cohort, branch_id, plan)
        ORDER BY ALL
    """


def cohort_retention(activity: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build the base table for retention charts, with one row per user, active month and cohort of that user."""
    return cohort_activity(activity, cohorts).select(
        "user_id", "plan", "branch_id", "cohort", "activity_month", "cohort_period"
    )


def cohort_lifetime_value(subscriptions: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute revenue across all plans by cohort and period, with the running total and average per paying user."""
    period_revenue = (
        billed_by_month(subscriptions)
        .join(hint_shuffle_if_large(cohorts), "user_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy(*COHORT_KEYS, months_apart("cohort", "month").alias("cohort_period"))
        .agg(
            F.sum("amount").cast("decimal(30,2)").alias("total_revenue_period"),
            F.count("*").alias("active_users"),
        )
    )
    cumulative_window = Window.partitionBy(*COHORT_KEYS).orderBy("cohort_period")
    return period_revenue.withColumns(
        {
            "cumulative_cohort_revenue": F.sum("total_revenue_period").over(
                cumulative_window
            ),
            "average_revenue_per_user": ratio(
                "total_revenue_period", "active_users", precision=38, scale=0
            ),
        }
    )


def sort_cohort_report(report: DataFrame) -> DataFrame:
    """Sort a cohort report for display. Stored tables don't preserve row order, so this is applied on read."""
    return report.orderBy(*map(F.asc_nulls_last, [*COHORT_KEYS, "cohort_period"]))
