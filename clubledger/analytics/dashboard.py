"""Monthly KPIs in a single wide table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.numbers import to_money, percent, ratio
from clubledger.operators.intervals import monthly_roll_forward
from clubledger.warehouse.core import MONTHLY_KEYS
from clubledger.warehouse.memberships import (
    billed_by_month,
    member_spans,
    member_workouts,
    with_home_branch,
)


def compute_monthly_kpis(
    subscriptions: DataFrame, workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute membership, churn, workout and revenue KPIs for each month, branch and plan with members."""
    spans = member_spans(subscriptions, users, snapshot).filter(
        F.col("plan").isNotNull()
    )
    monthly_activity = (
        member_workouts(workouts, spans)
        .groupBy(*MONTHLY_KEYS)
        .agg(
            F.sum("workouts").alias("total_workouts"),
            F.count("*").alias("active_users"),
        )
    )
    monthly_revenue = (
        with_home_branch(billed_by_month(subscriptions, "plan"), users)
        .groupBy(*MONTHLY_KEYS)
        .agg(F.sum("amount").alias("revenue"))
    )
    return (
        monthly_roll_forward(
            spans, ["branch_id", "plan"], "start_date", "end_date", snapshot
        )
        .join(monthly_activity, MONTHLY_KEYS, "left")
        .join(monthly_revenue, MONTHLY_KEYS, "left")
        .fillna(0, ["total_workouts", "active_users"])
        .select(
            *MONTHLY_KEYS,
            (F.col("opening") + F.col("joined")).alias("memberships"),
            "opening",
            "lost",
            percent("lost", "opening").alias("churn"),
            "total_workouts",
            "active_users",
            ratio("total_workouts", "active_users").alias("avg_workouts"),
            to_money("revenue").alias("revenue"),
        )
    )
