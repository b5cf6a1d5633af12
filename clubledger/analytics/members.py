"""Member-level reports for front desk staff and campaigns."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import month_start
from clubledger.functions.numbers import to_money, percent
from clubledger.operators.intervals import assign_run_numbers
from clubledger.sources.scratch import materialize
from clubledger.warehouse.memberships import (
    memberships,
    training_months,
    with_home_branch,
)


def compute_workout_streaks(workouts: DataFrame, snapshot: date) -> DataFrame:
    """Compute each user's weekly workout streak count, longest streak and current streak. Weeks start on Monday."""
    active_weeks = (
        workouts.filter(
            F.col("user_id").isNotNull() & (F.col("workout_date") <= snapshot)
        )
        .select("user_id", F.trunc("workout_date", "week").alias("monday"))
        .distinct()
    )
    streaks = (
        assign_run_numbers(active_weeks, ["user_id"], "monday", "monday", gap=F.lit(14))
        .groupBy("user_id", "run")
        .agg(
            F.count("*").cast("int").alias("weeks"),
            F.min("monday").alias("first"),
            F.max("monday").alias("last"),
        )
    )
    snapshot_week_start = snapshot - timedelta(days=snapshot.weekday())
    return streaks.groupBy("user_id").agg(
        F.sum("weeks").cast("int").alias("active_weeks"),
        F.max("run").alias("streaks"),
        F.max("weeks").alias("longest_weeks"),
        F.min_by("first", F.struct(-F.col("weeks"), "run")).alias("longest_start"),
        F.max(
            F.when(F.col("last") == snapshot_week_start, F.col("weeks")).otherwise(0)
        ).alias("current_weeks"),
    )


def get_top_users_by_branch(
    workouts: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by workout days per month and branch, with their share of the branch's workouts.

    Spark applies the top-N limit within each task before the ranking shuffle, so large branches don't cause skew.
    """
    user_months = (
        training_months(workouts)
        .withColumn("training_days", F.bit_count("days"))
        .drop("days")
    )
    monthly_activity = materialize(with_home_branch(user_months, users))
    group_keys = ["month", "branch_id"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("training_days"), F.desc("workouts"), "user_id"
    )
    top_users = monthly_activity.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    totals = monthly_activity.groupBy(*group_keys).agg(
        F.sum("workouts").alias("all_workouts")
    )
    share_pct = percent("workouts", "all_workouts").alias("share_pct")
    return top_users.join(totals, group_keys).select(
        *group_keys, "position", "user_id", "training_days", "workouts", share_pct
    )


def build_lifetime_profile(
    users: DataFrame, subscriptions: DataFrame, workouts: DataFrame
) -> DataFrame:
    """Return one row per user with their plan summary, lifetime value and workout statistics."""
    billing_stats = (
        subscriptions.groupBy("user_id", "plan")
        .agg(
            F.min("start_date").alias("first_start"),
            F.max(F.struct("start_date", "subscription_id")).alias("latest_bill"),
            F.sum("price").alias("ltv"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max_by("plan", "latest_bill").alias("latest_plan"),
            F.count("plan").cast("int").alias("plans"),
            F.sum("ltv").alias("ltv"),
        )
    )
    workout_stats = workouts.groupBy("user_id").agg(
        F.count("*").alias("workouts"),
        F.count_distinct(month_start("workout_date"))
        .cast("int")
        .alias("active_months"),
        F.max("workout_date").alias("last_workout"),
    )
    favourite_types = (
        workouts.filter(F.col("workout_type") != "")
        .groupBy("user_id", "workout_type")
        .count()
        .groupBy("user_id")
        .agg(
            F.min_by("workout_type", F.struct(-F.col("count"), "workout_type")).alias(
                "favourite_type"
            )
        )
    )
    return (
        users.select("user_id", "branch_id")
        .join(billing_stats, "user_id", "left")
        .join(workout_stats, "user_id", "left")
        .join(favourite_types, "user_id", "left")
        .fillna(0, ["plans", "workouts", "active_months"])
        .withColumn("ltv", to_money("ltv", 20))
    )


def find_dormant_memberships(
    subscriptions: DataFrame,
    workouts: DataFrame,
    users: DataFrame,
    snapshot: date,
    idle_days: int = 30,
) -> DataFrame:
    """Return open memberships inactive for at least ``idle_days`` as of the snapshot date, with contact details."""
    latest_workouts = (
        workouts.filter(F.col("workout_date") <= snapshot)
        .groupBy("user_id")
        .agg(F.max("workout_date").alias("latest"))
    )
    return (
        memberships(subscriptions, snapshot)
        .filter(F.col("end_date").isNull())
        .join(users, "user_id")
        .join(latest_workouts, "user_id", "left")
        .withColumn(
            "last_workout",
            F.when(F.col("latest") >= F.col("start_date"), F.col("latest")),
        )
        .withColumn(
            "idle_days",
            F.datediff(F.lit(snapshot), F.coalesce("last_workout", "start_date")),
        )
        .filter(F.col("idle_days") >= idle_days)
        .select(
            "user_id",
            "plan",
            "branch_id",
            "email",
            "start_date",
            "last_workout",
            "idle_days",
            "ltv",
        )
    )
