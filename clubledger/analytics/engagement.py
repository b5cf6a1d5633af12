"""Engagement metrics: active users, growth accounting, class demand and activation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import epoch_day, month_start
from clubledger.functions.numbers import percent, ratio
from clubledger.functions.text import hour_of_day, normalise
from clubledger.operators.joins import salted_join
from clubledger.operators.partitions import repartition_by_keys, estimate_task_count
from clubledger.operators.timelines import month_over_month
from clubledger.warehouse.core import activity_by_month
from clubledger.warehouse.memberships import (
    covered_days,
    member_spans,
    trained_between,
    training_days,
    training_months,
    with_home_branch,
)

ROLLING_WINDOW_DAYS = (1, 7, 30)


def compute_active_users_rollup(
    workouts: DataFrame, subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute exact monthly active member and workout counts at chain, branch, plan and branch-plan level.

    A user active on two plans is counted under each plan, but only once in totals across plans.
    """
    spans = member_spans(subscriptions, users, snapshot).filter(
        F.col("plan").isNotNull()
    )
    member_workout_days = covered_days(workouts, spans)
    # Flagging the first row per user-month and user-day makes every measure additive across all four levels.
    prev_workout_date = F.lag("workout_date").over(
        Window.partitionBy("user_id", "month").orderBy("workout_date", "plan")
    )
    user_totals = (
        member_workout_days.withColumn("month", month_start("workout_date"))
        .withColumn("day_before", prev_workout_date)
        .groupBy("user_id", "month", "branch_id", "plan")
        .agg(
            F.sum("workouts").alias("workouts"),
            F.count_if(F.col("day_before").isNull()).alias("users_once"),
            F.sum(
                F.when(
                    ~F.col("day_before").eqNullSafe(F.col("workout_date")),
                    F.col("workouts"),
                )
            ).alias("once"),
        )
    )
    by_branch = F.grouping("branch_id") == 0
    by_plan = F.grouping("plan") == 0
    level = (
        F.when(by_branch & by_plan, "branch_plan")
        .when(by_branch, "branch")
        .when(by_plan, "plan")
    )
    grouping_sets = [
        ["month", "branch_id", "plan"],
        ["month", "branch_id"],
        ["month", "plan"],
        ["month"],
    ]
    totals = user_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("chain").alias("level"),
        F.when(by_plan, F.count("*"))
        .otherwise(F.sum("users_once"))
        .alias("active_users"),
        F.when(by_plan, F.sum("workouts"))
        .otherwise(F.sum("once"))
        .alias("total_workouts"),
    )
    return totals.select(
        "month", "level", "branch_id", "plan", "active_users", "total_workouts"
    ).withColumn("avg_workouts", ratio("total_workouts", "active_users"))


def compute_rolling_active_users(workouts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day distinct user counts for each branch and day with a workout.

    Each workout day emits an entry event, then an exit event at window expiry or the user's next workout day,
    whichever comes first. This turns the distinct counts into running sums of entries minus exits.
    """
    measure_cols = [f"active_{days}d" for days in ROLLING_WINDOW_DAYS]
    visits = with_home_branch(training_days(workouts), users).withColumn(
        "next_visit",
        F.lead("workout_date").over(
            Window.partitionBy("user_id").orderBy("workout_date")
        ),
    )
    exit_dates = (
        F.least("next_visit", F.date_add("workout_date", days))
        for days in ROLLING_WINDOW_DAYS
    )
    events = visits.select(
        "branch_id",
        F.posexplode(F.array("workout_date", *exit_dates)).alias("event", "day"),
    )
    entry_count = F.count_if(F.col("event") == 0)
    daily_deltas = events.groupBy("branch_id", F.col("day").alias("workout_date")).agg(
        *(
            (entry_count - F.count_if(F.col("event") == pos)).alias(name)
            for pos, name in enumerate(measure_cols, 1)
        )
    )
    cumulative_window = Window.partitionBy("branch_id").orderBy("workout_date")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in measure_cols}
        )
        .filter(F.col("active_1d") > 0)
        .withColumn("stickiness", percent("active_1d", "active_30d"))
    )


def compute_growth_accounting(
    workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Count active, new, retained, resurrected and lapsed users per month and branch, based on workouts."""
    monthly_activity = with_home_branch(
        activity_by_month(workouts), users
    ).withColumnRenamed("activity_month", "month")
    is_active = F.col("workouts_done") > 0
    was_active = F.col("previous") > 0
    is_first = F.col("is_first")
    segment_conditions = {
        "active_users": is_active,
        "new_users": is_first,
        "retained": is_active & was_active,
        "resurrected": is_active & ~was_active & ~is_first,
        "lapsed": ~is_active,
    }
    return (
        month_over_month(monthly_activity, "user_id", "workouts_done")
        .filter(F.col("month") <= snapshot)
        .groupBy("month", "branch_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in segment_conditions.items()
            )
        )
    )


def compute_class_demand_by_hour(workouts: DataFrame, users: DataFrame) -> DataFrame:
    """Count workouts, distinct users and distinct days per branch, weekday (Monday is 1), hour and class type.

    Each slot occurs once a week, so its dates are stored in 64-bit bitmaps with one bit per week. The bitmaps can be
    merged across users with a bitwise OR, so both distinct counts share a single shuffle by user and slot.
    """
    class_workouts = workouts.select(
        "user_id",
        "workout_date",
        (F.weekday("workout_date") + 1).alias("weekday"),
        hour_of_day(F.col("workout_time")).alias("hour"),
        normalise("workout_type").alias("class_type"),
    )
    slot_keys = ["branch_id", "weekday", "hour", "class_type"]
    branch_workouts = salted_join(
        class_workouts,
        users.select("user_id", "branch_id"),
        ["user_id"],
        "left",
        grows=True,
    )
    week_index = F.floor(epoch_day("workout_date") / 7).cast("int")
    week_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(week_index, 64)
    )
    is_first_block = (
        F.row_number().over(Window.partitionBy("user_id", *slot_keys).orderBy("block"))
        == 1
    )
    return (
        repartition_by_keys(
            branch_workouts, estimate_task_count(workouts), "user_id", *slot_keys
        )
        .groupBy("user_id", *slot_keys, F.floor(week_index / 64).alias("block"))
        .agg(
            F.count("workout_date").alias("workouts"), F.bit_or(week_bit).alias("weeks")
        )
        .withColumn("new_user", F.when(is_first_block, F.col("user_id")))
        .groupBy(*slot_keys, "block")
        .agg(
            F.sum("workouts").alias("workouts"),
            F.count("new_user").alias("users"),
            F.bit_or("weeks").alias("weeks"),
        )
        .groupBy(*slot_keys)
        .agg(
            F.nullifzero(F.sum("workouts")).alias("workouts"),
            F.sum("users").alias("users"),
            F.zeroifnull(F.sum(F.bit_count("weeks"))).alias("days"),
        )
    )


def compute_activation_funnel(
    users: DataFrame, subscriptions: DataFrame, workouts: DataFrame
) -> DataFrame:
    """Count signups and subscribed, activated and retained users per signup month and branch.

    Users count as subscribed if a subscription starts within 30 days of signup. Counting from that start date, they
    are activated if they work out by day 14, and retained if they also work out between days 60 and 89.
    """
    subscription_starts = subscriptions.select("user_id", "start_date").distinct()
    in_conversion_window = F.datediff("start_date", "signup_date").between(0, 30)
    signups = (
        users.join(subscription_starts, "user_id", "left")
        .groupBy(
            "user_id", month_start("signup_date").alias("signup_month"), "branch_id"
        )
        .agg(
            F.min(F.when(in_conversion_window, F.col("start_date"))).alias("first_day")
        )
    )
    first_day = F.col("first_day")
    return (
        signups.join(training_months(workouts), "user_id", "left")
        .groupBy(*signups.columns)
        .agg(
            F.bool_or(
                first_day.isNotNull() & trained_between(first_day, first_day + 14)
            ).alias("activated"),
            F.bool_or(trained_between(first_day + 60, first_day + 89)).alias(
                "returned"
            ),
        )
        .groupBy("signup_month", "branch_id")
        .agg(
            F.count("*").alias("signups"),
            F.count("first_day").alias("subscribed"),
            F.count_if("activated").alias("activated"),
            F.count_if(F.col("activated") & F.col("returned")).alias("retained"),
        )
    )
