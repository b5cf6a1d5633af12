"""Star schema for BI tools that counts each user's workouts and payments exactly once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import (
    explode_range,
    from_epoch_month,
    epoch_month,
    month_start,
)
from clubledger.functions.numbers import to_money
from clubledger.operators.frames import union_by_name
from clubledger.session import run_in_parallel
from clubledger.sources.store import TableStore
from clubledger.warehouse.memberships import (
    day_range_bitmask,
    paid_spans,
    with_home_branch,
)


def export_star_schema(
    subscriptions: DataFrame,
    workouts: DataFrame,
    users: DataFrame,
    snapshot: date,
    store: TableStore,
) -> DataFrame:
    """Overwrite ``fact_user_month``, ``dim_user`` and ``dim_month`` in the store, and return the fact table."""
    facts, _ = run_in_parallel(
        store.spark,
        lambda: store.write(
            "fact_user_month",
            build_user_month_facts(subscriptions, workouts, users, snapshot),
        ),
        lambda: store.save(
            "dim_user",
            users.select("user_id", "signup_date", "branch_id", "gender", "age_group"),
        ),
    )
    store.save("dim_month", build_month_dimension(facts))
    return facts


def build_user_month_facts(
    subscriptions: DataFrame, workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Return one row per known user and month with subscription coverage, a bill or a workout.

    ``plan`` comes from the latest-starting bill that covers any day of the month, and ``cohort`` is the month of the
    user's first bill. Covered days are aggregated as a bitmask, so overlapping bills merge before the shuffle.
    """
    spans = paid_spans(subscriptions, snapshot)
    coverage = (
        spans.withColumn(
            "number", explode_range(epoch_month("start_date"), epoch_month("end_date"))
        )
        .withColumn("month", from_epoch_month("number"))
        .select(
            "user_id",
            "month",
            day_range_bitmask(
                "start_date", F.least("end_date", F.last_day("month"))
            ).alias("days"),
            F.struct("start_date", "subscription_id", "plan").alias("bill"),
        )
    )
    bills = subscriptions.select(
        "user_id", month_start("start_date").alias("month"), "start_date", "price"
    )
    workout_counts = workouts.groupBy(
        "user_id", month_start("workout_date").alias("month")
    ).count()
    monthly_totals = (
        union_by_name([coverage, bills, workout_counts])
        .groupBy("user_id", "month")
        .agg(
            F.min("start_date").alias("first_start"),
            F.max("bill")["plan"].alias("plan"),
            F.zeroifnull(F.bit_count(F.bit_or("days"))).alias("covered_days"),
            F.zeroifnull(F.sum("count")).alias("workouts"),
            to_money(F.sum("price"), 20).alias("revenue"),
        )
    )
    cohort = month_start(F.min("first_start").over(Window.partitionBy("user_id")))
    return with_home_branch(monthly_totals, users).select(
        "user_id",
        "month",
        "branch_id",
        cohort.alias("cohort"),
        "plan",
        "covered_days",
        "workouts",
        "revenue",
    )


def build_month_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per month, from the earliest to the latest month in the fact table."""
    bounds = facts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    epoch_months = bounds.select(
        explode_range(epoch_month("first"), epoch_month("last")).alias("number")
    )
    return epoch_months.select(from_epoch_month("number").alias("month")).select(
        "month",
        F.year("month").alias("year"),
        F.quarter("month").alias("quarter"),
        F.date_format("month", "MMMM").alias("month_name"),
        F.day(F.last_day("month")).alias("days"),
    )
