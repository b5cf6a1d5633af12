"""Membership lifecycle analysis: continuous paid periods, plan transitions, win-backs and survival."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.config import PLANS
from clubledger.functions.dates import explode_range, month_start, months_apart
from clubledger.functions.numbers import to_money, ratio
from clubledger.operators.intervals import merge_day_spans
from clubledger.operators.joins import detect_hot_keys
from clubledger.operators.timelines import max_before, with_running_aggregates
from clubledger.warehouse.memberships import member_spans, paid_spans, with_home_branch

# Number of equal-width subscription ID ranges. Bills for a hot user key are sorted in (day, ID range) blocks.
_NUM_ID_RANGES = 1024


def plan_tier(plan_col: str) -> Column:
    """Return the plan's price tier, starting at 1 for the cheapest, or 0 if the plan is not in ``PLANS``."""
    return F.array_position(F.lit(list(PLANS)), F.col(plan_col)).cast("int")


def build_membership_spells(subscriptions: DataFrame, snapshot: date) -> DataFrame:
    """Return continuous paid periods per user and plan, with bill count and revenue. Any unpaid day ends a period."""
    spells = merge_day_spans(
        paid_spans(subscriptions, snapshot),
        ["user_id", "plan"],
        bills=F.lit(1),
        revenue=F.col("price"),
    )
    column_renames = {
        "run": "spell_number",
        "start_date": "spell_start",
        "end_date": "spell_end",
    }
    return spells.withColumnsRenamed(column_renames).withColumn(
        "revenue", to_money("revenue", 20)
    )


def compute_plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count plan changes between each user's consecutive bills per month, and sum the resulting price changes."""
    bills = subscriptions.filter(
        F.col("user_id").isNotNull() & F.col("plan").isin(*PLANS)
    )
    order_cols = ["start_date", "subscription_id"]
    id_bounds = subscriptions.select(
        F.array(F.min("subscription_id") - 0.5, F.max("subscription_id") + 0.5)
    ).scalar()
    bills_with_previous = with_running_aggregates(
        bills,
        "user_id",
        order_cols,
        block=F.struct(
            "start_date",
            F.width_bucket(
                "subscription_id", id_bounds[0], id_bounds[1], _NUM_ID_RANGES
            ),
        ),
        heavy=detect_hot_keys(bills, "user_id"),
        before=max_before(F.struct(*order_cols, "plan", "price")),
    )
    return (
        bills_with_previous.filter(F.col("plan") != F.col("before.plan"))
        .groupBy(
            month_start("start_date").alias("month"),
            F.col("before.plan").alias("from_plan"),
            F.col("plan").alias("to_plan"),
            F.when(plan_tier("plan") > plan_tier("before.plan"), "upgrade")
            .otherwise("downgrade")
            .alias("direction"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            to_money(F.sum(F.col("price") - F.col("before.price"))).alias(
                "price_change"
            ),
        )
    )


def compute_winback_rates(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute lapses in paid coverage, reactivations and time to reactivation per lapse month and branch."""
    spells = merge_day_spans(paid_spans(subscriptions, snapshot), ["user_id"])
    lapse_date = F.date_add("end_date", 1)
    return_date = F.lead("start_date").over(
        Window.partitionBy("user_id").orderBy("run")
    )
    lapses = spells.withColumn("days_away", F.datediff(return_date, lapse_date)).filter(
        F.col("end_date") < snapshot
    )
    return (
        with_home_branch(lapses, users)
        .groupBy(month_start(lapse_date).alias("month"), "branch_id")
        .agg(
            F.count("*").alias("lapses"),
            F.count("days_away").alias("returned"),
            F.count_if(F.col("days_away") <= 30).alias("back_within_30"),
            F.count_if(F.col("days_away") <= 90).alias("back_within_90"),
            ratio("sum(days_away)", "count(days_away)").alias("avg_days_away"),
        )
    )


def compute_membership_survival(
    subscriptions: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of membership survival per branch, plan and tenure month.

    Open memberships are right-censored: they count as at risk for the observed months, but not as losses.
    """
    duration = months_apart("start_date", F.coalesce("end_date", F.lit(snapshot)))
    duration_counts = (
        member_spans(subscriptions, users, snapshot)
        .filter(F.col("start_date") <= snapshot)
        .groupBy("branch_id", "plan", duration.alias("length"))
        .agg(
            F.count("end_date").alias("ended"),
            F.count_if(F.col("end_date").isNull()).alias("censored"),
        )
    )
    branch_plan_window = Window.partitionBy("branch_id", "plan")
    duration_desc_window = branch_plan_window.orderBy(F.desc("length"))
    tenure_months = duration_counts.withColumns(
        {
            "at_risk": F.sum(F.col("ended") + F.col("censored")).over(
                duration_desc_window
            ),
            "next_shorter": F.lead("length", default=-1).over(duration_desc_window),
        }
    ).withColumn(
        "tenure_month", explode_range(F.col("next_shorter") + 1, F.col("length"))
    )
    is_last_month = F.col("tenure_month") == F.col("length")
    life_table = tenure_months.select(
        "branch_id",
        "plan",
        "tenure_month",
        "at_risk",
        *(
            F.when(is_last_month, F.col(name)).otherwise(0).alias(name)
            for name in ("ended", "censored")
        ),
    )
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return life_table.withColumn(
        "survival",
        F.product(conditional_survival).over(
            branch_plan_window.orderBy("tenure_month")
        ),
    )
