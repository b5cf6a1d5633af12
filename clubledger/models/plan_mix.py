"""Project the plan mix with a Markov chain per branch."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.analytics.lifecycle import plan_tier
from clubledger.config import PLANS
from clubledger.functions.dates import explode_range, epoch_month, ceil_to_month_start
from clubledger.warehouse.memberships import with_home_branch

# Markov states, indexed by tier.
STATES = ("none", *PLANS)


def monthly_tiers(subscriptions: DataFrame, snapshot: date) -> DataFrame:
    """Return each user's ``tier`` on the first day of each ``month`` (an epoch month), up to the snapshot.

    If bills overlap, the one with the latest start date is used. Missing months after a user's first row imply tier 0.
    """
    first_month = epoch_month(ceil_to_month_start("start_date"))
    last_month = epoch_month(F.least("end_date", F.lit(snapshot)))
    bill = F.struct("start_date", "subscription_id", plan_tier("plan").alias("tier"))
    return (
        subscriptions.filter(
            F.col("plan").isin(*PLANS)
            & (F.col("start_date") <= snapshot.replace(day=1))
        )
        .withColumn(
            "month", explode_range(first_month, F.greatest(first_month, last_month))
        )
        .groupBy("user_id", "month")
        .agg(
            F.zeroifnull(
                F.max(F.when(F.col("month") <= last_month, bill))["tier"]
            ).alias("tier")
        )
    )


def project_plan_mix(
    subscriptions: DataFrame, users: DataFrame, snapshot: date, months: int = 12
) -> DataFrame:
    """Project each branch's expected user count per plan, including no plan, from historical transition rates."""
    tier = F.col("tier")
    idle_months = F.col("idle_months")
    tiers = range(len(STATES))
    # Each user's history ends with a transition to this sentinel state; counting those gives the current plan mix.
    end_state = len(STATES)
    user_window = Window.partitionBy("user_id").orderBy("month")
    next_month = F.coalesce(
        F.lead("month").over(user_window), epoch_month(snapshot) + 1
    )
    tier_history = with_home_branch(
        monthly_tiers(subscriptions, snapshot), users
    ).withColumns(
        {
            "next_tier": F.lead(tier, default=end_state).over(user_window),
            "idle_months": next_month - F.col("month") - 1,
        }
    )
    direct = F.array(_transition_struct(tier, F.col("next_tier"), 1))
    via_no_plan = F.array(
        _transition_struct(tier, 0, 1),
        _transition_struct(0, 0, idle_months - 1),
        _transition_struct(0, F.col("next_tier"), 1),
    )
    transitions = tier_history.select(
        "branch_id", F.inline(F.when(idle_months == 0, direct).otherwise(via_no_plan))
    )

    def count_transitions(source: int, target: int) -> Column:
        return F.expr(
            f"double(sum(if(source = {source} AND target = {target}, times, 0)))"
        )

    markov_chains = transitions.groupBy("branch_id").agg(
        F.array(
            *(
                F.array(*(count_transitions(source, target) for target in tiers))
                for source in tiers
            )
        ).alias("moves"),
        F.array(*(count_transitions(source, end_state) for source in tiers)).alias(
            "now"
        ),
    )
    projected = F.aggregate(
        F.sequence(F.lit(1), "months_ahead"),
        "now",
        lambda mix, _: _apply_transitions(mix, F.col("moves")),
    )
    return (
        markov_chains.withColumn("months_ahead", explode_range(F.lit(1), F.lit(months)))
        .withColumns({"state": F.lit(list(STATES)), "expected_users": projected})
        .select(
            "branch_id",
            "months_ahead",
            F.inline(F.arrays_zip("state", "expected_users")),
        )
    )


def _transition_struct(
    source: Column | int, target: Column | int, count: Column | int
) -> Column:
    return F.struct(
        F.lit(source).alias("source"),
        F.lit(target).alias("target"),
        F.lit(count).alias("times"),
    )


def _apply_transitions(mix: Column, transition_counts: Column) -> Column:
    """Advance the plan mix by one Markov step. A state with no observed outgoing transitions is absorbing."""
    tiers = range(len(STATES))
    totals = [
        sum(transition_counts[source][target] for target in tiers) for source in tiers
    ]

    def get_probability(source: int, target: int) -> Column:
        return F.coalesce(
            F.try_divide(transition_counts[source][target], totals[source]),
            F.lit(float(source == target)),
        )

    return F.array(
        *(
            sum(mix[source] * get_probability(source, target) for source in tiers)
            for target in tiers
        )
    )
