"""The effect of upgrading, estimated by coarsened exact matching (Iacus, King and Porro, 2012).

Matching only controls for observed covariates. It can't rule out unobserved confounders that drive both upgrades
and retention.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.config import PLANS
from clubledger.functions.dates import epoch_month
from clubledger.models.plan_mix import monthly_tiers
from clubledger.warehouse.core import activity_by_month

TRAINING_MONTHS = 3
FOLLOW_UP_MONTHS = 6

_STRATUM_COLUMNS = ["tier", "month", "tenure_band", "training_band"]
_OUTCOMES = ["change_in_monthly_workouts", "months_retained", "still_member"]
_Z_SCORE_95 = 1.96


def estimate_upgrade_effects(
    subscriptions: DataFrame, workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Estimate the mean effect on upgraders per outcome and source plan (plus ``all``), with a 95% confidence interval.

    Upgraders are matched to members who kept the same plan through the same month and have similar tenure and
    recent workout activity. The outcomes are the change in monthly workouts from the three months before to the
    three after, the number of months retained out of the next six, and membership in the sixth. The confidence
    interval treats a member's months as independent observations.
    """
    upgraded = F.col("upgraded")
    value = F.col("value")
    strata = (
        _build_member_month_panel(subscriptions, workouts, users, snapshot)
        .unpivot([*_STRATUM_COLUMNS, "upgraded"], _OUTCOMES, "outcome", "value")
        .groupBy(*_STRATUM_COLUMNS, "outcome")
        .agg(
            F.count_if(upgraded).alias("upgraders"),
            F.count_if(~upgraded).alias("peers"),
            F.avg(F.when(upgraded, value)).alias("upgrader_mean"),
            F.avg(F.when(~upgraded, value)).alias("peer_mean"),
            F.var_samp(value).alias("variance"),
        )
        .filter(F.col("upgraders") > 0)
    )
    weight = F.when(F.col("peers") > 0, F.col("upgraders"))
    variance = weight * F.col("variance") * (1 + F.try_divide(weight, "peers"))
    effect = F.col("upgrader_mean") - F.col("peer_mean")
    margin = _Z_SCORE_95 * F.col("standard_error")
    plan = F.element_at(F.lit(list(PLANS)), F.col("tier"))
    return (
        strata.withColumn("from_plan", F.explode(F.array(plan, F.lit("all"))))
        .groupBy("from_plan", "outcome")
        .agg(
            F.sum("upgraders").alias("upgrades"),
            F.zeroifnull(F.sum(weight)).alias("matched_upgrades"),
            F.sum("peers").alias("peers"),
            *(
                (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
                for name in ("upgrader_mean", "peer_mean")
            ),
            (F.sqrt(F.sum(variance)) / F.sum(weight)).alias("standard_error"),
        )
        .withColumns(
            {
                "effect": effect,
                "effect_low": effect - margin,
                "effect_high": effect + margin,
            }
        )
    )


def _build_member_month_panel(
    subscriptions: DataFrame, workouts: DataFrame, users: DataFrame, snapshot: date
) -> DataFrame:
    """Return the outcomes for each member-month with an unchanged or upgraded plan and a complete follow-up period.

    Both groups must still be members at month end. Otherwise survivorship bias would inflate retention for
    upgraders, who had to stay in order to upgrade.
    """
    activity = activity_by_month(workouts).withColumn(
        "month", epoch_month("activity_month")
    )
    user_window = Window.partitionBy("user_id").orderBy("month")

    def window_sum(value: Column | str, start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum(value).over(user_window.rangeBetween(start_offset, end_offset))
        )

    is_member = (F.col("tier") > 0).cast("int")
    follow_up_end = 1 + FOLLOW_UP_MONTHS
    workouts_before = window_sum("workouts_done", -TRAINING_MONTHS, -1)
    workouts_after = window_sum("workouts_done", 1, TRAINING_MONTHS)
    return (
        monthly_tiers(subscriptions, snapshot)
        .join(activity, ["user_id", "month"], "full")
        .join(users, "user_id", "left_semi")
        .withColumns(
            {
                "next_tier": window_sum("tier", 1, 1),
                "tenure_band": F.ceil(
                    F.log2(window_sum(is_member, Window.unboundedPreceding, 0))
                ),
                "training_band": F.ceil(F.log2(1 + workouts_before)),
                "change_in_monthly_workouts": (workouts_after - workouts_before)
                / TRAINING_MONTHS,
                "months_retained": window_sum(is_member, 2, follow_up_end).cast(
                    "double"
                ),
                "still_member": window_sum(
                    is_member, follow_up_end, follow_up_end
                ).cast("double"),
            }
        )
        .filter((F.col("tier") > 0) & (F.col("next_tier") >= F.col("tier")))
        .filter(F.col("month") + follow_up_end <= epoch_month(snapshot))
        .withColumn("upgraded", F.col("next_tier") > F.col("tier"))
    )
