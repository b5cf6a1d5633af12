"""Approximate quantiles and frequent items, without a full sort or exact per-item counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.warehouse.memberships import membership_totals, with_home_branch

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# At this size, the frequent-items sketch has an error of at most 3.5 / 8192, or 0.043%, of a year's workouts.
TRACKED_USERS = 6000
# Given that bound, this threshold finds every user with at least 0.2% of the workouts, and none with less than 0.1%.
HEAVY_HITTER_SHARE = 0.0015
# At most 1,000 users can have 0.1% each, so a top-k of this size cannot miss a heavy hitter.
NUM_CANDIDATES = 1001


def lifetime_value_quantiles(
    subscriptions_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Estimate percentiles of membership lifetime value (total amount billed) per branch and plan."""
    ltv_df = with_home_branch(
        membership_totals(subscriptions_df).filter(F.col("ltv").isNotNull()), users_df
    )
    quantiles = F.percentile_approx(
        "ltv", [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    return (
        ltv_df.groupBy("branch_id", "plan")
        .agg(F.count("*").alias("memberships"), quantiles.alias("approx_ltv"))
        .withColumn("percentile", F.lit(list(PERCENTILES)))
        .select(
            "branch_id",
            "plan",
            "memberships",
            F.inline(F.arrays_zip("percentile", "approx_ltv")),
        )
        .select("branch_id", "plan", "percentile", "memberships", "approx_ltv")
    )


def find_heavy_hitters(workouts_df: DataFrame) -> DataFrame:
    """Return the users with a disproportionate share of a year's workouts, and their approximate workout counts."""
    top_k = F.expr(f"approx_top_k(user_id, {NUM_CANDIDATES}, {TRACKED_USERS})")
    return (
        workouts_df.filter(F.col("user_id").isNotNull())
        .groupBy(F.year("workout_date").alias("year"))
        .agg(F.count("*").alias("year_workouts"), top_k.alias("candidates"))
        .select(
            "year",
            "year_workouts",
            F.inline("candidates").alias("user_id", "approx_workouts"),
        )
        .filter(F.col("approx_workouts") >= HEAVY_HITTER_SHARE * F.col("year_workouts"))
        .select("year", "user_id", "year_workouts", "approx_workouts")
    )
