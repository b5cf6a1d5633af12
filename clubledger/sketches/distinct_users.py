"""Approximate distinct counts of active users over any set of months and branches, using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import explode_range, month_start, months_apart
from clubledger.sources.scratch import materialize
from clubledger.warehouse.core import activity_by_month
from clubledger.warehouse.memberships import with_home_branch

# 2^15 registers take 32 KB and give a standard error of 0.6%.
LOG2_REGISTERS = 15

GRAINS = ("month", "quarter", "year")


def build_monthly_sketches(workouts_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the exact workout count and an HLL sketch of user IDs for each month and branch."""
    return (
        with_home_branch(activity_by_month(workouts_df), users_df)
        .groupBy(F.col("activity_month").alias("month"), "branch_id")
        .agg(
            F.sum("workouts_done").alias("workouts"),
            F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("users"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up monthly sketches by month, quarter and year, per branch and chain-wide (null ``branch_id``)."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in GRAINS
    )
    group_keys = ["grain", "period_start", "branch_id"]
    return (
        sketches_df.select("*", F.inline(F.array(*periods)))
        .groupingSets([group_keys, group_keys[:2]], *group_keys)
        .agg(
            F.sum("workouts").alias("workouts"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_month_overlap(workouts_df: DataFrame) -> DataFrame:
    """For each pair of months with workouts, estimate the number of users active in both.

    Uses inclusion-exclusion: the sum of both months' user counts minus the count of their union. The joins
    involve only one sketch per month.
    """
    sketches_df = materialize(
        workouts_df.filter(F.col("user_id").isNotNull())
        .groupBy(month_start("workout_date").alias("month"))
        .agg(F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("users"))
    )
    month_pairs_df = (
        sketches_df.select(
            F.col("month").alias("first_month"),
            sketches_df.select(F.max("month")).scalar().alias("last_month"),
        )
        .withColumn(
            "months_apart",
            explode_range(F.lit(1), months_apart("first_month", "last_month")),
        )
        .withColumn("second_month", F.add_months("first_month", "months_apart"))
        .join(sketches_df.toDF("second_month", "second"), "second_month")
        .join(sketches_df.toDF("first_month", "first"), "first_month")
    )
    return month_pairs_df.select(
        "first_month",
        "second_month",
        "months_apart",
        F.hll_sketch_estimate("first").alias("approx_first_users"),
        _estimate_intersection("first", "second").alias("approx_both_users"),
    )


def _estimate_intersection(left_col: str, right_col: str) -> Column:
    cardinalities = F.hll_sketch_estimate(left_col), F.hll_sketch_estimate(right_col)
    intersection = (
        cardinalities[0]
        + cardinalities[1]
        - F.hll_sketch_estimate(F.hll_union(left_col, right_col))
    )
    return F.greatest(F.least(intersection, *cardinalities), F.lit(0))
