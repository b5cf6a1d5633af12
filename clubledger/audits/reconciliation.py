"""Reconciliation between the reporting and staging layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.dates import month_start
from clubledger.functions.numbers import to_money
from clubledger.operators.frames import union_by_name


def reconcile_monthly_totals(
    workouts: DataFrame,
    subscriptions: DataFrame,
    workout_report: DataFrame,
    engagement_report: DataFrame,
    ltv_report: DataFrame,
) -> DataFrame:
    """Compare each month's staged workout count and revenue with the reported totals.

    The reports undercount when records fall outside the calendar or have no cohort, and overcount when users have
    multiple plans. A month is ``balanced`` if all totals match.
    """
    period_month = F.add_months("cohort", "cohort_period").alias("month")
    is_staged = F.lit(True).alias("is_staged")
    metrics = union_by_name(
        [
            workouts.select(
                month_start("workout_date").alias("month"),
                F.lit(1).alias("staged_workouts"),
                is_staged,
            ),
            workout_report.select(
                "month", F.col("total_workouts").alias("reported_workouts")
            ),
            engagement_report.select(
                period_month, F.col("total_workouts").alias("cohort_workouts")
            ),
            subscriptions.select(
                month_start("start_date").alias("month"),
                F.col("price").alias("staged_revenue"),
                is_staged,
            ),
            ltv_report.select(
                period_month, F.col("total_revenue_period").alias("cohort_revenue")
            ),
        ]
    )
    count_columns = ("staged_workouts", "reported_workouts", "cohort_workouts")
    revenue_columns = ("staged_revenue", "cohort_revenue")
    return (
        metrics.groupBy("month")
        .agg(
            *(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns),
            *(to_money(F.sum(column)).alias(column) for column in revenue_columns),
            F.bool_or("is_staged").alias("is_staged"),
        )
        .filter(F.col("is_staged"))
        .drop("is_staged")
        .withColumn(
            "balanced",
            (F.least(*count_columns) == F.greatest(*count_columns))
            & (F.least(*revenue_columns) == F.greatest(*revenue_columns)),
        )
    )
