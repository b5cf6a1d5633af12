"""Jobs that trade a small, bounded error for far less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from clubledger.sketches import distinct_users, distributions
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import TableStore


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist a user sketch per month and branch, then roll them up into longer-period and chain-wide estimates."""
    inputs = InputReader(spark, data_dir)
    sketches_df = distinct_users.build_monthly_sketches(inputs.workouts, inputs.users)
    return distinct_users.roll_up_sketches(
        TableStore(spark, output).write("active_user_sketches", sketches_df)
    )


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between any two months, to measure retention between arbitrary dates."""
    return distinct_users.estimate_month_overlap(InputReader(spark, data_dir).workouts)


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value quantiles per branch and plan, showing the median and tails that a mean would hide."""
    inputs = InputReader(spark, data_dir)
    return distributions.lifetime_value_quantiles(inputs.subscriptions, inputs.users)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared membership cards, with enough workouts to skew a year's averages."""
    return distributions.find_heavy_hitters(InputReader(spark, data_dir).workouts)
