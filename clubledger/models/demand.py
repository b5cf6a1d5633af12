"""Forecast each branch's daily workouts as recent level x weekday share x seasonal lift."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import explode_range
from clubledger.sources.scratch import materialize
from clubledger.warehouse.memberships import training_days, with_home_branch

FORECAST_WEEKS = 4
# A lag of exactly 52 weeks keeps the weekdays aligned.
_YEAR_LAG_DAYS = 364
# Annual workout count at which a branch's weekday pattern and the chain-wide prior have equal weight.
_WEEKDAY_PRIOR = 5000
# Pseudo-count, in workouts per week, that shrinks each seasonal lift towards 1.
_SEASON_PRIOR = 50
# Larger short-term changes indicate an opening, a closure or a faulty check-in reader, and are not expected to recur.
_MAX_LIFT = 1.5


def daily_workouts(workouts: DataFrame, users: DataFrame) -> DataFrame:
    """Count the workouts of known users per home branch and day."""
    per_user = with_home_branch(training_days(workouts), users)
    return per_user.groupBy("branch_id", "workout_date").agg(
        F.sum("workouts").alias("workouts")
    )


def forecast_demand(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the four weeks after ``cutoff``, with the trailing four-week mean per weekday as the ``baseline``.

    The level is the branch's mean weekly total over the last four weeks. Each forecast week's lift is the chain-wide
    ratio of that week to the same four-week reference period in prior years.
    """
    day = F.col("day")
    history = daily_counts.filter(F.col("workout_date") <= cutoff).withColumn(
        "day", F.datediff("workout_date", F.lit(cutoff))
    )
    # Weekdays are numbered from the first day of the forecast.
    weekday_stats = history.groupBy(
        "branch_id", F.pmod(day - 1, 7).alias("weekday")
    ).agg(
        (_sum_workouts_if(day > -7 * FORECAST_WEEKS) / FORECAST_WEEKS).alias(
            "baseline"
        ),
        _sum_workouts_if(day > -_YEAR_LAG_DAYS).alias("last_year"),
    )
    weekday_spine = (
        history.select("branch_id")
        .distinct()
        .withColumn("weekday", explode_range(F.lit(0), F.lit(6)))
    )
    branch_window = Window.partitionBy("branch_id")
    smoothed_count = F.col("last_year") + _WEEKDAY_PRIOR * F.col("chain") / F.sum(
        "chain"
    ).over(branch_window)
    weekday_profile = (
        weekday_spine.join(weekday_stats, ["branch_id", "weekday"], "left")
        .fillna(0)
        .withColumn("chain", 1 + F.sum("last_year").over(Window.partitionBy("weekday")))
        .withColumn("pattern", smoothed_count)
        .withColumn(
            "typical",
            F.sum("baseline").over(branch_window)
            * F.col("pattern")
            / F.sum("pattern").over(branch_window),
        )
    )
    return (
        weekday_profile.withColumn("lifts", _estimate_seasonal_lifts(history).scalar())
        .select("*", F.posexplode("lifts").alias("week", "lift"))
        .select(
            "branch_id",
            F.date_add(F.lit(cutoff), 1 + 7 * F.col("week") + F.col("weekday")).alias(
                "workout_date"
            ),
            "baseline",
            (F.col("typical") * F.col("lift")).alias("forecast"),
        )
    )


def backtest_demand(workouts: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Run :func:`forecast_demand` at a past cutoff and join the actual workout counts."""
    daily_counts = materialize(daily_workouts(workouts, users))
    join_keys = ["branch_id", "workout_date"]
    joined = forecast_demand(daily_counts, cutoff).join(daily_counts, join_keys, "left")
    return joined.select(
        *join_keys,
        F.zeroifnull("workouts").alias("actual_workouts"),
        "baseline",
        "forecast"
    )


def _estimate_seasonal_lifts(history: DataFrame) -> DataFrame:
    """Return a single row with an array of seasonal lifts, one per forecast week."""
    days_since_anniversary = (
        F.pmod(F.col("day") - 1 + _YEAR_LAG_DAYS // 2, _YEAR_LAG_DAYS)
        - _YEAR_LAG_DAYS // 2
    )
    prior_years = history.filter(F.col("day") <= -_YEAR_LAG_DAYS // 2).withColumn(
        "week", F.floor(days_since_anniversary / 7)
    )
    # Decay older years exponentially so that the chain's early growth isn't mistaken for seasonality.
    years_back = F.round(-F.col("day") / _YEAR_LAG_DAYS)
    weighted = prior_years.withColumn(
        "workouts", F.col("workouts") * F.pow(0.5, years_back - 1)
    )
    level = (
        _sum_workouts_if(F.col("week").between(-FORECAST_WEEKS, -1)) / FORECAST_WEEKS
    )
    lifts = (
        (_sum_workouts_if(F.col("week") == week) + _SEASON_PRIOR)
        / (level + _SEASON_PRIOR)
        for week in range(FORECAST_WEEKS)
    )
    clipped_lifts = (
        F.least(F.greatest(lift, F.lit(1 / _MAX_LIFT)), F.lit(_MAX_LIFT))
        for lift in lifts
    )
    return weighted.select(
        F.array(*(F.when(level > 0, lift).otherwise(1.0) for lift in clipped_lifts))
    )


def _sum_workouts_if(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("workouts"))))
