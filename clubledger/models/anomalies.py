"""Detect accounts with anomalous check-in or billing activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.dates import month_start
from clubledger.functions.text import hour_of_day
from clubledger.operators.frames import union_by_name
from clubledger.sources.scratch import materialize
from clubledger.warehouse.memberships import covers_day

# Maps each signal (an event count) to its exposure column, the denominator of its rate.
SIGNALS = {
    "same_day_checkins": "training_days",
    "same_hour_checkins": "workouts",
    "quiet_hour_checkins": "workouts",
    "checkins_before_signup": "workouts",
    "unbilled_checkins": "workouts",
    "same_month_bills": "billed_months",
    "refunds": "bills",
    "free_bills": "bills",
}
# An hour counts as quiet if it has less than this share of chain-wide check-ins.
QUIET_HOUR_SHARE = 0.005
_Z_SCORE_99 = 2.33


def score_accounts(
    workouts: DataFrame,
    subscriptions: DataFrame,
    users: DataFrame,
    threshold: float = 5.0,
) -> DataFrame:
    """Return each account's signals, anomaly ``score``, ``is_unusual`` flag and ``reasons``, highest-scoring first.

    Each signal's baseline rate is an unweighted mean over accounts, so a single high-volume account can't dominate
    it. An account's excess over the baseline is expressed as a z-score, scaled down if the signal is overdispersed.
    The account's score is the maximum across signals.
    """
    signals = materialize(compute_account_signals(workouts, subscriptions, users))
    rates = signals.select(
        *(
            F.zeroifnull(F.avg(F.try_divide(F.least(name, exposure), exposure))).alias(
                name
            )
            for name, exposure in SIGNALS.items()
        )
    ).first()
    z_scores = {
        name: _anscombe_z_score(F.col(name), rates[name] * F.col(exposure))
        for name, exposure in SIGNALS.items()
    }
    p99 = signals.select(
        *(
            F.percentile_approx(value, 0.99).alias(name)
            for name, value in z_scores.items()
        )
    ).first()
    findings = (
        F.struct(
            (value / max(1.0, (p99[name] or 0) / _Z_SCORE_99)).alias("score"),
            F.lit(name).alias("signal"),
        )
        for name, value in z_scores.items()
    )
    ranked = signals.withColumn("findings", F.sort_array(F.array(*findings), asc=False))
    score = F.col("findings")[0]["score"]
    return ranked.select(
        *signals.columns,
        F.round(F.greatest(score, F.lit(0)), 3).alias("score"),
        (score >= threshold).alias("is_unusual"),
        F.filter("findings", lambda finding: finding["score"] >= threshold)[
            "signal"
        ].alias("reasons"),
    )


def compute_account_signals(
    workouts: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per user with the event and exposure counts in :data:`SIGNALS`."""
    with_hour = workouts.withColumn("hour", hour_of_day(F.col("workout_time")))
    per_hour = dict(with_hour.groupBy("hour").count().collect())
    quiet_hours = [
        hour
        for hour in range(24)
        if per_hour.get(hour, 0) < QUIET_HOUR_SHARE * sum(per_hour.values())
    ]
    daily_checkins = with_hour.groupBy("user_id", "workout_date").agg(
        F.count("*").alias("checkins"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, zeroifnull(hour))"))).alias("hours"),
        F.count_if(F.col("hour").isin(quiet_hours)).alias("quiet"),
    )
    billing = subscriptions.groupBy("user_id").agg(
        F.count("*").alias("bills"),
        F.count_distinct(month_start("start_date")).alias("billed_months"),
        F.count_if(F.col("price") < 0).alias("refunds"),
        F.count_if(F.col("price") == 0).alias("free_bills"),
    )
    accounts = users.select("user_id", "branch_id", "signup_date").join(
        billing, "user_id", "left"
    )
    checkins = F.col("checkins")
    is_paid = F.col("workout_date") <= F.col("paid_until")
    return (
        accounts.join(
            _with_paid_until(daily_checkins, subscriptions), "user_id", "left"
        )
        .groupBy(
            "user_id", "branch_id", "bills", "billed_months", "refunds", "free_bills"
        )
        .agg(
            F.sum(checkins).alias("workouts"),
            F.count(checkins).alias("training_days"),
            F.sum(F.col("hours") - 1).alias("same_day_checkins"),
            F.sum(checkins - F.col("hours")).alias("same_hour_checkins"),
            F.sum("quiet").alias("quiet_hour_checkins"),
            F.sum(F.when(F.col("workout_date") < F.col("signup_date"), checkins)).alias(
                "checkins_before_signup"
            ),
            F.sum(F.when(is_paid, 0).otherwise(checkins)).alias("unbilled_checkins"),
            (F.col("bills") - F.col("billed_months")).alias("same_month_bills"),
        )
        .select(
            "user_id",
            "branch_id",
            "workouts",
            "training_days",
            "bills",
            "billed_months",
            *SIGNALS,
        )
        .fillna(0)
    )


def _with_paid_until(daily_checkins: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``paid_until``, the last date covered by the user's bills as of each workout date."""
    bill_starts = (
        subscriptions.filter(covers_day("start_date"))
        .groupBy("user_id", F.col("start_date").alias("workout_date"))
        .agg(F.max(F.coalesce("end_date", F.lit(date.max))).alias("paid_until"))
    )
    # The union has at most two rows per user and day, and the default RANGE window frame includes both.
    running_max = F.max("paid_until").over(
        Window.partitionBy("user_id").orderBy("workout_date")
    )
    return (
        union_by_name([daily_checkins, bill_starts])
        .withColumn("paid_until", running_max)
        .filter(F.col("checkins").isNotNull())
    )


def _anscombe_z_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of an observed count against its expected value, using the Anscombe transform."""
    return 2 * (F.sqrt(observed + 3 / 8) - F.sqrt(expected + 3 / 8))
