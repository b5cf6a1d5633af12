"""Jobs that each run one analysis on the typed users, subscriptions and workouts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubledger.analytics import (
    churn,
    cohorts,
    dashboard,
    engagement,
    lifecycle,
    members,
    revenue,
    star_schema,
)
from clubledger.config import SNAPSHOT_DATE
from clubledger.functions.dates import month_end
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import TableStore


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build a chart-ready retention matrix with the percentage of each cohort that works out in each month."""
    reader = InputReader(spark, data_dir)
    return cohorts.compute_retention_matrix(
        reader.subscriptions, reader.workouts, reader.users, snapshot
    )


def cohort_ltv_curve(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute cumulative revenue per acquired user, for comparison with acquisition cost."""
    reader = InputReader(spark, data_dir)
    return cohorts.compute_lifetime_value_curve(
        reader.subscriptions, reader.users, snapshot
    )


def cohort_churn_rate(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute churn by months since joining, to show at what tenure members leave."""
    reader = InputReader(spark, data_dir)
    return cohorts.compute_churn_rate(reader.subscriptions, reader.users, snapshot)


def monthly_kpi_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Export all monthly KPIs as one table that a dashboard can read without joins."""
    reader = InputReader(spark, data_dir)
    kpis = dashboard.compute_monthly_kpis(
        reader.subscriptions, reader.workouts, reader.users, snapshot
    )
    return TableStore(spark, output).write("monthly_kpi_dashboard", kpis)


def membership_roll_forward(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Break down the monthly change in membership count into joined and lost memberships."""
    reader = InputReader(spark, data_dir)
    return churn.membership_roll_forward(reader.subscriptions, reader.users, snapshot)


def churn_by_demographics(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute monthly churn by gender and age group with subtotals, to identify high-churn segments."""
    reader = InputReader(spark, data_dir)
    return churn.compute_churn_by_demographics(
        reader.subscriptions, reader.users, snapshot
    )


def churn_by_engagement(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute monthly churn by the previous month's workout count, a leading indicator of churn."""
    reader = InputReader(spark, data_dir)
    return churn.compute_churn_by_engagement(
        reader.subscriptions, reader.workouts, reader.users, snapshot
    )


def churn_net_of_switches(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Separate member exits from plan switches, which the standard churn report also counts as lost."""
    reader = InputReader(spark, data_dir)
    return churn.compute_churn_net_of_switches(
        reader.subscriptions, reader.users, snapshot
    )


def churn_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    months: int = 12,
) -> DataFrame:
    """Backfill churn as of the snapshot date and the preceding month ends, to trace restatements."""
    snapshots = [
        snapshot,
        *(month_end(snapshot, -offset) for offset in range(1, months)),
    ]
    return churn.backfill_churn_snapshots(
        InputReader(spark, data_dir).subscriptions, snapshots, TableStore(spark, output)
    )


def membership_spells(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """List continuous paid periods (spells) per user and plan, preserving the gaps that core memberships ignore."""
    return lifecycle.build_membership_spells(
        InputReader(spark, data_dir).subscriptions, snapshot
    )


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades and downgrades and sum the resulting price changes."""
    return lifecycle.compute_plan_transitions(
        InputReader(spark, data_dir).subscriptions
    )


def winback_rates(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report how many lapsed members return and how soon, to help time win-back offers."""
    reader = InputReader(spark, data_dir)
    return lifecycle.compute_winback_rates(reader.subscriptions, reader.users, snapshot)


def membership_survival(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate membership survival, treating open memberships as censored to avoid understating duration."""
    reader = InputReader(spark, data_dir)
    return lifecycle.compute_membership_survival(
        reader.subscriptions, reader.users, snapshot
    )


def revenue_bridge_monthly(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Break down the monthly revenue change into new, returning, expansion, contraction and lost revenue."""
    reader = InputReader(spark, data_dir)
    return revenue.compute_revenue_bridge(reader.subscriptions, reader.users, snapshot)


def revenue_retention_yearly(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute 12-month net and gross revenue retention, to show the revenue trend excluding new users."""
    reader = InputReader(spark, data_dir)
    return revenue.compute_revenue_retention(
        reader.subscriptions, reader.users, snapshot
    )


def revenue_recognition_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report earned revenue alongside billed revenue, so that annual bills don't distort a single month."""
    reader = InputReader(spark, data_dir)
    return revenue.compute_revenue_recognition(reader.subscriptions, reader.users)


def active_users_rollup(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count monthly active users at chain, branch and plan level. Summing the detailed report would overcount."""
    reader = InputReader(spark, data_dir)
    return engagement.compute_active_users_rollup(
        reader.workouts, reader.subscriptions, reader.users, snapshot
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 30-day active users per branch, to track attendance between month ends."""
    reader = InputReader(spark, data_dir)
    return engagement.compute_rolling_active_users(reader.workouts, reader.users)


def activity_growth_accounting(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Break down attendance growth into new, retained, resurrected and lapsed users."""
    reader = InputReader(spark, data_dir)
    return engagement.compute_growth_accounting(reader.workouts, reader.users, snapshot)


def class_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand for each class by branch, weekday and hour, for timetable planning."""
    reader = InputReader(spark, data_dir)
    return engagement.compute_class_demand_by_hour(reader.workouts, reader.users)


def signup_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signup drop-off at each funnel stage: subscription, activation and retention."""
    reader = InputReader(spark, data_dir)
    return engagement.compute_activation_funnel(
        reader.users, reader.subscriptions, reader.workouts
    )


def workout_streaks(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each user's longest and current weekly workout streak, as a measure of consistency."""
    return members.compute_workout_streaks(
        InputReader(spark, data_dir).workouts, snapshot
    )


def top_users_by_branch(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Build a monthly leaderboard of the most active users per branch."""
    reader = InputReader(spark, data_dir)
    return members.get_top_users_by_branch(reader.workouts, reader.users, top_n)


def user_lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per user, for CRM segmentation and support."""
    reader = InputReader(spark, data_dir)
    return members.build_lifetime_profile(
        reader.users, reader.subscriptions, reader.workouts
    )


def dormant_memberships(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = SNAPSHOT_DATE,
    idle_days: int = 30,
) -> DataFrame:
    """List inactive paying members, so that they can be contacted before they cancel."""
    reader = InputReader(spark, data_dir)
    return members.find_dormant_memberships(
        reader.subscriptions, reader.workouts, reader.users, snapshot, idle_days
    )


def export_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Export a user-month fact table with its user and month dimensions, for ad hoc aggregation in BI tools."""
    reader = InputReader(spark, data_dir)
    store = TableStore(spark, output)
    return star_schema.export_star_schema(
        reader.subscriptions, reader.workouts, reader.users, snapshot, store
    )
