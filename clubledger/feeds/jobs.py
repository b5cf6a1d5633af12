"""Jobs that apply the change feeds in a data directory to the tables in an output directory.

The first run on an output directory seeds the tables from the initial load. Later runs are incremental.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubledger.config import FEED_SNAPSHOT_DATE, SNAPSHOT_DATE
from clubledger.feeds.billing import (
    ChurnReportTable,
    MembershipTable,
    SubscriptionTable,
)
from clubledger.feeds.branches import build_branch_history, count_checkins_by_branch
from clubledger.feeds.checkins import MonthlyActivityTable, StoredWorkouts
from clubledger.feeds.users import UserTable, with_merge_action
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import TableStore


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert CRM changes into the user table, and return users with their merge action relative to the initial load."""
    inputs = InputReader(spark, data_dir)
    users = UserTable(TableStore(spark, output))
    users.seed(inputs.users)
    users.merge(inputs.table("user_changes"))
    return with_merge_action(users.read(), inputs.users)


def merge_subscriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the subscription table, keeping the latest change per bill."""
    inputs = InputReader(spark, data_dir)
    subscriptions = SubscriptionTable(TableStore(spark, output))
    subscriptions.seed(inputs.subscriptions)
    subscriptions.merge(inputs.table("subscription_changes"), inputs.users)
    return subscriptions.read()


def append_checkins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append deduplicated check-ins to the workout table, and return the new rows."""
    inputs = InputReader(spark, data_dir)
    workouts = StoredWorkouts(TableStore(spark, output))
    workouts.seed(inputs.workouts)
    return workouts.append(inputs.table("checkin_feed"), inputs.users)


def refresh_activity_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append check-ins, recompute only the affected months, and return the counts that changed."""
    inputs = InputReader(spark, data_dir)
    workouts = StoredWorkouts(TableStore(spark, output))
    activity = MonthlyActivityTable(workouts)
    workouts.seed(inputs.workouts)
    activity.seed()
    workouts.append(inputs.table("checkin_feed"), inputs.users)
    return activity.refresh()


def close_reporting_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = FEED_SNAPSHOT_DATE,
    loaded_snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Apply the billing feed to the membership table and republish churn as of a later snapshot."""
    inputs = InputReader(spark, data_dir)
    store = TableStore(spark, output)
    memberships = MembershipTable(store)
    report = ChurnReportTable(store)
    memberships.seed(inputs.subscriptions)
    if report.table.next_version() == 0:
        report.publish(memberships, inputs.users, loaded_snapshot)
    memberships.merge(inputs.table("subscription_changes"), inputs.users)
    report.publish(memberships, inputs.users, snapshot)
    return report.table.read()


def user_branch_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's branch history, so that historical reports stay correct after a branch change."""
    inputs = InputReader(spark, data_dir)
    history = build_branch_history(inputs.users, inputs.table("user_changes"))
    return TableStore(spark, output).write("user_branch_history", history)


def checkins_by_branch_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each check-in to the user's branch at check-in time, rather than the branch in the user table."""
    inputs = InputReader(spark, data_dir)
    return count_checkins_by_branch(
        inputs.table("checkin_feed"), inputs.users, inputs.table("user_changes")
    )
