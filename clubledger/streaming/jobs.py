"""Jobs that read tables in a data directory as file streams, process all available files, and stop.

Rerun a job with the same output directory to process only the files that have arrived since its last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubledger.config import FEED_SNAPSHOT_DATE, SNAPSHOT_DATE
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import TableStore
from clubledger.streaming.alerts import InactivityAlerts
from clubledger.streaming.counts import (
    HourlyCheckins,
    MonthlyActiveUsers,
    MonthlyActivity,
)
from clubledger.streaming.memberships import MembershipUpdates
from clubledger.streaming.renewals import RenewalActivation
from clubledger.streaming.staging import CsvWorkoutStaging, WorkoutStaging
from clubledger.streaming.visits import VisitSessions

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


def stream_stage_workouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate raw check-in files on arrival, and report daily staged counts and the rejected row count."""
    reader = InputReader(spark, data_dir)
    store = TableStore(spark, output_dir)
    raw_users = reader.table("raw_users")
    if (csv_paths := reader.csv_arrivals("raw_workouts", files_per_batch)) is not None:
        return CsvWorkoutStaging(store, raw_users).catch_up(csv_paths)
    return WorkoutStaging(store, raw_users).catch_up(
        reader.stream("raw_workouts", files_per_batch)
    )


def stream_activity_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally count door check-ins per user and month, for metrics needed before the next full rebuild."""
    feed = InputReader(spark, data_dir).stream("checkin_feed", files_per_batch)
    return MonthlyActivity(TableStore(spark, output_dir)).catch_up(feed)


def stream_mau_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain exact counts of monthly active members and their workouts per branch and plan."""
    reader = InputReader(spark, data_dir)
    fingerprint = reader.fingerprint("gym_subscriptions", "gym_users")
    stream = MonthlyActiveUsers(
        TableStore(spark, output_dir),
        reader.subscriptions,
        reader.users,
        snapshot,
        fingerprint,
    )
    return stream.catch_up(reader.stream("gym_workouts", files_per_batch))


def stream_memberships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: date = FEED_SNAPSHOT_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update memberships and their lifetime value from new, corrected and voided bills."""
    reader = InputReader(spark, data_dir)
    fingerprint = reader.fingerprint("gym_users")
    stream = MembershipUpdates(
        TableStore(spark, output_dir),
        reader.subscriptions,
        reader.users,
        snapshot,
        fingerprint,
    )
    return stream.catch_up(reader.stream("subscription_changes", files_per_batch))


def stream_hourly_checkins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track hourly traffic per branch, counting late messages separately to reveal lagging door readers."""
    reader = InputReader(spark, data_dir)
    stream = HourlyCheckins(
        TableStore(spark, output_dir), reader.users, reader.fingerprint("gym_users")
    )
    return stream.catch_up(reader.stream("checkin_feed", files_per_batch))


def stream_visit_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionise check-ins into visits, so that a repeat scan or a second class isn't counted as another visit."""
    feed = InputReader(spark, data_dir).stream("checkin_feed", files_per_batch)
    return VisitSessions(TableStore(spark, output_dir)).catch_up(feed)


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track users who went 30 days without a workout, and the date they returned."""
    workouts = InputReader(spark, data_dir).stream("gym_workouts", files_per_batch)
    return InactivityAlerts(TableStore(spark, output_dir), snapshot).catch_up(workouts)


def stream_renewal_activation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report whether the user checked in within a week of each new bill, to identify unused renewals."""
    reader = InputReader(spark, data_dir)
    changes = reader.stream("subscription_changes", files_per_batch)
    feed = reader.stream("checkin_feed", files_per_batch)
    return RenewalActivation(TableStore(spark, output_dir)).catch_up(changes, feed)
