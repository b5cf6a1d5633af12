"""Jobs that build a single warehouse dataset directly from a data directory.

To build several, use the layer builds in ``clubledger.plans.jobs``, which compute shared inputs only once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubledger.config import SNAPSHOT_DATE
from clubledger.operators.frames import union_by_name
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import TableStore
from clubledger.warehouse import staging
from clubledger.warehouse.datasets import derive_datasets
from clubledger.warehouse.reporting import sort_cohort_report


def stg_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate the user export; stage one row per user and quarantine the rest."""
    return staging.validate_users(InputReader(spark, data_dir).table("raw_users")).load(
        TableStore(spark, output)
    )


def stg_subscriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate the billing export; stage valid bills with surrogate keys and quarantine the rest."""
    return _load_staging_table(staging.SUBSCRIPTIONS, spark, data_dir, output)


def stg_workouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate the check-in export; stage valid workouts with surrogate keys and quarantine the rest."""
    return _load_staging_table(staging.WORKOUTS, spark, data_dir, output)


def load_staging_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage only exports with no invalid rows. Use this when partial loads are unacceptable."""
    return staging.load_all_or_nothing(
        InputReader(spark, data_dir).raw, TableStore(spark, output)
    )


def staging_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per export column to locate data quality issues in the source systems."""
    return union_by_name(
        export.violations()
        for export in staging.validate_exports(InputReader(spark, data_dir).raw)
    )


def staging_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rejected rows of all exports with their invalid column names, for correction upstream."""
    rejected_df = union_by_name(
        export.rejected()
        for export in staging.validate_exports(InputReader(spark, data_dir).raw)
    )
    return TableStore(spark, output).write("staging_quarantine", rejected_df)


def calendar_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the month dimension, which lets reports include months with no activity."""
    return _store("calendar_months", spark, data_dir, output, snapshot)


def core_memberships(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Aggregate bills and write one membership per user and plan, with its date range and lifetime value."""
    return _store("core_memberships", spark, data_dir, output, snapshot)


def core_active_memberships_monthly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write each month's opening membership counts, the denominator of monthly churn."""
    return _store("core_active_memberships_monthly", spark, data_dir, output, snapshot)


def core_lost_memberships_monthly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the number of memberships that ended in each month, per branch and plan."""
    return _store("core_lost_memberships_monthly", spark, data_dir, output, snapshot)


def core_active_memberships_during_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the number of memberships active at any point in each month, i.e. members eligible to work out."""
    return _store(
        "core_active_memberships_during_month", spark, data_dir, output, snapshot
    )


def core_mau_monthly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write monthly active user (MAU) counts alongside active membership counts."""
    return _store("core_mau_monthly", spark, data_dir, output, snapshot)


def core_cohorts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's first month on each plan, which the cohort reports group by."""
    return _store("core_cohorts", spark, data_dir, output)


def core_activity_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write workout counts per user and month so that cohort reports avoid scanning every check-in."""
    return _store("core_activity_by_month", spark, data_dir, output)


def core_cohort_workouts_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write workout and active user counts per cohort and period (months since the cohort started)."""
    return _store("core_cohort_workouts_users", spark, data_dir, output)


def core_active_cohorts_monthly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write active membership counts per cohort and period."""
    return _store("core_active_cohorts_monthly", spark, data_dir, output, snapshot)


def rep_churn_monthly(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report the monthly membership churn rate per branch and plan."""
    return _derive_dataset("rep_churn_monthly", spark, data_dir, snapshot)


def rep_average_workouts_active_user(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report average workouts per active user by month, branch and plan."""
    return _derive_dataset(
        "rep_average_workouts_active_user", spark, data_dir, snapshot
    )


def rep_cohort_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's active months joined to their cohorts, for ad hoc slicing in retention charts."""
    return _store("rep_cohort_retention", spark, data_dir, output)


def rep_cohort_ltv_user(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write revenue, cumulative revenue and average revenue per paying user by cohort and period."""
    return sort_cohort_report(_store("rep_cohort_ltv_user", spark, data_dir, output))


def rep_cohort_churned_users(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report churned and active user counts per cohort and period."""
    return _derive_dataset("rep_cohort_churned_users", spark, data_dir, snapshot)


def rep_cohort_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average workouts per active user and per initial user by cohort and period."""
    return _derive_dataset("rep_cohort_engagement", spark, data_dir)


def _load_staging_table(
    table: staging.StagingTable, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    reader = InputReader(spark, data_dir)
    valid_user_ids = staging.accepted_user_ids(reader.table("raw_users"))
    return staging.validate_records(
        table, reader.table(table.raw_name), valid_user_ids
    ).load(TableStore(spark, output))


def _derive_dataset(
    name: str, spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    return derive_datasets([name], InputReader(spark, data_dir), snapshot)[0]


def _store(
    name: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    snapshot: date = SNAPSHOT_DATE,
) -> DataFrame:
    return TableStore(spark, output).write(
        name, _derive_dataset(name, spark, data_dir, snapshot)
    )
