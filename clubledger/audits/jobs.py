"""Jobs that audit the typed user, subscription and workout tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubledger.audits import billing, deliveries, reconciliation, records
from clubledger.audits.constraints import build_constraint_report
from clubledger.config import SNAPSHOT_DATE
from clubledger.operators.frames import union_by_name
from clubledger.sources.inputs import InputReader
from clubledger.warehouse import rules
from clubledger.warehouse.datasets import derive_datasets


def audit_overlapping_plans(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find users with concurrent plans, who are counted more than once in the reports."""
    return billing.find_overlapping_plans(
        InputReader(spark, data_dir).subscriptions, snapshot
    )


def audit_unpaid_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unpaid workouts, which indicate lost revenue or missing bills."""
    inputs = InputReader(spark, data_dir)
    return billing.find_unpaid_workouts(inputs.workouts, inputs.subscriptions)


def audit_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bills and workouts, which inflate revenue and engagement."""
    inputs = InputReader(spark, data_dir)
    duplicate_bills = records.find_duplicate_rows(
        "gym_subscriptions", inputs.subscriptions, "subscription_id"
    )
    return duplicate_bills.unionByName(
        records.find_duplicate_rows("gym_workouts", inputs.workouts, "workout_id")
    )


def audit_loaded_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the typed tables still satisfy every staging rule after a merge or an external load."""
    inputs = InputReader(spark, data_dir)
    table_specs = [
        ("gym_users", inputs.users, "user_id", rules.USER_FIELDS),
        (
            "gym_subscriptions",
            inputs.subscriptions,
            "subscription_id",
            rules.SUBSCRIPTION_FIELDS,
            inputs.users,
        ),
        (
            "gym_workouts",
            inputs.workouts,
            "workout_id",
            rules.WORKOUT_FIELDS,
            inputs.users,
        ),
    ]
    return union_by_name(build_constraint_report(*spec) for spec in table_specs)


def audit_checkin_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily late arrivals, redeliveries and bad timestamps, to show how far back metrics may change."""
    return deliveries.compute_delivery_metrics(
        InputReader(spark, data_dir).table("checkin_feed")
    )


def reconcile_layers(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Reconcile monthly totals between staging and the reports, to show what the reports drop or double-count."""
    inputs = InputReader(spark, data_dir)
    report_names = (
        "rep_average_workouts_active_user",
        "rep_cohort_engagement",
        "rep_cohort_ltv_user",
    )
    return reconciliation.reconcile_monthly_totals(
        inputs.workouts,
        inputs.subscriptions,
        *derive_datasets(report_names, inputs, snapshot)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that belong to the same person, so that repeat registrations aren't counted as new members."""
    return records.find_linked_accounts(InputReader(spark, data_dir).users)
