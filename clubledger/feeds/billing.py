"""Apply the billing feed to the subscription table, the membership table and the churn report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.feeds.changes import Quarantine, with_null_version, get_latest_changes
from clubledger.operators.joins import null_safe_join
from clubledger.session import run_in_parallel
from clubledger.sources.merged import open_versioned_bills
from clubledger.sources.schemas import SUBSCRIPTIONS_SCHEMA, column_names
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable, key_bucket
from clubledger.warehouse import core, reporting, rules
from clubledger.warehouse.memberships import memberships_as_of, membership_totals

_CHANGE_FIELDS = (
    rules.FieldSpec("op", required=True, allowed=("insert", "update", "delete")),
    *rules.SUBSCRIPTION_FIELDS,
)
_MEMBERSHIP_KEYS = ["user_id", "plan"]


class SubscriptionTable:
    """Bills versioned by their latest change. Deletes leave a tombstone, so a stale update can't restore a bill."""

    def __init__(self, store: TableStore, table: VersionedTable | None = None):
        self.table = table or open_versioned_bills(store)
        self.quarantine = Quarantine(store, "subscription_changes", "change_id")

    def seed(self, subscriptions: DataFrame) -> None:
        """Write the initial bills if the table does not exist yet."""
        if self.table.next_version() == 0:
            self.table.replace(
                with_null_version(subscriptions).withColumn("deleted", F.lit(False))
            )

    def merge(
        self, changes: DataFrame, users: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Apply inserts, updates and deletes, quarantine invalid ones, and return the applied changes."""
        validated_changes = materialize(_validate_changes(changes, users))
        accepted_changes = validated_changes.filter(
            rules.is_clean(_CHANGE_FIELDS)
        ).withColumn("deleted", F.col("op") == "delete")

        def upsert_accepted_changes() -> DataFrame:
            existing_bills = self.table.read(
                version, self.table.partitions_of(accepted_changes)
            )
            latest_changes = materialize(
                get_latest_changes(
                    accepted_changes.select(*existing_bills.columns),
                    existing_bills,
                    "subscription_id",
                )
            )
            self.table.upsert(latest_changes, version)
            return latest_changes

        return run_in_parallel(
            users.sparkSession,
            upsert_accepted_changes,
            lambda: self.quarantine.add(validated_changes, _CHANGE_FIELDS),
        )[0]

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter(~F.col("deleted"))
            .select(*column_names(SUBSCRIPTIONS_SCHEMA))
        )


class MembershipTable:
    """Memberships and the bills they are derived from.

    Memberships are stored with their latest known end date, so changing the snapshot date requires no rewrite. Bills
    are stored twice, bucketed by subscription id and by user id, so a merge reads only the affected buckets.
    """

    def __init__(self, store: TableStore, name: str = "memberships"):
        schema = "user_id bigint, plan string, start_date date, end_date date, ltv decimal(20,2), bills bigint"
        user_bucket = key_bucket(store, "user_id")
        bill_bucket = key_bucket(store, "subscription_id")
        self.table = VersionedTable(store, name, schema, _MEMBERSHIP_KEYS, user_bucket)
        self.bills = SubscriptionTable(
            store, open_versioned_bills(store, f"{name}_bills", bill_bucket)
        )
        self._held = VersionedTable(
            store,
            f"_state/{name}",
            SUBSCRIPTIONS_SCHEMA,
            ["user_id", "subscription_id"],
            user_bucket,
        )

    def seed(self, subscriptions: DataFrame) -> None:
        """Write the initial bills and their memberships if they do not exist yet."""
        if self.table.next_version() == 0:
            run_in_parallel(
                subscriptions.sparkSession,
                lambda: self.bills.seed(subscriptions),
                lambda: self._held.replace(subscriptions, version=0),
            )
            self.table.replace(membership_totals(subscriptions))

    def merge(
        self, changes: DataFrame, users: DataFrame, version: int | None = None
    ) -> None:
        """Apply billing changes and recompute only the memberships matching a changed bill's old or new keys.

        The membership table is written last and determines the version, so an interrupted merge is replayed in full.
        """
        version = self.table.next_version() if version is None else version
        applied_changes = self.bills.merge(changes, users, version)
        new_bills, old_bills = (
            bills.filter(~F.col("deleted"))
            for bills in (applied_changes, applied_changes.select("replaces.*"))
        )
        affected_keys = (
            new_bills.select(*_MEMBERSHIP_KEYS)
            .union(old_bills.select(*_MEMBERSHIP_KEYS))
            .distinct()
        )
        affected_buckets, _ = run_in_parallel(
            users.sparkSession,
            lambda: self._held.partitions_of(affected_keys),
            lambda: self._held.upsert(new_bills, version, removed=old_bills),
        )
        totals = membership_totals(self._held.read(partitions=affected_buckets))
        self.table.upsert(
            null_safe_join(totals, affected_keys, _MEMBERSHIP_KEYS, "left_semi"),
            version,
            removed=affected_keys,
        )

    def read(self, snapshot: date) -> DataFrame:
        return memberships_as_of(self.table.read(), snapshot)


class ChurnReportTable:
    """The monthly churn report. Readers see the previous version until the new one is fully written."""

    def __init__(self, store: TableStore):
        schema = (
            "month date, branch_id bigint, plan string, active_memberships bigint, lost_memberships bigint, "
            "churn decimal(18,2)"
        )
        self.table = VersionedTable(store, "churn_monthly", schema)

    def publish(
        self, memberships: MembershipTable, users: DataFrame, snapshot: date
    ) -> None:
        inputs = (
            memberships.read(snapshot),
            users,
            core.calendar_months(memberships.bills.read(), snapshot),
        )
        self.table.replace(
            reporting.churn_monthly(
                core.opening_memberships(*inputs), core.lost_memberships(*inputs)
            )
        )


def _validate_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Validate changes against the staging rules. Deletes are exempt because they only need an id."""
    validated_changes = rules.validate_user_ids(
        rules.validate_typed_rows(changes, _CHANGE_FIELDS), users
    )
    is_not_delete = ~F.col("op").eqNullSafe("delete")
    violation_columns = [field.breach_column for field in _CHANGE_FIELDS]
    return validated_changes.withColumns(
        {column: F.when(is_not_delete, F.col(column)) for column in violation_columns}
    )
