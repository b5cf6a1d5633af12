"""Apply the CRM feed to the user table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.feeds.changes import Quarantine, with_null_version, get_latest_changes
from clubledger.session import run_in_parallel
from clubledger.sources.merged import open_versioned_users
from clubledger.sources.schemas import USERS_SCHEMA, column_names
from clubledger.sources.store import TableStore
from clubledger.warehouse import rules


class UserTable:
    """Users versioned by their latest change, so that an older change can never overwrite a newer one."""

    def __init__(self, store: TableStore):
        self.table = open_versioned_users(store)
        self.quarantine = Quarantine(store, "user_changes", "change_id")

    def seed(self, users: DataFrame) -> None:
        """Write the initial users if the table does not exist yet."""
        if self.table.next_version() == 0:
            self.table.replace(with_null_version(users))

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes, each a full user record, and quarantine those that violate a staging rule."""
        validated_changes = rules.validate_typed_rows(changes, rules.USER_FIELDS)
        accepted_changes = validated_changes.filter(
            rules.is_clean(rules.USER_FIELDS)
        ).select(*self.table.columns)
        run_in_parallel(
            changes.sparkSession,
            lambda: self.table.upsert(
                get_latest_changes(accepted_changes, self.table.read(), "user_id")
            ),
            lambda: self.quarantine.add(validated_changes, rules.USER_FIELDS),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*column_names(USERS_SCHEMA))


def with_merge_action(merged_users: DataFrame, original_users: DataFrame) -> DataFrame:
    """Add an ``action`` column that labels each merged user as ``inserted``, ``updated`` or ``unchanged``."""
    record = F.struct(*original_users.columns)
    action = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("was") == record, "unchanged")
        .otherwise("updated")
    )
    joined_users = merged_users.join(
        original_users.select("user_id", record.alias("was")), "user_id", "left"
    )
    return joined_users.select(*merged_users.columns, action.alias("action"))
