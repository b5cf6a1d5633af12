"""Shared change feed helpers for quarantining invalid rows and last-write-wins conflict resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.operators.frames import latest_per_key
from clubledger.operators.joins import hint_shuffle_if_large
from clubledger.sources.schemas import INPUT_TABLES
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable
from clubledger.warehouse import rules

# Changes are ordered by source timestamp, with the change id as the tiebreaker.
VERSION_COLUMNS = ["changed_at", "change_id"]


class Quarantine:
    """A feed's rejected rows and the columns that failed validation, deduplicated across redeliveries."""

    def __init__(self, store: TableStore, feed_name: str, key: str):
        self.table = VersionedTable(
            store,
            f"quarantine/{feed_name}",
            f"{INPUT_TABLES[feed_name]}, bad_columns array<string>",
            [key],
        )

    def add(self, validated_rows: DataFrame, fields: Sequence[rules.FieldSpec]) -> None:
        """Upsert the rows that failed validation into the quarantine table."""
        rejected_rows = validated_rows.filter(~rules.is_clean(fields)).distinct()
        self.table.upsert(
            rejected_rows.withColumn(
                "bad_columns", rules.rule_violations(fields)["column_name"]
            )
        )


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to initially loaded rows, so that any change supersedes them."""
    return df.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def get_latest_changes(changes: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key's latest change if it is newer than the target row, with that row in the ``replaces`` struct.

    The target is semi-joined to the changed keys first, so it isn't shuffled when the keys can be broadcast.
    """
    matched_rows = target.join(
        hint_shuffle_if_large(changes.select(key).distinct()), key, "left_semi"
    )
    existing_rows = matched_rows.select(
        key, F.struct(*target.columns).alias("replaces")
    )
    is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
        *(f"replaces.{column}" for column in VERSION_COLUMNS)
    )
    return (
        latest_per_key(changes, [key], VERSION_COLUMNS)
        .join(hint_shuffle_if_large(existing_rows, "merge"), key, "left")
        .filter(is_newer)
    )
