"""Storage layout of the feed-maintained users, subscriptions and workouts tables, so that any job can read them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.sources.paths import SharedPath
from clubledger.sources.schemas import (
    CHANGE_METADATA_SCHEMA,
    INPUT_TABLES,
    SUBSCRIPTIONS_SCHEMA,
    USERS_SCHEMA,
    column_names,
)
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable

# Maps each typed input table to the name under which the feeds store it.
INPUT_TO_MERGED_TABLE = {
    "gym_users": "users",
    "gym_subscriptions": "subscriptions",
    "gym_workouts": "workouts",
}


def open_versioned_users(store: TableStore) -> VersionedTable:
    return VersionedTable(
        store,
        INPUT_TO_MERGED_TABLE["gym_users"],
        f"{USERS_SCHEMA}, {CHANGE_METADATA_SCHEMA}",
        ["user_id"],
    )


def open_versioned_bills(
    store: TableStore,
    name: str = INPUT_TO_MERGED_TABLE["gym_subscriptions"],
    partition_expr: Column | None = None,
) -> VersionedTable:
    schema = f"{SUBSCRIPTIONS_SCHEMA}, {CHANGE_METADATA_SCHEMA}, deleted boolean"
    return VersionedTable(store, name, schema, ["subscription_id"], partition_expr)


def seed_marker_path(store: TableStore, name: str) -> SharedPath:
    """Return the path marking an append-only table as seeded. A failed append can remove Spark's own marker."""
    return store.root / "_progress" / f"{name}.seeded.json"


def read_merged(store: TableStore, name: str) -> DataFrame | None:
    """Return the current rows of a feed-maintained typed table, or None if the store doesn't have it."""
    if (
        name == "gym_users"
        and (user_table := open_versioned_users(store)).next_version()
    ):
        df = user_table.read()
    elif (
        name == "gym_subscriptions"
        and (subscription_table := open_versioned_bills(store)).next_version()
    ):
        df = subscription_table.read().filter(~F.col("deleted"))
    elif (
        name == "gym_workouts"
        and seed_marker_path(store, INPUT_TO_MERGED_TABLE[name]).read_json()
    ):
        df = store.scan(INPUT_TO_MERGED_TABLE[name], INPUT_TABLES[name])
    else:
        return None
    return df.select(*column_names(INPUT_TABLES[name]))
