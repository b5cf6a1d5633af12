"""Apply changes to the records of a persisted warehouse and rebuild all downstream tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.feeds.billing import SubscriptionTable
from clubledger.feeds.changes import Quarantine
from clubledger.feeds.checkins import new_workouts, with_month
from clubledger.feeds.users import UserTable
from clubledger.operators.frames import lookup_by_name, union_by_name
from clubledger.plans.layers import DERIVED_TABLES, Warehouse, build_manifest_row
from clubledger.session import run_in_parallel
from clubledger.sources.inputs import InputReader
from clubledger.sources.schemas import WORKOUTS_SCHEMA
from clubledger.sources.scratch import materialize
from clubledger.warehouse.datasets import (
    CORE_DATASETS,
    STAGING_TO_INPUT_TABLE,
    REPORT_DATASETS,
)


def restate(
    warehouse: Warehouse,
    task_name: str,
    changed_tables: Sequence[str],
    apply_change: Callable[[], None],
) -> DataFrame:
    """Update ``changed_tables``, rebuild the core and reporting layers, and return before and after row counts.

    The initial counts are persisted, so a run that resumes an interrupted one reports the same result as an
    uninterrupted run. ``apply_change`` performs the update and must be idempotent.
    """
    dataset_names = [
        *changed_tables,
        *(dataset.name for dataset in (*CORE_DATASETS, *REPORT_DATASETS)),
    ]

    def build_manifest() -> DataFrame:
        return union_by_name(
            build_manifest_row(name, df)
            for name, df in warehouse.read_all(dataset_names).items()
        )

    progress_path = warehouse.store.root / "_progress" / f"{task_name}.json"
    counts_before = progress_path.read_json()
    if counts_before is None:
        counts_before = dict(
            build_manifest().select("table_name", "row_count").collect()
        )
        progress_path.write_json(counts_before)
    warehouse.mark_unfinished()
    apply_change()
    warehouse.build(DERIVED_TABLES)
    manifest_after_df = materialize(build_manifest())
    progress_path.write_json(None)
    return manifest_after_df.select(
        F.coalesce(
            lookup_by_name("table_name", STAGING_TO_INPUT_TABLE), "table_name"
        ).alias("table_name"),
        lookup_by_name("table_name", counts_before).cast("bigint").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        "control_total",
    )


def apply_feeds(warehouse: Warehouse, feeds: InputReader) -> None:
    """Merge the three feeds into the staging tables, users first so that records referencing new users can load.

    The warehouse's feed state store holds the quarantined rows and the change metadata used to handle late or
    duplicate changes safely.
    """
    store = warehouse.store
    state_store = warehouse.feed_store()
    user_table = UserTable(state_store)
    subscription_table = SubscriptionTable(state_store)
    for target, name in (
        (user_table, "stg_users"),
        (subscription_table, "stg_subscriptions"),
    ):
        if not target.table.next_version():
            target.seed(store.read(name))

    user_table.merge(feeds.table("user_changes"))
    users_df = store.write("stg_users", user_table.read())

    def merge_subscriptions() -> None:
        subscription_table.merge(feeds.table("subscription_changes"), users_df)
        store.save("stg_subscriptions", subscription_table.read())

    def append_workouts() -> None:
        existing_df = store.scan("stg_workouts", WORKOUTS_SCHEMA)
        quarantine = Quarantine(state_store, "checkin_feed", "message_id")
        new_workouts_df, _ = new_workouts(
            feeds.table("checkin_feed"), with_month(existing_df), users_df, quarantine
        )
        store.append("stg_workouts", new_workouts_df)

    run_in_parallel(store.spark, merge_subscriptions, append_workouts)
