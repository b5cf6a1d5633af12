"""Feed merges produce the same tables regardless of batching, replays or interruptions."""

import pytest

from clubledger.analytics.jobs import user_lifetime_profile
from clubledger.config import FEED_SNAPSHOT_DATE
from clubledger.definitions import (
    MERGED_FEED_SOURCES,
    MERGED_BILLING_SOURCES,
    definition,
)
from clubledger.feeds import jobs
from clubledger.feeds.billing import ChurnReportTable, SubscriptionTable
from clubledger.feeds.checkins import MonthlyActivityTable, StoredWorkouts
from clubledger.feeds.users import UserTable
from clubledger.plans.jobs import build_core_layer
from clubledger.sources.store import TableStore
from clubledger.warehouse.core import activity_by_month
from tests.awkward import generate_edge_case_tables
from tests.faults import failing
from tests.support import (
    to_sorted_lines,
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    make_user,
    write_tables,
)

CHURN_REPORT_SQL = definition(
    "rep_churn_monthly", FEED_SNAPSHOT_DATE, **MERGED_BILLING_SOURCES
)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (jobs.upsert_users, "user_changes"),
        (jobs.merge_subscriptions, "subscription_changes"),
    ],
)
def test_overlapping_out_of_order_batches_match_full_merge(spark, tmp_path, job, feed):
    tables = generate_edge_case_tables(seed=2)
    output_dir = str(tmp_path / "stored")
    full_data_dir = write_tables(tmp_path / "whole", **tables)
    expected_sql = definition(job.__name__)
    for batch_id, batch in enumerate([tables[feed][60:], tables[feed][:90]]):
        merged_df = job(
            spark,
            write_tables(tmp_path / str(batch_id), **{**tables, feed: batch}),
            output_dir,
        )
    assert_matches_sql(merged_df, expected_sql, full_data_dir)
    assert_matches_sql(
        job(spark, full_data_dir, output_dir), expected_sql, full_data_dir
    )


def test_invalid_changes_are_quarantined_once_with_bad_columns(spark, tmp_path):
    # Synthetic changes: a name that is too long with no branch, and an unknown plan for an unknown user.
    invalid_user = (
        1,
        "2025-03-01 10:00:00",
        1,
        "x" * 101,
        None,
        "2021-01-01",
        None,
        "Other",
        "55+",
    )
    invalid_subscription = (
        1,
        "2025-03-01 10:00:00",
        "insert",
        1,
        99,
        "Gold",
        "2025-03-01",
        None,
        "5",
    )
    key_only_delete = (
        2,
        "2025-03-01 10:00:00",
        "delete",
        1,
        None,
        None,
        None,
        None,
        None,
    )
    data_dir = write_tables(
        tmp_path / "data",
        gym_users=[make_user(1)],
        user_changes=[invalid_user] * 2,
        subscription_changes=[invalid_subscription, key_only_delete],
    )
    store = TableStore(spark, str(tmp_path / "stored"))
    for job in (jobs.upsert_users, jobs.upsert_users, jobs.merge_subscriptions):
        job(spark, data_dir, store.root.uri)
    assert to_sorted_lines(
        UserTable(store).quarantine.table.read().select("bad_columns")
    ) == ["['name', 'branch_id']"]
    assert to_sorted_lines(
        SubscriptionTable(store).quarantine.table.read().select("bad_columns")
    ) == ["['user_id', 'plan']"]


def test_append_checkins_is_idempotent_and_assigns_higher_ids(
    spark, awkward_dir, tmp_path, as_if_large
):
    appended_df = jobs.append_checkins(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        appended_df.drop("workout_id"), definition("new_workouts"), awkward_dir
    )
    assert jobs.append_checkins(spark, awkward_dir, str(tmp_path)).isEmpty()

    new_ids = sorted(row.workout_id for row in appended_df.collect())
    all_ids = sorted(
        row.workout_id
        for row in StoredWorkouts(TableStore(spark, str(tmp_path))).read().collect()
    )
    assert all_ids[-len(new_ids) :] == new_ids
    assert (
        len(set(all_ids))
        == len(all_ids)
        == len(generate_edge_case_tables(seed=1)["gym_workouts"]) + len(new_ids)
    )


def test_appended_rows_are_preserved_when_success_marker_is_missing(spark, tmp_path):
    output_dir = tmp_path / "stored"
    for day in (1, 2):
        feed = [(day, None, f"2025-03-0{day} 07:00:00", "2025-03-03 07:00:00", None)]
        jobs.append_checkins(
            spark, write_tables(tmp_path / str(day), checkin_feed=feed), str(output_dir)
        )
        (output_dir / StoredWorkouts.name / "_SUCCESS").unlink()
    stored_df = StoredWorkouts(TableStore(spark, str(output_dir))).read()
    assert to_sorted_lines(stored_df.select("workout_id", "workout_date")) == [
        "1 2025-03-01",
        "2 2025-03-02",
    ]


def test_downstream_jobs_read_merged_feed_tables(spark, awkward_dir, tmp_path):
    for job in (jobs.upsert_users, jobs.merge_subscriptions, jobs.append_checkins):
        job(spark, awkward_dir, str(tmp_path))
    # Each job validated its rows against the originally loaded users, so substitute the merged users last.
    merged_sources = dict(reversed(MERGED_FEED_SOURCES.items()))
    for job, name in (
        (build_core_layer, "core_manifest"),
        (user_lifetime_profile, "user_lifetime_profile"),
    ):
        assert_matches_sql(
            job(spark, str(tmp_path)), definition(name, **merged_sources), awkward_dir
        )


def test_checkins_with_reset_clock_are_grouped_by_event_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        checkin_feed=[(1, None, "0001-01-01 00:00:07", "2025-03-01 07:00:00", None)],
    )
    assert to_sorted_lines(jobs.refresh_activity_by_month(spark, data_dir)) == [
        "- 0001-01-01 0 1"
    ]


def test_interrupted_refresh_does_not_double_count_or_rewrite_other_partitions(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        gym_users=[make_user(1)],
        gym_workouts=[
            (1, 1, "2025-01-05", "07:00:00", "Yoga"),
            (2, 1, "2025-02-05", "07:00:00", "Yoga"),
        ],
        checkin_feed=[(1, 1, "2025-02-06 07:00:00", "2025-03-01 07:00:00", "Yoga")],
    )
    output_dir = tmp_path / "stored"
    activity = MonthlyActivityTable(StoredWorkouts(TableStore(spark, str(output_dir))))
    with failing(TableStore, "append"):
        jobs.refresh_activity_by_month(spark, data_dir, str(output_dir))
    files_before = list_parquet_files(output_dir / activity.name)
    with failing(TableStore, "replace_partitions", late=True):
        jobs.refresh_activity_by_month(spark, data_dir, str(output_dir))
    (output_dir / activity.name / "_SUCCESS").unlink()
    assert to_sorted_lines(
        jobs.refresh_activity_by_month(spark, data_dir, str(output_dir))
    ) == ["1 2025-02-01 1 2"]

    stored_df = activity.read().select("user_id", "activity_month", "workouts_done")
    assert to_sorted_lines(stored_df) == ["1 2025-01-01 1", "1 2025-02-01 2"]
    assert_same_rows(
        stored_df.collect(), activity_by_month(activity.workouts.read()).collect()
    )
    assert {
        file.parent.name
        for file in files_before ^ list_parquet_files(output_dir / activity.name)
    } == {"activity_month=2025-02-01"}
    assert activity.refresh().isEmpty()


def test_month_close_matches_full_rebuild(spark, small_dir):
    assert_matches_sql(
        jobs.close_reporting_month(spark, small_dir), CHURN_REPORT_SQL, small_dir
    )


def test_failed_month_close_preserves_previous_report_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    with failing(
        TableStore,
        "save",
        when=lambda store, name, *_: name == "memberships/0000000001",
    ):
        jobs.close_reporting_month(spark, awkward_dir, output_dir)
    published_df = ChurnReportTable(TableStore(spark, output_dir)).table.read()
    assert_matches_sql(published_df, definition("rep_churn_monthly"), awkward_dir)
    for _ in range(2):
        assert_matches_sql(
            jobs.close_reporting_month(spark, awkward_dir, output_dir),
            CHURN_REPORT_SQL,
            awkward_dir,
        )
