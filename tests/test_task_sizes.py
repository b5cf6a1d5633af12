"""Task count scales with input size, keeping rows per task bounded without changing results."""

from datetime import date, timedelta

import pytest

from clubledger.analytics import jobs as analytics
from clubledger.operators import partitions
from tests.scale import recording_events
from tests.support import to_sorted_lines, with_sequential_ids, make_user, write_tables

ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def club_dir(tmp_path_factory) -> str:
    """Write 400 users, each with 20 workouts and one subscription spanning about 50 months."""
    user_ids, base_date = range(400), date(2024, 5, 6)
    subscriptions = [
        (id_, "Pro", "2021-01-01", base_date + timedelta(days=100 + id_), "30")
        for id_ in user_ids
    ]
    workout_dates = [base_date + timedelta(days=3 * visit) for visit in range(20)]
    return write_tables(
        tmp_path_factory.mktemp("club"),
        gym_users=[make_user(id_) for id_ in user_ids],
        gym_subscriptions=with_sequential_ids(subscriptions),
        gym_workouts=with_sequential_ids(
            (id_, day, "10:00:00", "Yoga") for id_ in user_ids for day in workout_dates
        ),
    )


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory) -> str:
    """Write 3,000 users with short histories, so even one row per user exceeds the per-task row limit."""
    user_ids = range(3000)
    subscriptions = [(id_, "Pro", "2024-08-01", "2024-11-30", "30") for id_ in user_ids]
    subscriptions += [
        (id_, "Pro", start, None, "35")
        for id_ in user_ids
        if id_ % 10
        for start in ("2024-12-01", "2025-01-01")
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        gym_users=[make_user(id_) for id_ in user_ids],
        gym_subscriptions=with_sequential_ids(subscriptions),
    )


@pytest.fixture
def assert_small_tasks(spark, club_dir, tmp_path, monkeypatch):
    def check_task_sizes(job, data_dir: str = club_dir) -> None:
        expected = sorted(job(spark, data_dir).collect(), key=str)
        monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
        with recording_events(spark, tmp_path / "log") as events:
            assert (
                expected and sorted(job(spark, data_dir).collect(), key=str) == expected
            )
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        assert (
            max(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
                for metrics in task_metrics
            )
            < 4 * ROWS_PER_TASK
        )

    return check_task_sizes


def test_class_demand_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks(analytics.class_demand_by_hour)


def test_class_demand_counts_distinct_users_and_days_across_years(spark, tmp_path):
    mondays = [date(1968, 1, 1) + timedelta(weeks=week) for week in range(200)]
    workouts = with_sequential_ids(
        (id_, day, "10:00:00", "Yoga") for id_ in (1, 1, 2, None) for day in mondays
    )
    data_dir = write_tables(
        tmp_path, gym_users=[make_user(1), make_user(2)], gym_workouts=workouts
    )
    assert to_sorted_lines(analytics.class_demand_by_hour(spark, data_dir)) == [
        "- 1 10 yoga 200 0 200",
        "1 1 10 yoga 600 2 200",
    ]


def test_active_users_rollup_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks(analytics.active_users_rollup)
