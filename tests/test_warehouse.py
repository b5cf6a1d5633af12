"""Tests for staging, core and reporting business rules, using hand-calculated expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from clubledger.audits.jobs import audit_loaded_constraints
from clubledger.config import SNAPSHOT_DATE
from clubledger.definitions import definition
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import TableStore
from clubledger.warehouse import jobs, staging
from clubledger.warehouse.datasets import (
    CORE_DATASETS,
    DATASETS,
    STAGING_TO_INPUT_TABLE,
    REPORT_DATASETS,
)
from tests.support import (
    to_sorted_lines,
    assert_matches_sql,
    list_parquet_files,
    with_sequential_ids,
    make_user,
    write_tables,
)


@pytest.fixture
def gym(tmp_path):
    """Return a function that writes subscriptions and (user_id, date) workouts for users 1 to 3, all in branch 7."""

    def write_inputs(subscriptions, workouts=()):
        return write_tables(
            tmp_path,
            gym_users=[make_user(user_id, branch_id=7) for user_id in (1, 2, 3)],
            gym_subscriptions=with_sequential_ids(subscriptions),
            gym_workouts=with_sequential_ids(
                (*workout, "07:00:00", "Yoga") for workout in workouts
            ),
        )

    return write_inputs


def test_core_and_report_datasets_have_expected_column_types(spark, empty_dir):
    def read_dataset(name):
        if name in STAGING_TO_INPUT_TABLE:
            return InputReader(spark, empty_dir).table(STAGING_TO_INPUT_TABLE[name])
        return DATASETS[name].compute(read_dataset, SNAPSHOT_DATE)

    non_bigint_types = {
        **dict.fromkeys(
            ["month", "cohort", "activity_month", "start_date", "end_date"], "date"
        ),
        **dict.fromkeys(["plan", "month_name"], "string"),
        **dict.fromkeys(["year", "cohort_period"], "int"),
        "ltv": "decimal(20,2)",
        "total_revenue_period": "decimal(30,2)",
        "cumulative_cohort_revenue": "decimal(38,2)",
        "average_revenue_per_user": "decimal(38,0)",
    }
    for dataset in (*CORE_DATASETS, *REPORT_DATASETS):
        for column, dtype in read_dataset(dataset.name).dtypes:
            is_ratio = column.startswith(("avg_", "churn"))
            assert dtype == (
                "decimal(18,2)" if is_ratio else non_bigint_types.get(column, "bigint")
            ), (dataset.name, column)


def test_membership_end_date_is_null_when_after_snapshot(spark, gym):
    data_dir = gym(
        [
            (1, "Pro", "2024-01-01", "2024-01-31", "10"),
            (1, "Pro", "2024-06-01", None, "-4"),
            (2, "Pro", "2025-02-01", "2025-02-28", None),
            (3, "Pro", "2025-02-02", "2025-03-01", "5"),
        ]
    )
    assert to_sorted_lines(jobs.core_memberships(spark, data_dir)) == [
        "1 Pro 2024-01-01 2024-01-31 6.00",
        "2 Pro 2025-02-01 2025-02-28 -",
        "3 Pro 2025-02-02 - 5.00",
    ]
    assert "3 Pro 2025-02-02 2025-03-01 5.00" in to_sorted_lines(
        jobs.core_memberships(spark, data_dir, snapshot=date(2025, 3, 1))
    )


def test_calendar_extends_past_snapshot_and_pads_month_names(spark, gym):
    data_dir = gym([(1, "Pro", "2025-02-02", "2025-03-01", "5")])
    assert to_sorted_lines(jobs.calendar_months(spark, data_dir)) == [
        "2025-02-01 2025 February ",
        "2025-03-01 2025 March    ",
    ]


def test_first_of_month_start_is_included_in_cohort_but_not_opening_count(spark, gym):
    data_dir = gym(
        [
            (1, "Pro", "2024-01-01", "2024-02-01", "5"),
            (2, "Pro", "2024-01-02", "2024-01-31", "5"),
        ]
    )
    assert to_sorted_lines(jobs.core_active_memberships_monthly(spark, data_dir)) == [
        "2024-01-01 - - 0",
        "2024-02-01 7 Pro 1",
    ]
    assert to_sorted_lines(jobs.core_active_cohorts_monthly(spark, data_dir)) == [
        "2024-01-01 7 Pro 0 1",
        "2024-01-01 7 Pro 1 1",
    ]
    active_in_month_df = jobs.core_active_memberships_during_month(spark, data_dir)
    assert to_sorted_lines(active_in_month_df) == [
        "2024-01-01 7 Pro 2",
        "2024-02-01 7 Pro 1",
    ]


def test_churn_can_exceed_100_percent_and_excludes_plans_without_opening_count(
    spark, gym
):
    data_dir = gym(
        [
            (1, "Pro", "2024-01-15", "2024-02-14", "5"),
            (2, "Pro", "2024-02-03", "2024-02-09", "5"),
            (3, "Basic", "2024-02-03", "2024-02-09", "5"),
            (None, "Pro", "2024-01-15", "2024-02-14", "5"),
        ]
    )
    report_df = jobs.rep_churn_monthly(spark, data_dir)
    assert to_sorted_lines(report_df) == [
        "2024-01-01 - - 0 - -",
        "2024-02-01 - Pro 0 - -",
        "2024-02-01 7 Pro 1 2 200.00",
    ]
    assert [row.branch_id for row in report_df.collect()] == [None, 7, None]


def test_user_with_two_plans_is_counted_in_both_cohorts(spark, gym):
    data_dir = gym(
        [
            (1, "Basic", "2024-01-01", "2024-01-31", "10.50"),
            (1, "Pro", "2024-03-01", "2024-03-31", "30"),
        ],
        [(1, "2024-01-31"), (1, "2024-02-01"), (2, "2024-01-05"), (2, "2030-01-01")],
    )
    assert to_sorted_lines(jobs.rep_cohort_ltv_user(spark, data_dir)) == [
        "2024-01-01 7 Basic 0 10.50 1 10.50 11",
        "2024-01-01 7 Basic 2 30.00 1 40.50 30",
        "2024-03-01 7 Pro 0 30.00 1 30.00 30",
    ]
    assert to_sorted_lines(jobs.core_cohort_workouts_users(spark, data_dir)) == [
        "- - - - 2 1",
        "2024-01-01 Basic 7 0 1 1",
        "2024-01-01 Basic 7 1 1 1",
        "2024-03-01 Pro 7 -1 1 1",
        "2024-03-01 Pro 7 -2 1 1",
    ]
    assert to_sorted_lines(jobs.rep_average_workouts_active_user(spark, data_dir)) == [
        "2024-01-01 7 - 1 - -",
        "2024-01-01 7 Basic 1 1 1.00",
        "2024-02-01 7 - 1 - -",
        "2024-03-01 - - 0 - -",
    ]


def test_churn_report_is_empty_when_all_subscriptions_end_before_start(spark, gym):
    assert jobs.rep_churn_monthly(
        spark, gym([(1, "Pro", "2025-09-01", "2025-05-01", "5")])
    ).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        jobs.rep_cohort_ltv_user,
        jobs.rep_cohort_churned_users,
        jobs.rep_cohort_engagement,
    ],
)
def test_cohort_reports_are_sorted_with_nulls_last(spark, awkward_dir, job):
    sort_keys = [
        [(value is None, value) for value in row[:4]]
        for row in job(spark, awkward_dir).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("table", "accepted"),
    [
        (staging.SUBSCRIPTIONS, "accepted_subscriptions"),
        (staging.WORKOUTS, "accepted_workouts"),
    ],
)
def test_every_raw_row_gets_surrogate_key_or_is_quarantined(
    spark, awkward_dir, tmp_path, as_if_large, table, accepted
):
    staged_df = getattr(jobs, table.name)(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(staged_df.drop(table.new_key), definition(accepted), awkward_dir)
    surrogate_keys = sorted(row[0] for row in staged_df.collect())
    assert surrogate_keys and surrogate_keys == list(range(1, len(surrogate_keys) + 1))
    quarantined_count = TableStore(spark, str(tmp_path)).read(table.quarantine).count()
    assert (
        len(surrogate_keys) + quarantined_count
        == InputReader(spark, awkward_dir).table(table.raw_name).count()
    )


def test_strict_load_is_all_or_nothing_per_table(spark, tmp_path):
    # Synthetic user and subscription rows; the invalid variants duplicate the user and misspell the plan.
    user = ("1", "Ann", None, "2024-01-01", "7", "Other", "55+")
    subscription = ("1", "1", "Pro", "2024-01-01", "", "5")
    output_dir = tmp_path / "staging"

    def run_strict_load(case_name, users, subscriptions):
        data_dir = write_tables(
            tmp_path / case_name, raw_users=users, raw_subscriptions=subscriptions
        )
        return to_sorted_lines(
            jobs.load_staging_strict(spark, data_dir, str(output_dir))
        )

    assert run_strict_load("clean", [user], [subscription]) == [
        "stg_subscriptions 1 0 loaded 1",
        "stg_users 1 0 loaded 1",
        "stg_workouts 0 0 loaded 0",
    ]
    subscription_files = list_parquet_files(output_dir / "stg_subscriptions")
    assert run_strict_load(
        "bad_bill", [user], [subscription, ("2", "1", "pro", *subscription[3:])]
    )[:2] == [
        "stg_subscriptions 2 1 refused 0",
        "stg_users 1 0 loaded 1",
    ]
    assert run_strict_load("bad_user", [user, user], [subscription, subscription]) == [
        "stg_subscriptions 2 0 blocked 0",
        "stg_users 2 1 refused 0",
        "stg_workouts 0 0 blocked 0",
    ]
    assert (
        subscription_files
        and list_parquet_files(output_dir / "stg_subscriptions") == subscription_files
    )


def test_constraint_audit_counts_violations_in_loaded_tables(spark, tmp_path):
    # Synthetic violations: a duplicate key with an over-long name, an unknown plan and user, and a null workout key.
    data_dir = write_tables(
        tmp_path,
        gym_users=[make_user(1), make_user(1, name="x" * 101)],
        gym_subscriptions=[
            (1, 2, "Gold", None, None, None),
            (2, None, None, "2024-01-01", None, None),
        ],
        gym_workouts=[(None, 1, "2024-01-01", "07:00:00", None)],
    )
    assert to_sorted_lines(
        audit_loaded_constraints(spark, data_dir).filter("violations > 0")
    ) == [
        "gym_subscriptions plan allowed_value 1",
        "gym_subscriptions start_date not_null 1",
        "gym_subscriptions user_id reference 1",
        "gym_users name length 1",
        "gym_users user_id unique 1",
        "gym_workouts workout_id not_null 1",
    ]


def test_monthly_counts_are_consistent(spark, small_dir):
    def collect_counts(job):
        return Counter({row[:3]: row[3] for row in job(spark, small_dir).collect()})

    opening = collect_counts(jobs.core_active_memberships_monthly)
    lost = collect_counts(jobs.core_lost_memberships_monthly)
    active_in_month = collect_counts(jobs.core_active_memberships_during_month)
    mau = collect_counts(jobs.core_mau_monthly)
    assert mau <= active_in_month and opening <= active_in_month
    for (month, *group_key), opening_count in opening.items():
        prev_month_key = ((month - timedelta(days=1)).replace(day=1), *group_key)
        # A membership that ends before it starts counts as lost without ever being active.
        assert (
            active_in_month[prev_month_key] - lost[prev_month_key]
            <= opening_count
            <= active_in_month[prev_month_key]
        )
