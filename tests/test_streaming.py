"""Streaming results converge to the batch results regardless of arrival order or restarts."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from clubledger.definitions import definition
from clubledger.sources import versioned
from clubledger.sources.inputs import InputReader
from clubledger.sources.schemas import RAW_TABLES, column_names
from clubledger.sources.store import TableStore
from clubledger.streaming import jobs
from clubledger.streaming.base import TableStream
from clubledger.streaming.counts import MonthlyActivity
from clubledger.streaming.staging import WorkoutStaging
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    to_sorted_lines,
    assert_matches_sql,
    write_tables,
)

STREAMED_TABLES = {
    "stream_stage_workouts": ["raw_workouts"],
    "stream_activity_by_month": ["checkin_feed"],
    "stream_mau_monthly": ["gym_workouts"],
    "stream_memberships": ["subscription_changes"],
    "stream_hourly_checkins": ["checkin_feed"],
    "stream_visit_sessions": ["checkin_feed"],
    "stream_inactivity_alerts": ["gym_workouts"],
    "stream_renewal_activation": ["subscription_changes", "checkin_feed"],
}


def make_checkin_message(message_id, event_time, workout_type="Yoga"):
    return (
        message_id,
        1,
        f"2025-03-01 {event_time}",
        "2025-06-01 00:00:00",
        workout_type,
    )


@pytest.fixture(scope="module")
def disturbed_runs(spark, tmp_path_factory) -> dict[str, Future]:
    """Run each stream through an initial load, two new files, a failure before a batch commit, and a restart.

    One of the new files is backdated by 30 days. Small streams are mostly idle, so they run concurrently.
    """
    base_dir = tmp_path_factory.mktemp("streams")
    tables = generate_edge_case_tables(seed=3)
    original_run_batch = TableStream._run_batch
    outputs_to_fail = set()

    def run_batch_with_fault(stream: TableStream, *batch_args) -> None:
        original_run_batch(stream, *batch_args)
        if stream.store.root.uri in outputs_to_fail:
            outputs_to_fail.remove(stream.store.root.uri)
            raise OSError("injected fault")

    def run_scenario(name: str) -> None:
        job = getattr(jobs, name)
        output_dir = str(base_dir / name / "stored")
        initial_tables = {table: tables[table][::3] for table in STREAMED_TABLES[name]}
        data_dir = write_tables(base_dir / name / "data", **(tables | initial_tables))
        assert_matches_sql(job(spark, data_dir, output_dir), definition(name), data_dir)

        for part in (1, 2):
            for table in STREAMED_TABLES[name]:
                add_parquet_file(
                    data_dir, table, tables[table][part::3], days_old=30 * (part - 1)
                )
        outputs_to_fail.add(output_dir)
        with pytest.raises(Exception, match="injected fault"):
            job(spark, data_dir, output_dir, files_per_batch=1)
        assert_matches_sql(
            job(spark, data_dir, output_dir, files_per_batch=1),
            definition(name),
            data_dir,
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(versioned, "MAX_CHANGE_SETS", 1)
        patch.setattr(versioned, "RETAINED_VERSIONS", 2)
        patch.setattr(TableStream, "_run_batch", run_batch_with_fault)
        return {name: pool.submit(run_scenario, name) for name in STREAMED_TABLES}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_unordered_backdated_files_and_replay_after_restart(
    disturbed_runs, name
):
    disturbed_runs[name].result()


def test_late_checkin_merges_two_sessions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        checkin_feed=[
            make_checkin_message(1, "08:00:00"),
            make_checkin_message(2, "10:00:00"),
        ],
    )
    assert (
        jobs.stream_visit_sessions(spark, data_dir, str(tmp_path / "stored")).count()
        == 2
    )
    add_parquet_file(
        data_dir,
        "checkin_feed",
        [
            make_checkin_message(3, "09:59:59", "Spin"),
            make_checkin_message(1, "08:00:00"),
        ],
    )
    sessions_df = jobs.stream_visit_sessions(spark, data_dir, str(tmp_path / "stored"))
    assert to_sorted_lines(sessions_df) == [
        "1 2025-03-01 08:00:00 2025-03-01 10:00:00 3 2"
    ]


def test_new_checkin_extends_multi_day_session(spark, tmp_path):
    start = datetime(2025, 3, 1)
    hourly_checkins = [
        (hour, 1, start + timedelta(hours=hour), start, None) for hour in range(121)
    ]
    data_dir = write_tables(tmp_path / "data", checkin_feed=hourly_checkins[:-1])
    jobs.stream_visit_sessions(spark, data_dir, str(tmp_path / "stored"))
    add_parquet_file(data_dir, "checkin_feed", hourly_checkins[-1:])
    sessions_df = jobs.stream_visit_sessions(spark, data_dir, str(tmp_path / "stored"))
    assert to_sorted_lines(sessions_df) == [
        "1 2025-03-01 00:00:00 2025-03-06 00:00:00 121 0"
    ]


def test_alerts_are_retracted_by_late_workouts_and_raised_as_snapshot_advances(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", gym_workouts=[(1, 1, "2025-01-29", "07:00:00", None)]
    )
    output_dir = str(tmp_path / "stored")
    assert to_sorted_lines(
        jobs.stream_inactivity_alerts(spark, data_dir, output_dir)
    ) == ["1 2025-01-29 2025-02-28 -"]
    add_parquet_file(data_dir, "gym_workouts", [(2, 1, "2025-02-28", "07:00:00", None)])
    assert jobs.stream_inactivity_alerts(spark, data_dir, output_dir).isEmpty()
    next_month_alerts_df = jobs.stream_inactivity_alerts(
        spark, data_dir, output_dir, snapshot=date(2025, 3, 31)
    )
    assert to_sorted_lines(next_month_alerts_df) == ["1 2025-02-28 2025-03-30 -"]


def test_staged_keys_are_contiguous_across_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    data_dir = write_tables(
        tmp_path / "data",
        raw_users=tables["raw_users"],
        raw_workouts=tables["raw_workouts"][::2],
    )
    add_parquet_file(data_dir, "raw_workouts", tables["raw_workouts"][1::2])
    reader = InputReader(spark, data_dir)
    stream = WorkoutStaging(TableStore(spark), reader.table("raw_users"))
    stream.catch_up(reader.stream("raw_workouts", files_per_batch=1))

    assert_matches_sql(
        stream.staged().drop("workout_id"), definition("accepted_workouts"), data_dir
    )
    keys = sorted(row.workout_id for row in stream.staged().collect())
    assert keys == list(range(1, len(keys) + 1))


def test_csv_files_are_staged_regardless_of_line_ending_name_or_mtime(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "stored")
    add_parquet_file(data_dir, "raw_users", tables["raw_users"])
    (data_dir / "raw_workouts").mkdir()

    def write_workouts_csv(filename: str, rows: list[tuple], line_ending: str) -> None:
        quoted_rows = (
            [
                "" if value is None else '"' + value.replace('"', '""') + '"'
                for value in row
            ]
            for row in rows
        )
        lines = map(",".join, [column_names(RAW_TABLES["raw_workouts"]), *quoted_rows])
        (data_dir / "raw_workouts" / filename).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )

    write_workouts_csv("first.csv", tables["raw_workouts"][::3], "\n")
    jobs.stream_stage_workouts(spark, str(data_dir), output_dir)
    (data_dir / "raw_workouts" / "empty.csv").touch()
    jobs.stream_stage_workouts(spark, str(data_dir), output_dir)
    write_workouts_csv("door 2, 100%.csv", tables["raw_workouts"][1::3], "\r\n")
    write_workouts_csv("backfill.csv", tables["raw_workouts"][2::3], "\n")
    os.utime(
        data_dir / "raw_workouts" / "backfill.csv",
        (0, datetime(2020, 1, 1).timestamp()),
    )

    result_df = jobs.stream_stage_workouts(spark, str(data_dir), output_dir)
    assert_matches_sql(
        result_df,
        definition("stream_stage_workouts"),
        write_tables(tmp_path / "whole", **tables),
    )


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    stream = MonthlyActivity(TableStore(spark))
    query = stream.start(
        InputReader(spark, data_dir).stream("checkin_feed", files_per_batch=10),
        every="100 milliseconds",
    )
    try:
        for message_count in (1, 2):
            add_parquet_file(
                data_dir,
                "checkin_feed",
                [make_checkin_message(message_count, "08:00:00")],
            )
            query.processAllAvailable()
            assert stream.result().first().workouts_done == message_count
    finally:
        query.stop()
