"""Tests for full layer builds: output, reruns, failures and resumption."""

import shutil
from datetime import date

import pytest
from clubledger.analytics.jobs import churn_snapshot_backfill, membership_roll_forward
from clubledger.definitions import STAGING_SOURCES, definition
from clubledger.plans import jobs
from clubledger.plans.layers import Warehouse
from clubledger.sources.csv_files import write_csv
from clubledger.sources.inputs import InputReader
from clubledger.sources.store import MissingTableError, TableStore
from clubledger.warehouse.datasets import REPORT_DATASETS
from tests.support import (
    to_sorted_lines,
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    write_tables,
)

FULL_MANIFEST_SQL = definition("warehouse_manifest", **STAGING_SOURCES)


def export_csv(spark, data_dir, csv_dir):
    for name, df in InputReader(spark, data_dir).raw.items():
        write_csv(df.repartition(3), str(csv_dir / name))
    return str(csv_dir)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_csv_import_preserves_values(spark, tmp_path, request, data):
    data_dir = request.getfixturevalue(data)
    csv_dir = export_csv(spark, data_dir, tmp_path / "csv")
    output_dir = str(tmp_path / "raw")
    profile = {
        row[:2]: row[2:]
        for row in jobs.load_raw_csv(spark, csv_dir, output_dir).collect()
    }
    assert len(profile) == 18
    for name, df in InputReader(spark, data_dir).raw.items():
        rows = df.collect()
        assert_same_rows(TableStore(spark, output_dir).read(name).collect(), rows)
        for column in df.columns:
            values = [row[column] for row in rows if row[column] is not None]
            expected_stats = (
                len(rows),
                len(rows) - len(values),
                values.count(""),
                len(set(values)),
                sum(map(len, values)),
            )
            assert profile[name, column] == expected_stats
    with pytest.raises(ValueError, match="overwrite its own export"):
        jobs.load_raw_csv(spark, csv_dir, csv_dir)


def test_csv_rebuild_feeds_downstream_jobs_and_is_overwritten_by_next_rebuild(
    spark, small_dir, empty_dir, tmp_path
):
    csv_dir = export_csv(spark, small_dir, tmp_path / "csv")
    output_dir = str(tmp_path / "warehouse")
    assert_matches_sql(
        jobs.rebuild_warehouse(spark, csv_dir, output_dir), FULL_MANIFEST_SQL, small_dir
    )
    roll_forward_df = membership_roll_forward(spark, output_dir)
    assert_matches_sql(
        roll_forward_df,
        definition("membership_roll_forward", **STAGING_SOURCES),
        small_dir,
    )
    assert_matches_sql(
        jobs.rebuild_warehouse(spark, empty_dir, output_dir, resume=True),
        FULL_MANIFEST_SQL,
        empty_dir,
    )


def test_resume_after_repeated_failures_matches_uninterrupted_build(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = TableStore.write
    write_calls = []
    pending_failures = ["stg_workouts", "core_cohorts"]

    def fail_after_one_row(store, name, df, *partition_by):
        write_calls.append(name)
        if name in pending_failures:
            pending_failures.remove(name)
            original_write(store, name, df.limit(1))
            raise OSError("storage went away")
        return original_write(store, name, df, *partition_by)

    monkeypatch.setattr(TableStore, "write", fail_after_one_row)
    while pending_failures:
        with pytest.raises(OSError):
            jobs.rebuild_warehouse(spark, awkward_dir, str(tmp_path), resume=True)
    manifest_df = jobs.rebuild_warehouse(spark, awkward_dir, str(tmp_path), resume=True)

    assert_matches_sql(manifest_df, FULL_MANIFEST_SQL, awkward_dir)
    rewritten_tables = {name for name in write_calls if write_calls.count(name) > 1}
    assert rewritten_tables == {
        "stg_workouts",
        "quarantine/raw_workouts",
        "core_cohorts",
    }


def test_resume_rebuilds_when_snapshot_date_changes(spark, awkward_dir, tmp_path):
    new_snapshot_date = date(2025, 3, 31)
    Warehouse.from_staging(spark, awkward_dir, str(tmp_path)).build(
        ["core_memberships"]
    )
    warehouse = Warehouse.from_staging(
        spark, awkward_dir, str(tmp_path), new_snapshot_date
    )
    warehouse.build(["core_memberships"], resume=True)
    assert_matches_sql(
        warehouse.read("core_memberships"),
        definition("core_memberships", new_snapshot_date),
        awkward_dir,
    )


def test_resume_detects_input_modified_in_place(spark, tmp_path):
    data_dir, corrected_dir = (
        write_tables(
            tmp_path / price,
            gym_subscriptions=[(1, 1, "Pro", "2025-01-01", None, price)],
        )
        for price in ("50", "70")
    )
    Warehouse.from_staging(spark, data_dir, str(tmp_path / "stored")).build(
        ["core_memberships"]
    )
    shutil.copyfile(
        *(
            f"{directory}/gym_subscriptions.parquet/part-0001.parquet"
            for directory in (corrected_dir, data_dir)
        )
    )
    warehouse = Warehouse.from_staging(spark, data_dir, str(tmp_path / "stored"))
    warehouse.build(["core_memberships"], resume=True)
    assert to_sorted_lines(warehouse.read("core_memberships").select("ltv")) == [
        "70.00"
    ]


def test_reports_published_from_persisted_core_are_visible_to_other_sessions(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    with pytest.raises(MissingTableError, match="core_memberships"):
        jobs.publish_reports(spark, awkward_dir, output_dir)

    assert_matches_sql(
        jobs.build_core_layer(spark, awkward_dir, output_dir),
        definition("core_manifest"),
        awkward_dir,
    )
    manifest_df = jobs.publish_reports(
        spark, awkward_dir, output_dir, database="dashboards"
    )
    assert_matches_sql(manifest_df, definition("reporting_manifest"), awkward_dir)
    other_session = spark.newSession()
    for report in REPORT_DATASETS:
        assert_matches_sql(
            other_session.table(f"dashboards.{report.name}"),
            definition(report.name),
            awkward_dir,
        )


def test_builds_core_and_reports_in_one_run(spark, small_dir):
    assert_matches_sql(
        jobs.build_reporting_layer(spark, small_dir),
        definition("reporting_manifest"),
        small_dir,
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM rep_churn_monthly"),
        definition("rep_churn_monthly"),
        small_dir,
    )


def test_core_build_without_staging_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="stg_users"):
        jobs.build_core_layer(spark, str(tmp_path), str(tmp_path))
    assert not list_parquet_files(tmp_path)


def test_backfill_overwrites_only_target_snapshot_partition(
    spark, awkward_dir, empty_dir, tmp_path
):
    churn_snapshot_backfill(spark, awkward_dir, str(tmp_path), months=3)
    files_before = list_parquet_files(tmp_path)
    snapshot_date = date(2025, 1, 31)
    assert not churn_snapshot_backfill(
        spark, awkward_dir, str(tmp_path), snapshot_date, months=1
    ).isEmpty()
    assert churn_snapshot_backfill(
        spark, empty_dir, str(tmp_path), snapshot_date, months=1
    ).isEmpty()
    assert {
        file.parent.name for file in files_before ^ list_parquet_files(tmp_path)
    } == {"snapshot_date=2025-01-31"}
