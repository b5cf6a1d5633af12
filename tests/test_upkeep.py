"""Tests for stored warehouse maintenance: feed refreshes, user erasure, reloads, the catalog and report diffs."""

import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from clubledger.analytics.jobs import export_star_schema, membership_roll_forward
from clubledger.config import FEED_SNAPSHOT_DATE
from clubledger.definitions import MERGED_FEED_SOURCES, STAGING_SOURCES, definition
from clubledger.operators import joins
from clubledger.plans import jobs
from clubledger.plans.comparison import REPORT_KEYS
from clubledger.plans.layers import ALL_DATASETS, Warehouse
from clubledger.sources.inputs import InputReader
from clubledger.sources.schemas import FEEDS, RAW_TABLES
from clubledger.sources.store import MissingTableError, TableStore
from clubledger.warehouse.jobs import staging_quarantine
from tests.awkward import generate_edge_case_tables
from tests.faults import failing
from tests.scale import find_broadcast_joins, recording_events
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    connect_duckdb,
    write_tables,
)

TYPED_TABLES = ["gym_users", "gym_subscriptions", "gym_workouts"]


def expected_manifest(
    connection: duckdb.DuckDBPyConnection, *snapshot, **source_overrides: str
) -> dict[str, tuple]:
    """Return the expected row count and control total for each of the sixteen derived datasets."""
    queries = (
        definition(name, *snapshot, **source_overrides)
        for name in ("core_manifest", "reporting_manifest")
    )
    return {
        row[0]: row[-2:]
        for sql in queries
        for row in connection.execute(sql).fetchall()
    }


def users_in(file: Path) -> set[str]:
    """Return the user IDs in a typed, raw or quarantine Parquet file as normalized strings."""
    rows = pq.ParquetFile(file).read().to_pylist()
    user_ids = [row.get("user_id") for row in rows]
    user_ids += [
        row["raw_values"][row["table_name"] != "raw_users"]
        for row in rows
        if "raw_values" in row
    ]
    return {
        str(user_id).strip(" ").removeprefix("+").lstrip("0") for user_id in user_ids
    }


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory):
    """Return the paths of a warehouse and its feed-refreshed copy, and the report of a refresh retried after a failure."""
    old_dir, new_dir = (
        str(tmp_path_factory.mktemp("upkeep") / "warehouse") for _ in range(2)
    )
    jobs.store_warehouse(spark, awkward_dir, old_dir)
    shutil.copytree(old_dir, new_dir)
    with failing(TableStore, "append", late=True):
        jobs.refresh_warehouse_from_feeds(spark, awkward_dir, new_dir)
    with pytest.raises(MissingTableError, match="incomplete"):
        Warehouse.open(spark, new_dir)
    return (
        old_dir,
        new_dir,
        {
            row[0]: row[1:]
            for row in jobs.refresh_warehouse_from_feeds(
                spark, awkward_dir, new_dir
            ).collect()
        },
    )


def test_retried_refresh_matches_rebuild_from_merged_records(
    spark, awkward_dir, refreshed
):
    _, new_dir, report = refreshed
    connection = connect_duckdb(awkward_dir)
    before = expected_manifest(connection)
    after = expected_manifest(connection, FEED_SNAPSHOT_DATE, **MERGED_FEED_SOURCES)
    assert {name: report[name] for name in after} == {
        name: (before[name][0], *after[name]) for name in after
    }
    assert report.keys() - after.keys() == set(TYPED_TABLES)
    for name in TYPED_TABLES:
        assert report[name][:2] == (
            len(generate_edge_case_tables(seed=1)[name]),
            InputReader(spark, new_dir).table(name).count(),
        )
    expected_sql = definition(
        "membership_roll_forward", FEED_SNAPSHOT_DATE, **MERGED_FEED_SOURCES
    )
    assert_matches_sql(
        membership_roll_forward(spark, new_dir, FEED_SNAPSHOT_DATE),
        expected_sql,
        awkward_dir,
    )


def test_warehouse_diff_counts_and_stores_row_changes(
    spark, awkward_dir, refreshed, tmp_path
):
    old_dir, new_dir, _ = refreshed
    summary_rows = jobs.diff_warehouse_reports(
        spark, new_dir, old_dir, str(tmp_path)
    ).collect()
    for name, (period_column, key_columns) in REPORT_KEYS.items():
        queries = definition(name), definition(
            name, FEED_SNAPSHOT_DATE, **MERGED_FEED_SOURCES
        )
        versions = (
            connect_duckdb(awkward_dir).sql(sql).to_arrow_table().to_pylist()
            for sql in queries
        )
        before, after = (
            {
                tuple(row[key] for key in [period_column, *key_columns]): row
                for row in rows
            }
            for rows in versions
        )
        statuses = {
            key: "unchanged" if before[key] == after[key] else "changed"
            for key in before.keys() & after.keys()
        }
        statuses = (
            dict.fromkeys(before, "removed") | dict.fromkeys(after, "added") | statuses
        )
        actual_counts = {
            (row.period, status): row[status]
            for row in summary_rows
            if row[0] == name
            for status in row.__fields__[2:]
        }
        assert Counter(actual_counts) == Counter(
            (key[0], status) for key, status in statuses.items()
        )

        diff_rows = spark.read.parquet(str(tmp_path / "differences" / name)).collect()
        assert len(diff_rows) == sum(
            status != "unchanged" for status in statuses.values()
        )
        for row in diff_rows:
            key = tuple(row[column] for column in [period_column, *key_columns])
            for values, expected in ((row.old, before), (row.new, after)):
                assert (
                    values.asDict().items() <= expected[key].items()
                    if key in expected
                    else values is None
                )


def test_build_refresh_and_diff_do_not_broadcast_large_tables(
    spark, awkward_dir, refreshed, tmp_path, monkeypatch
):
    old_dir, new_dir, _ = refreshed
    expected = jobs.diff_warehouse_reports(spark, new_dir, old_dir).collect()
    warehouse_dir = str(tmp_path / "warehouse")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with recording_events(spark, tmp_path / "log") as events:
        jobs.store_warehouse(spark, awkward_dir, warehouse_dir)
        jobs.refresh_warehouse_from_feeds(spark, awkward_dir, warehouse_dir)
        assert_same_rows(
            jobs.diff_warehouse_reports(spark, warehouse_dir, old_dir).collect(),
            expected,
        )
    broadcast_joins = find_broadcast_joins(events)
    assert any("month#" in join for join in broadcast_joins)
    assert not [
        join
        for join in broadcast_joins
        if "user_id#" in join or "subscription_id#" in join
    ]


def test_retried_erasure_removes_all_user_data_and_matches_rebuild(
    spark, awkward_dir, refreshed, tmp_path
):
    warehouse_dir = shutil.copytree(refreshed[1], tmp_path / "warehouse")
    store = TableStore(spark, str(warehouse_dir))
    source_reader = InputReader(spark, awkward_dir)
    for name in (*FEEDS, *RAW_TABLES):
        store.save(
            name,
            source_reader.table(name),
            "op" if name == "subscription_changes" else None,
        )
    staging_quarantine(spark, awkward_dir, str(warehouse_dir))
    # Simulate temporary files left behind by failed writes.
    shutil.copytree(
        warehouse_dir / "stg_users", warehouse_dir / "abandoned" / "_temporary"
    )
    shutil.copytree(
        warehouse_dir / "stg_users", warehouse_dir / "checkin_feed" / "_temporary"
    )
    truncated_file = warehouse_dir / "cut_off" / "_temporary" / "part-0.parquet"
    truncated_file.parent.mkdir(parents=True)
    truncated_file.write_bytes(b"PAR1 and no more")
    warehouse_reader = InputReader(spark, str(warehouse_dir))
    erased_ids = [1, 7, 902]
    remaining = {
        name: [
            row
            for row in warehouse_reader.table(name).collect()
            if row.user_id not in erased_ids
        ]
        for name in TYPED_TABLES
    }
    requests = [
        (request_id, user_id, "2025-03-01 00:00:00")
        for request_id, user_id in enumerate([*erased_ids, 1, 5555, None])
    ]
    expected_dir = write_tables(
        tmp_path / "data", erasure_requests=requests, **remaining
    )

    with failing(
        TableStore, "save", when=lambda _, name, *args: name == "stg_workouts"
    ):
        jobs.erase_users(spark, expected_dir, str(warehouse_dir))
    store.save("stg_workouts", source_reader.workouts.limit(1))
    with pytest.warns(UserWarning, match="cut_off/_temporary is unreadable"):
        report = {
            row[0]: row[1:]
            for row in jobs.erase_users(
                spark, expected_dir, str(warehouse_dir)
            ).collect()
        }

    assert len(report) == 26
    assert {name: row[0] for name, row in report.items()}.items() >= {
        (n, row[1]) for n, row in refreshed[2].items()
    }
    rebuilt_manifest = expected_manifest(
        connect_duckdb(expected_dir), FEED_SNAPSHOT_DATE
    )
    assert {name: report[name][1:] for name in rebuilt_manifest} == rebuilt_manifest
    for name in TYPED_TABLES:
        assert_same_rows(warehouse_reader.table(name).collect(), remaining[name])
    for name in (*TYPED_TABLES, *FEEDS, *RAW_TABLES, "staging_quarantine"):
        assert 0 < report[name][1] < report[name][0] and report[name][2] is None
    assert not set().union(
        *map(users_in, list_parquet_files(warehouse_dir) - {truncated_file})
    ) & set(map(str, erased_ids))


def test_catalog_profiles_all_datasets_and_supports_cross_layer_joins(
    spark, awkward_dir, tmp_path
):
    Warehouse.from_exports(spark, awkward_dir, str(tmp_path)).build()
    session = spark.newSession()
    catalog = jobs.publish_warehouse_catalog(
        session, str(tmp_path), database="everything"
    ).collect()
    assert {row.table_name for row in catalog} == set(ALL_DATASETS) and len(
        ALL_DATASETS
    ) == 22
    assert len({row.table_name for row in catalog if row.kind == "view"}) == 4
    for name in ALL_DATASETS:
        df = spark.table(f"everything.{name}")
        column_values = [
            [row[position] for row in rows]
            for rows in [df.collect()]
            for position in range(len(df.columns))
        ]
        assert sorted(row[3:] for row in catalog if row.table_name == name) == sorted(
            (
                column,
                position,
                dtype,
                len(values),
                values.count(None),
                len(set(values) - {None}),
            )
            for position, ((column, dtype), values) in enumerate(
                zip(df.dtypes, column_values), 1
            )
        )

    cross_layer_sql = """
        SELECT user_id, trunc(start_date, 'month') AS cohort, branch_id, plan
        FROM core_memberships JOIN stg_users USING (user_id)
    """
    result_df = jobs.query_warehouse(session, str(tmp_path), cross_layer_sql)
    assert_matches_sql(
        result_df, definition("core_cohorts", **STAGING_SOURCES), awkward_dir
    )
    (tmp_path / "core_cohorts" / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError, match="core_cohorts"):
        jobs.publish_warehouse_catalog(session, str(tmp_path))


def test_star_schema_has_referential_integrity(spark, awkward_dir, tmp_path):
    facts_df = export_star_schema(spark, awkward_dir, str(tmp_path))
    users_df, months_df = (
        TableStore(spark, str(tmp_path)).read(name)
        for name in ("dim_user", "dim_month")
    )
    assert (
        facts_df.join(users_df, "user_id").join(months_df, "month").count()
        == facts_df.count()
        > 0
    )
    month_indices = sorted(
        row.year * 12 + row.month.month for row in months_df.collect()
    )
    assert month_indices == list(range(month_indices[0], month_indices[-1] + 1))
