"""Tests for CSV I/O, table storage and scratch directories."""

import gzip
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clubledger.sources import versioned
from clubledger.sources.csv_files import read_csv, write_csv
from clubledger.sources.inputs import InputReader
from clubledger.sources.paths import SharedPath
from clubledger.sources.scratch import create_scratch_folder, scratch_scope
from clubledger.sources.store import MissingTableError, TableStore
from clubledger.sources.versioned import RunningTotals, VersionedTable
from tests.faults import failing
from tests.support import to_sorted_lines, assert_same_rows, list_parquet_files

TWO_COLUMN_SCHEMA = "a string, b string"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic values that CSV writers and readers often corrupt. The row ("a", "b") is identical to the header.
    values = [
        None,
        "",
        " ",
        "a",
        "b",
        "x,y",
        '"',
        '""',
        "x\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "\r",
        "#x",
        "\0",
    ]
    values += [
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "ヨガ😀",
        "\\N",
        "null",
        ' "x" ',
        "x" * 50_000,
    ]
    rows = [(left, right) for left in values for right in values]
    write_csv(spark.createDataFrame(rows, TWO_COLUMN_SCHEMA), str(tmp_path / "export"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "export"), TWO_COLUMN_SCHEMA).collect(), rows
    )


def test_read_csv_handles_crlf_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        'a,b\r\n1,"x\r\ny"\r\n2,\r\n3,""\r\n'.encode("utf-8-sig")
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), TWO_COLUMN_SCHEMA).collect(),
        [("1", "x\r\ny"), ("2", None), ("3", "")],
    )


def test_read_csv_handles_mixed_line_endings_across_files(spark, tmp_path):
    (tmp_path / "unix [1] 100%.csv").write_bytes(b'a,b\n1,"x\r\ny"\n2,"z\r"\n')
    (tmp_path / "windows {a,b}.csv.gz").write_bytes(
        gzip.compress(b'a,b\r\n3,"x\ny"\r\n4,z\r\n')
    )
    (tmp_path / "nothing.csv").touch()
    expected = [("1", "x\r\ny"), ("2", "z\r"), ("3", "x\ny"), ("4", "z")]
    assert_same_rows(
        read_csv(spark, str(tmp_path), TWO_COLUMN_SCHEMA).collect(), expected
    )


@pytest.mark.parametrize("content", ["a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), TWO_COLUMN_SCHEMA).collect()


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="gym_users"):
        InputReader(spark, str(tmp_path)).table("gym_users")


def test_write_splits_only_large_partitions_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    # The two values hash to different shuffle partitions; values in the same partition would be split together.
    df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 1000 = 0, 'rare', 'common') AS part"
    )
    TableStore(session, str(tmp_path)).write("table", df, partition_by="part")
    file_counts = Counter(file.parent.name for file in list_parquet_files(tmp_path))
    assert file_counts["part=rare"] == 1 and file_counts["part=common"] > 4


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    unscoped_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark)
    assert SharedPath(spark, unscoped_dir).exists()
    assert not SharedPath(spark, scoped_dir).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def versions_read(table: VersionedTable, *partitions: int) -> set[int]:
    files = table.read(partitions=partitions or None).inputFiles()
    return {
        int(file.partition(f"/{table.name}/")[2].partition("/")[0]) for file in files
    }


class TestVersionedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda values: spark.sql(
            f"SELECT string(a), string(b) FROM VALUES {values} AS given(a, b)"
        )

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = VersionedTable(
            TableStore(spark, str(tmp_path)), "pairs", TWO_COLUMN_SCHEMA, ["a"]
        )
        table.replace(rows("('x', 1), ('x', 2), ('y', 3), (NULL, 4)"))
        return table

    def test_upsert_replaces_all_rows_per_key_including_null_keys(self, table, rows):
        table.upsert(rows("('x', 5), (NULL, 6)"), removed=rows("('x', 0), ('y', 0)"))
        assert to_sorted_lines(table.read()) == ["- 6", "x 5"]
        assert to_sorted_lines(table.read(before=1)) == ["- 4", "x 1", "x 2", "y 3"]

    def test_only_latest_version_can_be_overwritten(self, table, rows):
        table.upsert(rows("('z', 5)"), version=1)
        table.upsert(rows("('x', 6)"), version=1)
        assert to_sorted_lines(table.read()) == ["- 4", "x 6", "y 3"]
        with pytest.raises(ValueError, match="already past"):
            table.upsert(rows("('x', 7)"), version=0)

    def test_uncommitted_version_is_not_visible(self, table, rows):
        with failing(TableStore, "save", late=True):
            table.replace(rows("('z', 5)"))
        assert table.next_version() == 1
        assert table.read().count() == 4

    def test_compacts_to_snapshot_when_change_set_limit_is_exceeded(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
        for value in range(3):
            table.upsert(rows(f"('x', {value})"), removed=rows("('y', 0)"))
        assert to_sorted_lines(table.read()) == ["- 4", "x 2"]
        assert versions_read(table) == {3}

    def test_compacts_only_frequently_updated_partitions(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 1)
        table = VersionedTable(
            table.store, "parted", TWO_COLUMN_SCHEMA, ["a"], F.length("a")
        )
        table.replace(rows("('x', 1), ('yy', 2), ('zzz', 3), (NULL, 4)"))
        for value in range(2):
            table.upsert(
                rows(f"('x', {value})"), removed=rows("('zzz', 0), ('never', 0)")
            )
        assert to_sorted_lines(table.read()) == ["- 4", "x 1", "yy 2"]
        assert (
            versions_read(table, 1),
            versions_read(table, 2),
            versions_read(table, 3),
        ) == ({2}, {0}, set())

    def test_append_only_table_is_never_compacted(self, table, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 1)
        table = VersionedTable(table.store, "log", TWO_COLUMN_SCHEMA)
        for _ in range(3):
            table.upsert(rows("('x', 1)"))
        assert to_sorted_lines(table.read()) == ["x 1"] * 3 and versions_read(
            table
        ) == {0, 1, 2}

    def test_compaction_preserves_running_totals(self, table, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 1)
        totals = RunningTotals(
            table.store, "totals", "a string, b bigint", {"b": F.sum}, F.length("a")
        )
        for batch_count in (1, 2, 3):
            totals.add(
                rows("('x', 1), ('x', 2), (NULL, 1)").selectExpr("a", "bigint(b)")
            )
            assert to_sorted_lines(totals.read()) == [
                f"- {batch_count}",
                f"x {3 * batch_count}",
            ]
        assert versions_read(totals) == {2}

    def test_run_deletes_own_expired_versions_and_lists_those_from_other_runs(
        self, table, rows, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 2)
        reopened_table = VersionedTable(
            table.store, table.name, TWO_COLUMN_SCHEMA, ["a"]
        )
        for value in range(1, 5):
            reopened_table.replace(rows(f"('z', {value})"))
        assert {int(file.parent.name) for file in list_parquet_files(tmp_path)} == {
            0,
            3,
            4,
        }
        assert to_sorted_lines(reopened_table.read(before=4)) == ["z 3"]
        assert [Path(path).name for path in reopened_table.superseded()] == [
            "0000000000",
            "0000000000.json",
        ]
